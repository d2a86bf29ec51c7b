-- Per style and run: colours offered and variants.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
)
SELECT style_id, scrapy_time, CAST(count(DISTINCT color) AS INTEGER) AS n_colors,
       CAST(count(DISTINCT product_id) AS INTEGER) AS n_variants,
       coalesce(list_sort(list_distinct(list(color) FILTER (WHERE color IS NOT NULL))), []::VARCHAR[]) AS colors
FROM h WHERE style_id IS NOT NULL GROUP BY style_id, scrapy_time
