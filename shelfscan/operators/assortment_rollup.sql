-- Current products by fit and colour with subtotals.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
latest AS (
  SELECT product_id, style_id, color_id, product_name, color, fit, product_price, size_number,
         size_model, cotton, polyester, spandex, elasterell, scrapy_time
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY product_price ASC NULLS LAST, fit ASC NULLS LAST, color ASC NULLS LAST,
               product_name ASC NULLS LAST, size_number ASC NULLS LAST, size_model ASC NULLS LAST,
               style_id ASC NULLS LAST, color_id ASC NULLS LAST, cotton ASC NULLS LAST,
               polyester ASC NULLS LAST, spandex ASC NULLS LAST, elasterell ASC NULLS LAST) AS rn
    FROM (SELECT *, max(scrapy_time) OVER (PARTITION BY product_id) AS last_run FROM h) x
    WHERE scrapy_time = last_run
  ) y
  WHERE rn = 1
)
SELECT 'fit_color' AS level, fit, color, count(*) AS products FROM latest GROUP BY fit, color
UNION ALL SELECT 'fit', fit, NULL, count(*) FROM latest GROUP BY fit
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM latest
