-- Runs holding whole-row repeats.
WITH t AS (
  SELECT product_id, style_id, color_id, product_name, color, fit, product_price, size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
c AS (SELECT product_id, style_id, color_id, product_name, color, fit, product_price, size_number, size_model, cotton, polyester, spandex, elasterell, scrapy_time, count(*) AS copies FROM t GROUP BY ALL)
SELECT scrapy_time, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated, (min(copies) = max(copies) AND min(copies) >= 2) AS full_copy
FROM c GROUP BY scrapy_time HAVING sum(copies) > count(*)
