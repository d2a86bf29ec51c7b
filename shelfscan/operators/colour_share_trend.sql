-- Per run and colour: share of the run's products.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
tot AS (SELECT scrapy_time, count(DISTINCT product_id) AS products FROM h GROUP BY scrapy_time)
SELECT c.scrapy_time, c.color, c.with_color, CAST(c.with_color AS DOUBLE) / t.products AS share
FROM (SELECT scrapy_time, color, count(DISTINCT product_id) AS with_color FROM h
      WHERE color IS NOT NULL GROUP BY scrapy_time, color) c
JOIN tot t ON t.scrapy_time = c.scrapy_time
