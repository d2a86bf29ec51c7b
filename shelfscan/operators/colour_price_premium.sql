-- Per colour over the current catalogue: average price and premium over the style average.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price, size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY product_price ASC NULLS LAST, fit ASC NULLS LAST, color ASC NULLS LAST,
               product_name ASC NULLS LAST, size_number ASC NULLS LAST, size_model ASC NULLS LAST,
               style_id ASC NULLS LAST, color_id ASC NULLS LAST, cotton ASC NULLS LAST,
               polyester ASC NULLS LAST, spandex ASC NULLS LAST, elasterell ASC NULLS LAST) AS rn
    FROM (SELECT *, max(scrapy_time) OVER (PARTITION BY product_id) AS last_run FROM h) x
    WHERE scrapy_time = last_run
  ) y WHERE rn = 1 AND product_price IS NOT NULL AND style_id IS NOT NULL
),
s AS (SELECT style_id, avg(product_price) AS style_avg FROM latest GROUP BY style_id)
SELECT l.color, count(*) AS products, avg(l.product_price) AS avg_price, avg(l.product_price - s.style_avg) AS premium
FROM latest l JOIN s ON s.style_id = l.style_id WHERE l.color IS NOT NULL GROUP BY l.color
