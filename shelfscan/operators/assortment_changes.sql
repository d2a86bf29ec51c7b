-- Products added, dropped and kept between consecutive runs.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
rp AS (SELECT DISTINCT scrapy_time, product_id FROM h WHERE product_id IS NOT NULL),
runs AS (SELECT scrapy_time, lag(scrapy_time) OVER (ORDER BY scrapy_time) AS prev_run FROM (SELECT DISTINCT scrapy_time FROM rp) r)
SELECT r.scrapy_time,
       (SELECT count(*) FROM rp WHERE rp.scrapy_time = r.scrapy_time) AS products,
       (SELECT count(*) FROM rp a WHERE a.scrapy_time = r.scrapy_time
          AND NOT EXISTS (SELECT 1 FROM rp b WHERE b.scrapy_time = r.prev_run AND b.product_id = a.product_id)) AS added,
       (SELECT count(*) FROM rp b WHERE b.scrapy_time = r.prev_run
          AND NOT EXISTS (SELECT 1 FROM rp a WHERE a.scrapy_time = r.scrapy_time AND a.product_id = b.product_id)) AS dropped,
       (SELECT count(*) FROM rp a WHERE a.scrapy_time = r.scrapy_time
          AND EXISTS (SELECT 1 FROM rp b WHERE b.scrapy_time = r.prev_run AND b.product_id = a.product_id)) AS kept
FROM runs r WHERE r.prev_run IS NOT NULL
