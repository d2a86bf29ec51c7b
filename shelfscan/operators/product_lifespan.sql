-- First and last sighting, runs seen and missed per product.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
rp AS (SELECT DISTINCT scrapy_time, product_id FROM h WHERE product_id IS NOT NULL),
runs AS (SELECT DISTINCT scrapy_time FROM rp),
s AS (SELECT product_id, min(scrapy_time) AS first_seen, max(scrapy_time) AS last_seen, count(*) AS runs_seen
      FROM rp GROUP BY product_id)
SELECT s.product_id, s.first_seen, s.last_seen, CAST(s.runs_seen AS INTEGER) AS runs_seen,
       CAST((SELECT count(*) FROM runs r WHERE r.scrapy_time > s.first_seen AND r.scrapy_time < s.last_seen
             AND NOT EXISTS (SELECT 1 FROM rp WHERE rp.product_id = s.product_id AND rp.scrapy_time = r.scrapy_time)) AS INTEGER) AS missed,
       CAST(floor(epoch(s.last_seen - s.first_seen) / 86400) AS INTEGER) AS span_days
FROM s
