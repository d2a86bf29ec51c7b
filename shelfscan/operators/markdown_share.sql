-- Per run: products below their highest price ever.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
prices AS (
  SELECT product_id, scrapy_time, min(product_price) AS price
  FROM h WHERE product_price IS NOT NULL GROUP BY product_id, scrapy_time
),
peak AS (SELECT product_id, max(price) AS peak FROM prices GROUP BY product_id)
SELECT p.scrapy_time, count(*) AS products, count(*) FILTER (WHERE p.price < k.peak) AS marked_down,
       CAST(count(*) FILTER (WHERE p.price < k.peak) AS DOUBLE) / count(*) AS share
FROM prices p JOIN peak k ON k.product_id = p.product_id GROUP BY p.scrapy_time
