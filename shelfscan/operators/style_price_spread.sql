-- Per style and run: the spread of variant prices.
WITH h AS (
  SELECT DISTINCT product_id, product_price,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
p AS (
  SELECT product_id, scrapy_time, min(product_price) AS price
  FROM h WHERE product_price IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, scrapy_time
)
SELECT left(product_id, greatest(length(product_id) - 3, 0)) AS style_id, scrapy_time, count(*) AS variants,
       min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread,
       count(DISTINCT price) AS distinct_prices
FROM p GROUP BY 1, 2
