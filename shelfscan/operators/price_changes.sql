-- Changes of a product's price between consecutive priced runs.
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
s AS (
  SELECT product_id, scrapy_time, price,
         lag(scrapy_time) OVER w AS prev_time, lag(price) OVER w AS prev_price
  FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY scrapy_time)
)
SELECT product_id, scrapy_time, prev_time, prev_price, price, price - prev_price AS change
FROM s WHERE prev_price IS NOT NULL AND price <> prev_price
