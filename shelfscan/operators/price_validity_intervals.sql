-- Each product's price as validity intervals.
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
s AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY scrapy_time) AS prev_price FROM prices),
g AS (SELECT *, sum(CASE WHEN prev_price IS NULL OR price <> prev_price THEN 1 ELSE 0 END)
               OVER (PARTITION BY product_id ORDER BY scrapy_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
      FROM s),
i AS (SELECT product_id, k, min(scrapy_time) AS valid_from, min(price) AS price, count(*) AS observations FROM g GROUP BY product_id, k)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, CAST(observations AS INTEGER) AS observations
FROM i
