-- A chained price index over the priced runs.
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
runs AS (SELECT scrapy_time, lag(scrapy_time) OVER (ORDER BY scrapy_time) AS prev_run FROM (SELECT DISTINCT scrapy_time FROM prices) r),
m AS (
  SELECT r.scrapy_time, count(b.price) AS matched, avg(a.price) FILTER (WHERE b.price IS NOT NULL) / avg(b.price) AS ratio
  FROM runs r LEFT JOIN prices a ON a.scrapy_time = r.scrapy_time
  LEFT JOIN prices b ON b.scrapy_time = r.prev_run AND b.product_id = a.product_id
  GROUP BY r.scrapy_time
),
z AS (SELECT scrapy_time, matched, CASE WHEN matched = 0 THEN 1.0 ELSE ratio END AS ratio FROM m)
SELECT scrapy_time, matched, ratio,
       exp(sum(ln(ratio)) OVER (ORDER BY scrapy_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS index
FROM z
