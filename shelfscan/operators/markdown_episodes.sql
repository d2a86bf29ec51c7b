-- Every markdown of every product, by walking its prices in run order.
WITH RECURSIVE prices AS (
  SELECT product_id, run, price, row_number() OVER (PARTITION BY product_id ORDER BY run) AS n,
         lead(run) OVER (PARTITION BY product_id ORDER BY run) AS next_run
  FROM (
    SELECT product_id, min(product_price) AS price,
           try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS run
    FROM catalog_history WHERE product_price IS NOT NULL GROUP BY product_id, run
  ) x
),
walk AS (
  SELECT product_id, n, price, next_run, CAST(NULL AS DOUBLE) AS regular, CAST(NULL AS TIMESTAMP) AS started
  FROM prices WHERE n = 1
  UNION ALL
  SELECT p.product_id, p.n, p.price, p.next_run,
         CASE WHEN p.price < coalesce(w.regular, w.price) THEN coalesce(w.regular, w.price) END,
         CASE WHEN p.price < coalesce(w.regular, w.price) THEN coalesce(w.started, p.run) END
  FROM walk w JOIN prices p ON p.product_id = w.product_id AND p.n = w.n + 1
)
SELECT product_id, started, arg_max(struct_pack(r := next_run), n).r AS ended, min(regular) AS regular_price,
       min(price) AS lowest_price, CAST(count(*) AS INTEGER) AS observations
FROM walk WHERE started IS NOT NULL GROUP BY product_id, started
