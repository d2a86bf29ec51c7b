-- Per run and fit: products, priced products and their average lowest price.
WITH h AS (
  SELECT product_id, fit, product_price,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
prices AS (SELECT scrapy_time, product_id, min(product_price) AS price FROM h GROUP BY ALL),
fits AS (SELECT DISTINCT scrapy_time, product_id, fit FROM h)
SELECT f.scrapy_time, f.fit, count(*) AS products, count(p.price) AS priced, avg(p.price) AS avg_price
FROM fits f JOIN prices p ON p.scrapy_time = f.scrapy_time AND p.product_id = f.product_id
GROUP BY f.scrapy_time, f.fit
