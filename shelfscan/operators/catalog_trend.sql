-- The catalogue run by run.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
pp AS (
  SELECT scrapy_time, product_id, min(product_price) AS price,
         max(coalesce(cotton, 0)) AS cotton, max(coalesce(polyester, 0)) AS polyester,
         max(coalesce(spandex, 0)) AS spandex, max(coalesce(elasterell, 0)) AS elasterell
  FROM h GROUP BY scrapy_time, product_id
)
SELECT c.scrapy_time, c.products, c.styles, c.colors, p.avg_price, p.avg_cotton, p.avg_polyester, p.avg_spandex, p.avg_elasterell
FROM (SELECT scrapy_time, count(DISTINCT product_id) AS products, count(DISTINCT style_id) AS styles,
             count(DISTINCT color) AS colors FROM h GROUP BY scrapy_time) c
JOIN (SELECT scrapy_time, avg(price) AS avg_price, avg(CAST(cotton AS DOUBLE)) AS avg_cotton,
             avg(CAST(polyester AS DOUBLE)) AS avg_polyester, avg(CAST(spandex AS DOUBLE)) AS avg_spandex,
             avg(CAST(elasterell AS DOUBLE)) AS avg_elasterell FROM pp GROUP BY scrapy_time) p
  ON p.scrapy_time = c.scrapy_time
