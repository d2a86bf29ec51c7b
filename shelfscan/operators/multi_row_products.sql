-- Products with several distinct rows in one run and the columns that differ.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
g AS (
  SELECT scrapy_time, product_id, count(*) AS rows,
         count(DISTINCT style_id) + max(CASE WHEN style_id IS NULL THEN 1 ELSE 0 END) AS n_style_id, count(DISTINCT color_id) + max(CASE WHEN color_id IS NULL THEN 1 ELSE 0 END) AS n_color_id, count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) AS n_product_name, count(DISTINCT color) + max(CASE WHEN color IS NULL THEN 1 ELSE 0 END) AS n_color, count(DISTINCT fit) + max(CASE WHEN fit IS NULL THEN 1 ELSE 0 END) AS n_fit, count(DISTINCT product_price) + max(CASE WHEN product_price IS NULL THEN 1 ELSE 0 END) AS n_product_price, count(DISTINCT size_number) + max(CASE WHEN size_number IS NULL THEN 1 ELSE 0 END) AS n_size_number, count(DISTINCT size_model) + max(CASE WHEN size_model IS NULL THEN 1 ELSE 0 END) AS n_size_model, count(DISTINCT cotton) + max(CASE WHEN cotton IS NULL THEN 1 ELSE 0 END) AS n_cotton, count(DISTINCT polyester) + max(CASE WHEN polyester IS NULL THEN 1 ELSE 0 END) AS n_polyester, count(DISTINCT spandex) + max(CASE WHEN spandex IS NULL THEN 1 ELSE 0 END) AS n_spandex, count(DISTINCT elasterell) + max(CASE WHEN elasterell IS NULL THEN 1 ELSE 0 END) AS n_elasterell
  FROM h GROUP BY scrapy_time, product_id HAVING count(*) >= 2
)
SELECT scrapy_time, product_id, rows,
       list_sort(list_filter([CASE WHEN n_style_id > 1 THEN 'style_id' END, CASE WHEN n_color_id > 1 THEN 'color_id' END, CASE WHEN n_product_name > 1 THEN 'product_name' END, CASE WHEN n_color > 1 THEN 'color' END, CASE WHEN n_fit > 1 THEN 'fit' END, CASE WHEN n_product_price > 1 THEN 'product_price' END, CASE WHEN n_size_number > 1 THEN 'size_number' END, CASE WHEN n_size_model > 1 THEN 'size_model' END, CASE WHEN n_cotton > 1 THEN 'cotton' END, CASE WHEN n_polyester > 1 THEN 'polyester' END, CASE WHEN n_spandex > 1 THEN 'spandex' END, CASE WHEN n_elasterell > 1 THEN 'elasterell' END], lambda x: x IS NOT NULL)) AS differing
FROM g
