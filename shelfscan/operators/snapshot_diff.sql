-- The last two runs compared product by product.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
rb AS (SELECT max(scrapy_time) AS t FROM h),
ra AS (SELECT max(scrapy_time) AS t FROM h WHERE scrapy_time < (SELECT t FROM rb)),
ha AS (SELECT * FROM h WHERE scrapy_time = (SELECT t FROM ra)),
hb AS (SELECT * FROM h WHERE scrapy_time = (SELECT t FROM rb)),
la AS (
  SELECT product_id, style_id, color_id, product_name, color, fit, product_price, size_number,
         size_model, cotton, polyester, spandex, elasterell, scrapy_time
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY product_price ASC NULLS LAST, fit ASC NULLS LAST, color ASC NULLS LAST,
               product_name ASC NULLS LAST, size_number ASC NULLS LAST, size_model ASC NULLS LAST,
               style_id ASC NULLS LAST, color_id ASC NULLS LAST, cotton ASC NULLS LAST,
               polyester ASC NULLS LAST, spandex ASC NULLS LAST, elasterell ASC NULLS LAST) AS rn
    FROM (SELECT *, max(scrapy_time) OVER (PARTITION BY product_id) AS last_run FROM ha) x
    WHERE scrapy_time = last_run
  ) y
  WHERE rn = 1
),
lb AS (
  SELECT product_id, style_id, color_id, product_name, color, fit, product_price, size_number,
         size_model, cotton, polyester, spandex, elasterell, scrapy_time
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY product_price ASC NULLS LAST, fit ASC NULLS LAST, color ASC NULLS LAST,
               product_name ASC NULLS LAST, size_number ASC NULLS LAST, size_model ASC NULLS LAST,
               style_id ASC NULLS LAST, color_id ASC NULLS LAST, cotton ASC NULLS LAST,
               polyester ASC NULLS LAST, spandex ASC NULLS LAST, elasterell ASC NULLS LAST) AS rn
    FROM (SELECT *, max(scrapy_time) OVER (PARTITION BY product_id) AS last_run FROM hb) x
    WHERE scrapy_time = last_run
  ) y
  WHERE rn = 1
),
d AS (
  SELECT coalesce(a.product_id, b.product_id) AS product_id,
         CASE WHEN a.product_id IS NULL THEN 'added' WHEN b.product_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN a.product_id IS NOT NULL AND b.product_id IS NOT NULL THEN
           list_sort(list_filter([CASE WHEN a.style_id IS DISTINCT FROM b.style_id THEN 'style_id' END, CASE WHEN a.color_id IS DISTINCT FROM b.color_id THEN 'color_id' END, CASE WHEN a.product_name IS DISTINCT FROM b.product_name THEN 'product_name' END, CASE WHEN a.color IS DISTINCT FROM b.color THEN 'color' END, CASE WHEN a.fit IS DISTINCT FROM b.fit THEN 'fit' END, CASE WHEN a.product_price IS DISTINCT FROM b.product_price THEN 'product_price' END, CASE WHEN a.size_number IS DISTINCT FROM b.size_number THEN 'size_number' END, CASE WHEN a.size_model IS DISTINCT FROM b.size_model THEN 'size_model' END, CASE WHEN a.cotton IS DISTINCT FROM b.cotton THEN 'cotton' END, CASE WHEN a.polyester IS DISTINCT FROM b.polyester THEN 'polyester' END, CASE WHEN a.spandex IS DISTINCT FROM b.spandex THEN 'spandex' END, CASE WHEN a.elasterell IS DISTINCT FROM b.elasterell THEN 'elasterell' END], lambda x: x IS NOT NULL))
         ELSE []::VARCHAR[] END AS changed_columns
  FROM la a FULL JOIN lb b ON a.product_id = b.product_id
)
SELECT * FROM d WHERE change <> 'changed' OR len(changed_columns) > 0
