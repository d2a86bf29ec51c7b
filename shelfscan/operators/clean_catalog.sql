-- Clean catalogue rows from the raw exports.
WITH typed AS (
  SELECT product_id, style_id, color_id,
         lower(replace(product_name, ' ', '_')) AS product_name,
         lower(replace(replace(color, ' ', '_'), '/', '_')) AS color,
         lower(replace(replace(fit, ' ', '_'), '/', '_')) AS fit,
         TRY_CAST(replace(product_price, '$', '') AS DOUBLE) AS product_price,
         left(nullif(regexp_extract(size, '\d{3}cm'), ''), 3) AS size_number,
         nullif(regexp_extract(size, '\d+/\d+'), '') AS size_model,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[1], 'Cotton') THEN p[1] WHEN contains(p[2], 'Cotton') THEN p[2] END, '\d+'), '') AS INTEGER), 0) AS cotton,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[1], 'Polyester') THEN p[1] WHEN contains(p[2], 'Polyester') THEN p[2] END, '\d+'), '') AS INTEGER), 0) AS polyester,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[1], 'Spandex') THEN p[1] WHEN contains(p[2], 'Spandex') THEN p[2] WHEN contains(p[3], 'Spandex') THEN p[3] END, '\d+'), '') AS INTEGER), 0) AS spandex,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[2], 'Elasterell') THEN p[2] END, '\d+'), '') AS INTEGER), 0) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM (SELECT *, string_split(composition, ',') AS p FROM raw_extracts) r
  WHERE product_id IS NOT NULL
),
clean AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(max(cotton) OVER w AS INTEGER) AS cotton, CAST(max(polyester) OVER w AS INTEGER) AS polyester,
         CAST(max(spandex) OVER w AS INTEGER) AS spandex, CAST(max(elasterell) OVER w AS INTEGER) AS elasterell,
         scrapy_time
  FROM typed
  WINDOW w AS (PARTITION BY scrapy_time, product_id)
)
SELECT product_id, style_id, color_id, product_name, color, fit, product_price, size_number, size_model, cotton, polyester, spandex, elasterell, scrapy_time FROM clean
