-- The stored history in the typed layout, every row kept.
SELECT product_id, style_id, color_id, product_name, color, fit, product_price, size_number, size_model,
       CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
       CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
       scrapy_time, CAST(strftime(scrapy_time, '%Y%m%d%H%M') AS BIGINT) AS run_id
FROM (SELECT * REPLACE (try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time) FROM catalog_history) t
