-- Stored history rows failing a layout rule, with the first rule failed.
SELECT product_id, scrapy_time, reason FROM (
  SELECT product_id, scrapy_time, CASE
    WHEN product_id IS NULL OR NOT regexp_full_match(product_id, '[0-9]{10}') THEN 'bad_product_id'
    WHEN style_id IS NULL OR style_id <> left(product_id, 7) THEN 'bad_style_id'
    WHEN color_id IS NULL OR color_id <> right(product_id, 3) THEN 'bad_color_id'
    WHEN NOT coalesce(regexp_full_match(scrapy_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?'), false)
         OR try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NULL THEN 'bad_time'
    WHEN product_price IS NULL OR product_price <= 0 THEN 'no_price'
    WHEN NOT coalesce(cotton BETWEEN 0 AND 100 AND polyester BETWEEN 0 AND 100
                      AND spandex BETWEEN 0 AND 100 AND elasterell BETWEEN 0 AND 100, false) THEN 'bad_percent'
  END AS reason
  FROM catalog_history
) v WHERE reason IS NOT NULL
