-- Per style and run: the model sizes shown.
WITH h AS (
  SELECT style_id, size_model,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history WHERE style_id IS NOT NULL AND size_model IS NOT NULL
)
SELECT style_id, scrapy_time, CAST(count(DISTINCT size_model) AS INTEGER) AS n_sizes,
       list_sort(list_distinct(list(size_model))) AS sizes
FROM h GROUP BY style_id, scrapy_time
