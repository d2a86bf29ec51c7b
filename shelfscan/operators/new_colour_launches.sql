-- Colours added to a style after its launch run.
WITH h AS (
  SELECT DISTINCT product_id, style_id, color_id, product_name, color, fit, product_price,
         size_number, size_model,
         CAST(cotton AS INTEGER) AS cotton, CAST(polyester AS INTEGER) AS polyester,
         CAST(spandex AS INTEGER) AS spandex, CAST(elasterell AS INTEGER) AS elasterell,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM catalog_history
),
s AS (SELECT * FROM h WHERE style_id IS NOT NULL),
launch AS (SELECT style_id, min(scrapy_time) AS launch FROM s GROUP BY style_id),
c AS (SELECT style_id, color, min(scrapy_time) AS first_seen, count(DISTINCT product_id) AS variants
      FROM s WHERE color IS NOT NULL GROUP BY style_id, color)
SELECT c.style_id, c.color, c.first_seen, c.variants FROM c
WHERE NOT EXISTS (SELECT 1 FROM s JOIN launch l ON l.style_id = s.style_id AND s.scrapy_time = l.launch
                  WHERE s.style_id = c.style_id AND s.color = c.color)
