-- Distinct captures, product pages and listings per calendar day of the run stamp.
WITH c AS (
  SELECT DISTINCT capture_id, url,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS run
  FROM page_captures
)
SELECT date_trunc('day', run) AS window_start, date_trunc('day', run) + INTERVAL 1 DAY AS window_end,
       count(*) AS captures,
       CAST(count(*) FILTER (WHERE contains(url, '/productpage.')) AS BIGINT) AS product_pages,
       CAST(count(*) FILTER (WHERE suffix(url, '/listing.html')) AS BIGINT) AS listings
FROM c GROUP BY 1, 2
