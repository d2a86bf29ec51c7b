-- Per listing in the crawl manifest: announcements, runs and gaps between runs.
WITH m AS (
  SELECT listing_url, finished_at,
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time
  FROM crawl_runs
),
g AS (
  SELECT listing_url, epoch(scrapy_time - lag(scrapy_time) OVER (PARTITION BY listing_url ORDER BY scrapy_time)) / 86400.0 AS gap
  FROM (SELECT DISTINCT listing_url, scrapy_time FROM m) d
)
SELECT a.listing_url, a.announcements, a.runs, a.first_run, a.last_run, b.max_gap_days, a.last_finished
FROM (SELECT listing_url, count(*) AS announcements, count(DISTINCT scrapy_time) AS runs, min(scrapy_time) AS first_run,
             max(scrapy_time) AS last_run, max(finished_at) AS last_finished FROM m GROUP BY listing_url) a
JOIN (SELECT listing_url, max(gap) AS max_gap_days FROM g GROUP BY listing_url) b ON a.listing_url = b.listing_url
