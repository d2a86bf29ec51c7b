-- One entry per run and listing of the crawl manifest.
SELECT try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS scrapy_time,
       listing_url, count(*) AS announcements, min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM crawl_runs GROUP BY 1, 2
