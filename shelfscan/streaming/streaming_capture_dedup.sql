-- Every capture once.
SELECT DISTINCT capture_id, scrapy_time, url, html FROM page_captures
