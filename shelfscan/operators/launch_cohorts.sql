-- Per launch month and later month with a run: products launched and those still on sale.
WITH seen AS (
  SELECT DISTINCT product_id, CAST(date_trunc('month',
         try_strptime(scrapy_time, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])) AS DATE) AS month
  FROM catalog_history
),
launched AS (SELECT product_id, min(month) AS cohort FROM seen GROUP BY product_id),
months AS (SELECT DISTINCT month FROM seen)
SELECT l.cohort, m.month, CAST(date_diff('month', l.cohort, m.month) AS INTEGER) AS age,
       count(*) AS products, count(s.product_id) AS active, count(s.product_id) / count(*) AS share
FROM launched l JOIN months m ON m.month >= l.cohort
LEFT JOIN seen s ON s.product_id = l.product_id AND s.month = m.month
GROUP BY l.cohort, m.month
