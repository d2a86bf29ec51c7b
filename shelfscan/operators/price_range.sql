-- Lowest and highest price and the number of distinct prices.
SELECT min(product_price) AS min_price, max(product_price) AS max_price, count(DISTINCT product_price) AS distinct_prices
FROM catalog_history
