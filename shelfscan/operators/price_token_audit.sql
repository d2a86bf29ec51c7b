-- Raw price tokens: frequency and whether each reads as a price.
SELECT product_price, count(*) AS rows,
       TRY_CAST(replace(product_price, '$', '') AS DOUBLE) AS price,
       TRY_CAST(replace(product_price, '$', '') AS DOUBLE) IS NOT NULL AS ok
FROM raw_extracts GROUP BY product_price
