-- The ten colours carried by the most distinct variants.
SELECT CAST(row_number() OVER (ORDER BY variants DESC, color ASC) AS INTEGER) AS rank, color, variants
FROM (SELECT color, count(DISTINCT product_id) AS variants FROM catalog_history WHERE color IS NOT NULL GROUP BY color) c
ORDER BY variants DESC, color ASC
LIMIT 10
