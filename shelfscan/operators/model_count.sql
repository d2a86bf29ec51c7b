-- Distinct styles, variants and names over the whole history.
SELECT count(DISTINCT style_id) AS styles, count(DISTINCT product_id) AS variants, count(DISTINCT product_name) AS names
FROM catalog_history
