-- Styles sold under more than one product name.
SELECT style_id, CAST(count(DISTINCT product_name) AS INTEGER) AS n_names,
       list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))) AS names
FROM catalog_history WHERE style_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY style_id HAVING count(DISTINCT product_name) >= 2
