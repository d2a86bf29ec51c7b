-- Distinct colours and the average number of colours per style.
SELECT (SELECT count(DISTINCT color) FROM catalog_history) AS colors,
       (SELECT avg(CAST(n AS DOUBLE)) FROM (SELECT style_id, count(DISTINCT color) AS n FROM catalog_history
                                           WHERE style_id IS NOT NULL GROUP BY style_id) s) AS avg_colors_per_style
