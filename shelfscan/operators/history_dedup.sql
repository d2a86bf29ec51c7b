-- The stored history without whole-row duplicates.
SELECT DISTINCT * FROM catalog_history
