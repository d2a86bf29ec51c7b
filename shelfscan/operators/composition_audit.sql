-- Stated versus captured percentages of each composition text.
WITH c AS (
  SELECT composition, rows,
         CAST(coalesce(list_sum(list_transform(regexp_extract_all(composition, '(\d+(?:\.\d+)?)%', 1),
                                               lambda x: CAST(x AS DOUBLE))), 0) AS DOUBLE) AS stated,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[1], 'Cotton') THEN p[1] WHEN contains(p[2], 'Cotton') THEN p[2] END, '\d+'), '') AS INTEGER), 0) AS cotton,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[1], 'Polyester') THEN p[1] WHEN contains(p[2], 'Polyester') THEN p[2] END, '\d+'), '') AS INTEGER), 0) AS polyester,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[1], 'Spandex') THEN p[1] WHEN contains(p[2], 'Spandex') THEN p[2] WHEN contains(p[3], 'Spandex') THEN p[3] END, '\d+'), '') AS INTEGER), 0) AS spandex,
         coalesce(TRY_CAST(nullif(regexp_extract(CASE WHEN contains(p[2], 'Elasterell') THEN p[2] END, '\d+'), '') AS INTEGER), 0) AS elasterell
  FROM (SELECT composition, string_split(composition, ',') AS p, count(*) AS rows
        FROM raw_extracts WHERE composition IS NOT NULL GROUP BY composition) g
)
SELECT composition, rows, stated, CAST(cotton + polyester + spandex + elasterell AS INTEGER) AS captured,
       stated - (cotton + polyester + spandex + elasterell) AS missed
FROM c
