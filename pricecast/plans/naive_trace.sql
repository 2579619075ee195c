WITH panel AS ({{clean_panel}}),
ranked AS (
  SELECT "Region", "Type", "Date", "AveragePrice" AS y,
         lag("AveragePrice", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS f,
         row_number() OVER (PARTITION BY "Region" ORDER BY "Date", "Type") AS seq,
         count(*) OVER (PARTITION BY "Region") AS n
  FROM panel
), split AS (
  SELECT *, seq > n - CAST(ceil(n / 5.0) AS BIGINT) AS is_test FROM ranked
)
SELECT "Region", "Type", "Date", CAST(NULL AS INTEGER) AS fold, 'Train' AS series, y AS value FROM split WHERE NOT is_test
UNION ALL
SELECT "Region", "Type", "Date", CAST(NULL AS INTEGER), 'True', y FROM split WHERE is_test
UNION ALL
SELECT "Region", "Type", "Date", CAST(NULL AS INTEGER), 'Predicted', f FROM split WHERE is_test
