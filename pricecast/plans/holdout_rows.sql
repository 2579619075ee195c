WITH panel AS ({{clean_panel}}),
ranked AS (
  SELECT "Date", "Region", "Type",
         row_number() OVER (PARTITION BY "Region" ORDER BY "Date", "Type") AS seq,
         count(*) OVER (PARTITION BY "Region") AS n
  FROM panel
)
SELECT "Date", "Region", "Type", seq,
       CASE WHEN seq > n - CAST(ceil(n / 5.0) AS BIGINT) THEN 'test' ELSE 'train' END AS split
FROM ranked
