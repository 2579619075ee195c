WITH panel AS ({{clean_panel}}),
ranked AS (
  SELECT "Region", "AveragePrice" AS actual,
         lag("AveragePrice", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS forecast,
         row_number() OVER (PARTITION BY "Region" ORDER BY "Date", "Type") AS seq,
         count(*) OVER (PARTITION BY "Region") AS n
  FROM panel
)
SELECT "Region", count(*) AS test_rows,
       count(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL THEN 1 END) AS scored_rows,
       avg(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL THEN (actual - forecast) ^ 2 END) AS mse,
       avg(CASE WHEN actual IS NOT NULL AND forecast IS NOT NULL
                THEN abs(actual - forecast) / greatest(abs(actual), 2.220446049250313e-16) END) AS mape
FROM ranked
WHERE seq > n - CAST(ceil(n / 5.0) AS BIGINT)
GROUP BY "Region"
