WITH stage AS ({{stage_one}}),
lender AS (
  SELECT "Date", "Type", lag("AveragePrice_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS x
  FROM stage
  WHERE "Region" = 'National'
)
SELECT s."Date", s."Region", s."Type",
       CASE WHEN s."Region" <> 'National' THEN l.x END AS "National_AveragePrice_combined_lag_4"
FROM stage s
LEFT JOIN lender l ON l."Date" = s."Date" AND l."Type" = s."Type"
