WITH stage AS ({{stage_one}}),
lagged AS (
  SELECT "Date", "Region", "Type",
         lag("AveragePrice_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS x
  FROM stage
), framed AS (
  SELECT "Date", "Region", "Type", count(x) OVER w AS n, min(x) OVER w AS lo
  FROM lagged
  WINDOW w AS (PARTITION BY "Region", "Type" ORDER BY "Date" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT "Date", "Region", "Type", CASE WHEN n = 12 THEN lo END AS rolling_12_mean
FROM framed
