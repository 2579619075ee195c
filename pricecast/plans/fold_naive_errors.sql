WITH folds AS ({{validation_folds}}),
panel AS ({{clean_panel}}),
lagged AS (
  SELECT "Date", "Region", "Type", "AveragePrice" AS actual,
         lag("AveragePrice", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS forecast
  FROM panel
), test_rows AS (
  SELECT f."Region", f.fold, l.actual, l.forecast, l.actual IS NOT NULL AND l.forecast IS NOT NULL AS ok
  FROM folds f JOIN lagged l ON l."Date" = f."Date" AND l."Region" = f."Region" AND l."Type" = f."Type"
  WHERE f.role = 'test'
)
SELECT "Region", fold, count(*) AS test_rows,
       count(*) FILTER (WHERE ok) AS scored_rows,
       avg((actual - forecast) ^ 2) FILTER (WHERE ok) AS mse,
       avg(abs(actual - forecast) / greatest(abs(actual), 2.220446049250313e-16)) FILTER (WHERE ok) AS mape
FROM test_rows
GROUP BY "Region", fold
