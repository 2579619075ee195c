WITH scored AS ({{linear_scores}}),
panel AS ({{clean_panel}}),
ranked AS (
  SELECT "Date", "Region", "Type",
         lag("AveragePrice", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS naive,
         row_number() OVER (PARTITION BY "Region" ORDER BY "Date", "Type") AS seq,
         count(*) OVER (PARTITION BY "Region") AS n
  FROM panel
), test_rows AS (
  SELECT s."Region", s.actual, s.prediction, r.naive,
         s.actual IS NOT NULL AND s.prediction IS NOT NULL AND r.naive IS NOT NULL AS ok
  FROM scored s JOIN ranked r ON r."Date" = s."Date" AND r."Region" = s."Region" AND r."Type" = s."Type"
  WHERE r.seq > r.n - CAST(ceil(r.n / 5.0) AS BIGINT)
), errors AS (
  SELECT "Region",
         count(*) FILTER (WHERE ok) AS scored_rows,
         avg((actual - prediction) ^ 2) FILTER (WHERE ok) AS model_mse,
         avg((actual - naive) ^ 2) FILTER (WHERE ok) AS naive_mse,
         avg(abs(actual - prediction) / greatest(abs(actual), 2.220446049250313e-16)) FILTER (WHERE ok) AS model_mape,
         avg(abs(actual - naive) / greatest(abs(actual), 2.220446049250313e-16)) FILTER (WHERE ok) AS naive_mape
  FROM test_rows
  GROUP BY "Region"
)
SELECT "Region", scored_rows, model_mse, naive_mse, model_mape, naive_mape,
       CASE WHEN model_mse IS NOT NULL AND naive_mse IS NOT NULL THEN model_mse < naive_mse END AS model_better
FROM errors
