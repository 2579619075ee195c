WITH stage AS ({{stage_one}}),
rows AS (
  SELECT "Region", "AveragePrice" AS y,
         lag("AveragePrice_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS x,
         row_number() OVER (PARTITION BY "Region" ORDER BY "Date", "Type") AS seq,
         count(*) OVER (PARTITION BY "Region") AS n
  FROM stage
), split AS (
  SELECT *, seq > n - CAST(ceil(n / 5.0) AS BIGINT) AS is_test FROM rows
), means AS (
  SELECT "Region", count(*) FILTER (WHERE NOT is_test AND x IS NOT NULL AND y IS NOT NULL) AS n_fit,
         avg(x) FILTER (WHERE NOT is_test AND x IS NOT NULL AND y IS NOT NULL) AS mx,
         avg(y) FILTER (WHERE NOT is_test AND x IS NOT NULL AND y IS NOT NULL) AS my
  FROM split GROUP BY 1
), moments AS (
  SELECT s."Region", m.n_fit, m.mx, m.my,
         sum((s.x - m.mx) ^ 2) FILTER (WHERE NOT s.is_test AND s.x IS NOT NULL AND s.y IS NOT NULL) AS sxx,
         sum((s.x - m.mx) * (s.y - m.my)) FILTER (WHERE NOT s.is_test AND s.x IS NOT NULL AND s.y IS NOT NULL) AS sxy
  FROM split s JOIN means m USING ("Region")
  GROUP BY 1, 2, 3, 4
), coef AS (
  SELECT "Region", n_fit,
         CASE WHEN n_fit > 0 THEN my - (sxy / (sxx + 1)) * mx END AS intercept,
         CASE WHEN n_fit > 0 THEN sxy / (sxx + 1) END AS slope
  FROM moments
)
SELECT c."Region", c.n_fit, c.intercept, c.slope,
       count(*) FILTER (WHERE s.is_test AND s.x IS NOT NULL AND s.y IS NOT NULL) AS scored_rows,
       avg((s.y - (c.intercept + c.slope * s.x)) ^ 2) FILTER (WHERE s.is_test AND s.x IS NOT NULL AND s.y IS NOT NULL) AS mse,
       avg(abs(s.y - (c.intercept + c.slope * s.x)) / greatest(abs(s.y), 2.220446049250313e-16))
         FILTER (WHERE s.is_test AND s.x IS NOT NULL AND s.y IS NOT NULL) AS mape
FROM coef c JOIN split s USING ("Region")
GROUP BY 1, 2, 3, 4
