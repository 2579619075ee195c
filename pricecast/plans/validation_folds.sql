WITH panel AS ({{clean_panel}}),
positions AS (
  SELECT "Date", "Region", "Type",
         dense_rank() OVER (PARTITION BY "Region" ORDER BY "Date") AS p
  FROM panel
), sized AS (
  SELECT *, max(p) OVER (PARTITION BY "Region") AS n FROM positions
), per_fold AS (
  SELECT *, unnest([1, 2, 3]) AS fold FROM sized
), bounds AS (
  SELECT *, n - (3 - fold + 1) * 13 + 1 AS test_start, n - (3 - fold) * 13 AS test_end FROM per_fold
), roles AS (
  SELECT *,
         CASE WHEN p BETWEEN test_start AND test_end THEN 'test'
              WHEN p <= test_start - 3 - 1 THEN 'train' END AS role
  FROM bounds
  WHERE test_start >= 1 AND test_start - 3 - 1 >= 1
)
SELECT CAST(fold AS INTEGER) AS fold, "Date", "Region", "Type", role
FROM roles
WHERE role IS NOT NULL
