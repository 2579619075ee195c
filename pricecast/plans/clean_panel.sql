-- NaN is tested through its text form: the optimizer trusts Parquet statistics,
-- which leave NaN out, and can fold isnan() to false.
WITH tagged AS (
  SELECT *,
         CASE WHEN regexp_full_match(week_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(week_date, '%Y-%m-%d') AS DATE) END AS clean_date,
         lower(trim(type)) AS clean_type
  FROM weekly_reports
), good AS (
  SELECT * FROM tagged
  WHERE clean_date IS NOT NULL AND region IS NOT NULL AND region <> ''
    AND clean_type IN ('conventional', 'organic')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY clean_date, region, clean_type
                               ORDER BY loaded_at DESC, report_id DESC) AS rn
  FROM good
)
SELECT clean_date AS "Date", region AS "Region", clean_type AS "Type",
       CASE WHEN CAST(average_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE average_price END AS "AveragePrice",
       CASE WHEN CAST(total_volume AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_volume END AS "TotalVolume",
       CASE WHEN CAST(plu_4046 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE plu_4046 END AS "4046",
       CASE WHEN CAST(plu_4225 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE plu_4225 END AS "4225",
       CASE WHEN CAST(plu_4770 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE plu_4770 END AS "4770",
       CASE WHEN CAST(total_bags AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_bags END AS "TotalBags",
       CASE WHEN CAST(small_bags AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE small_bags END AS "SmallBags",
       CASE WHEN CAST(large_bags AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE large_bags END AS "LargeBags",
       CASE WHEN CAST(xlarge_bags AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE xlarge_bags END AS "XLargeBags",
       CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM ranked
WHERE rn = 1
