WITH tagged AS (
  SELECT DISTINCT report_id, average_price, region, loaded_at,
         CASE WHEN regexp_full_match(week_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(week_date, '%Y-%m-%d') AS DATE) END AS clean_date,
         lower(trim(type)) AS clean_type
  FROM weekly_reports
), good AS (
  SELECT * FROM tagged
  WHERE clean_date IS NOT NULL AND region IS NOT NULL AND region <> ''
    AND clean_type IN ('conventional', 'organic')
)
SELECT clean_date AS "Date", region AS "Region", clean_type AS "Type",
       count(*) AS versions,
       arg_max(report_id, (loaded_at, report_id)) AS kept_report_id,
       CAST(min(loaded_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_loaded_at,
       CAST(max(loaded_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_loaded_at,
       arg_max(average_price, (loaded_at, report_id)) IS DISTINCT FROM
         arg_min(average_price, (loaded_at, report_id)) AS price_changed
FROM good
GROUP BY 1, 2, 3
HAVING count(*) >= 2
