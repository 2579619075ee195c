WITH tagged AS (
  SELECT report_id, week_date, region, type, loaded_at,
         CASE WHEN regexp_full_match(week_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(week_date, '%Y-%m-%d') AS DATE) END AS clean_date,
         lower(trim(type)) AS clean_type
  FROM weekly_reports
), reasons AS (
  SELECT *,
         CASE WHEN clean_date IS NULL THEN 'bad_date'
              WHEN region IS NULL OR region = '' THEN 'missing_region'
              WHEN clean_type IS NULL OR clean_type NOT IN ('conventional', 'organic') THEN 'bad_type'
         END AS reason
  FROM tagged
)
SELECT DISTINCT report_id, reason, week_date AS date_text, region, type,
       CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM reasons
WHERE reason IS NOT NULL
