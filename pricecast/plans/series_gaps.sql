WITH panel AS ({{clean_panel}}),
spans AS (
  SELECT "Region", "Type", "Date", min("Date") OVER (PARTITION BY "Region", "Type") AS first_date
  FROM panel
)
SELECT "Region", "Type", min("Date") AS first_date, max("Date") AS last_date,
       count(*) AS weeks_present,
       CAST(date_diff('day', min("Date"), max("Date")) // 7 + 1
            - count(*) FILTER (WHERE date_diff('day', first_date, "Date") % 7 = 0) AS BIGINT) AS weeks_missing
FROM spans
GROUP BY 1, 2
