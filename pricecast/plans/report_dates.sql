SELECT report_id,
       any_value(week_date) AS date_text,
       CASE WHEN regexp_full_match(any_value(week_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(any_value(week_date), '%Y-%m-%d') AS DATE) END AS report_date
FROM weekly_reports
GROUP BY report_id
