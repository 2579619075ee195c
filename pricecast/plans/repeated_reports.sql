SELECT report_id, count(*) AS copies
FROM weekly_reports
GROUP BY report_id
HAVING count(*) > 1
