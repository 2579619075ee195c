WITH panel AS ({{clean_panel}}),
origins AS (SELECT "Region", min("Date") AS origin_date FROM panel GROUP BY 1)
SELECT p."Date", p."Region", p."Type", o.origin_date,
       CAST(floor(date_diff('day', o.origin_date, p."Date") / 7) AS BIGINT) AS "TimeIndex"
FROM panel p JOIN origins o USING ("Region")
