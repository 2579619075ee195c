WITH panel AS ({{clean_panel}}),
dates AS (SELECT DISTINCT "Date" FROM panel)
SELECT "Date",
       CAST(year("Date") AS INTEGER) AS "Year",
       CAST(day("Date") AS INTEGER) AS "Day",
       sin(2 * pi() * month("Date") / 12) AS "MonthSin",
       cos(2 * pi() * month("Date") / 12) AS "MonthCos",
       sin(2 * pi() * (isodow("Date") - 1) / 7) AS "DayofWeekSin",
       cos(2 * pi() * (isodow("Date") - 1) / 7) AS "DayofWeekCos",
       sin(2 * pi() * weekofyear("Date") / 52) AS "WeekofYearSin",
       cos(2 * pi() * weekofyear("Date") / 52) AS "WeekofYearCos",
       sin(2 * pi() * quarter("Date") / 4) AS "QuarterSin",
       cos(2 * pi() * quarter("Date") / 4) AS "QuarterCos"
FROM dates
