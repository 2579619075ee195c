WITH stage AS ({{stage_one}}),
lags AS (
  SELECT "Date", "Region", "Type", "AveragePrice",
         lag("AveragePrice_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "AveragePrice_conventional_lag_4",
         lag("AveragePrice_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "AveragePrice_organic_lag_4",
         lag("AveragePrice_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "AveragePrice_combined_lag_4",
         lag("TotalVolume_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "TotalVolume_conventional_lag_4",
         lag("TotalVolume_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "TotalVolume_organic_lag_4",
         lag("TotalVolume_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "TotalVolume_combined_lag_4",
         lag("4046_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4046_conventional_lag_4",
         lag("4046_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4046_organic_lag_4",
         lag("4046_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4046_combined_lag_4",
         lag("4225_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4225_conventional_lag_4",
         lag("4225_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4225_organic_lag_4",
         lag("4225_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4225_combined_lag_4",
         lag("4770_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4770_conventional_lag_4",
         lag("4770_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4770_organic_lag_4",
         lag("4770_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "4770_combined_lag_4",
         lag("TotalBags_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "TotalBags_conventional_lag_4",
         lag("TotalBags_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "TotalBags_organic_lag_4",
         lag("TotalBags_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "TotalBags_combined_lag_4",
         lag("SmallBags_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "SmallBags_conventional_lag_4",
         lag("SmallBags_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "SmallBags_organic_lag_4",
         lag("SmallBags_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "SmallBags_combined_lag_4",
         lag("LargeBags_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "LargeBags_conventional_lag_4",
         lag("LargeBags_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "LargeBags_organic_lag_4",
         lag("LargeBags_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "LargeBags_combined_lag_4",
         lag("XLargeBags_conventional", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "XLargeBags_conventional_lag_4",
         lag("XLargeBags_organic", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "XLargeBags_organic_lag_4",
         lag("XLargeBags_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "XLargeBags_combined_lag_4",
         min("Date") OVER (PARTITION BY "Region") AS origin_date
  FROM stage
),
rolled AS (
  SELECT *,
         count("AveragePrice_combined_lag_4") OVER (PARTITION BY "Region", "Type" ORDER BY "Date" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll_n,
         avg("AveragePrice_combined_lag_4") OVER (PARTITION BY "Region", "Type" ORDER BY "Date" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll_mean,
         stddev_samp("AveragePrice_combined_lag_4") OVER (PARTITION BY "Region", "Type" ORDER BY "Date" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll_std,
         max("AveragePrice_combined_lag_4") OVER (PARTITION BY "Region", "Type" ORDER BY "Date" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll_max,
         min("AveragePrice_combined_lag_4") OVER (PARTITION BY "Region", "Type" ORDER BY "Date" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll_min
  FROM lags
),
lender AS (
  SELECT "Date", "Type", lag("AveragePrice_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS x
  FROM stage
  WHERE "Region" = 'National'
)
SELECT r."Date", r."Region", r."Type", r."AveragePrice",
       r."AveragePrice_conventional_lag_4",
       r."AveragePrice_organic_lag_4",
       r."AveragePrice_combined_lag_4",
       r."TotalVolume_conventional_lag_4",
       r."TotalVolume_organic_lag_4",
       r."TotalVolume_combined_lag_4",
       r."4046_conventional_lag_4",
       r."4046_organic_lag_4",
       r."4046_combined_lag_4",
       r."4225_conventional_lag_4",
       r."4225_organic_lag_4",
       r."4225_combined_lag_4",
       r."4770_conventional_lag_4",
       r."4770_organic_lag_4",
       r."4770_combined_lag_4",
       r."TotalBags_conventional_lag_4",
       r."TotalBags_organic_lag_4",
       r."TotalBags_combined_lag_4",
       r."SmallBags_conventional_lag_4",
       r."SmallBags_organic_lag_4",
       r."SmallBags_combined_lag_4",
       r."LargeBags_conventional_lag_4",
       r."LargeBags_organic_lag_4",
       r."LargeBags_combined_lag_4",
       r."XLargeBags_conventional_lag_4",
       r."XLargeBags_organic_lag_4",
       r."XLargeBags_combined_lag_4",
       CASE WHEN r."Region" <> 'National' THEN l.x END AS "National_AveragePrice_combined_lag_4",
       CAST(year(r."Date") AS INTEGER) AS "Year",
       CAST(day(r."Date") AS INTEGER) AS "Day",
       sin(2 * pi() * month(r."Date") / 12) AS "MonthSin",
       cos(2 * pi() * month(r."Date") / 12) AS "MonthCos",
       sin(2 * pi() * (isodow(r."Date") - 1) / 7) AS "DayofWeekSin",
       cos(2 * pi() * (isodow(r."Date") - 1) / 7) AS "DayofWeekCos",
       sin(2 * pi() * weekofyear(r."Date") / 52) AS "WeekofYearSin",
       cos(2 * pi() * weekofyear(r."Date") / 52) AS "WeekofYearCos",
       sin(2 * pi() * quarter(r."Date") / 4) AS "QuarterSin",
       cos(2 * pi() * quarter(r."Date") / 4) AS "QuarterCos",
       CAST(floor(date_diff('day', r.origin_date, r."Date") / 7) AS BIGINT) AS "TimeIndex",
       CASE WHEN roll_n = 12 THEN roll_mean END AS rolling_12_mean,
       CASE WHEN roll_n = 12 THEN roll_std END AS rolling_12_std,
       CASE WHEN roll_n = 12 THEN roll_max END AS rolling_12_max,
       CASE WHEN roll_n = 12 THEN roll_min END AS rolling_12_min,
       coalesce(r."Type" = 'conventional', false) AS "Type_conventional",
       coalesce(r."Type" = 'organic', false) AS "Type_organic"
FROM rolled r
LEFT JOIN lender l ON l."Date" = r."Date" AND l."Type" = r."Type"
