WITH feats AS ({{feature_table}}),
latest AS (
  SELECT * FROM model_registry
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
), serving AS (
  SELECT * FROM latest
  WHERE region IS NOT NULL AND region <> '' AND signature IS NOT NULL AND len(signature) > 0
    AND intercept IS NOT NULL AND coefficients IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY registered_at DESC, model_name DESC) = 1
), wide AS (
  SELECT "Date", "Region", "Type",
         CAST("AveragePrice_conventional_lag_4" AS DOUBLE) AS "AveragePrice_conventional_lag_4",
         CAST("AveragePrice_organic_lag_4" AS DOUBLE) AS "AveragePrice_organic_lag_4",
         CAST("AveragePrice_combined_lag_4" AS DOUBLE) AS "AveragePrice_combined_lag_4",
         CAST("TotalVolume_conventional_lag_4" AS DOUBLE) AS "TotalVolume_conventional_lag_4",
         CAST("TotalVolume_organic_lag_4" AS DOUBLE) AS "TotalVolume_organic_lag_4",
         CAST("TotalVolume_combined_lag_4" AS DOUBLE) AS "TotalVolume_combined_lag_4",
         CAST("4046_conventional_lag_4" AS DOUBLE) AS "4046_conventional_lag_4",
         CAST("4046_organic_lag_4" AS DOUBLE) AS "4046_organic_lag_4",
         CAST("4046_combined_lag_4" AS DOUBLE) AS "4046_combined_lag_4",
         CAST("4225_conventional_lag_4" AS DOUBLE) AS "4225_conventional_lag_4",
         CAST("4225_organic_lag_4" AS DOUBLE) AS "4225_organic_lag_4",
         CAST("4225_combined_lag_4" AS DOUBLE) AS "4225_combined_lag_4",
         CAST("4770_conventional_lag_4" AS DOUBLE) AS "4770_conventional_lag_4",
         CAST("4770_organic_lag_4" AS DOUBLE) AS "4770_organic_lag_4",
         CAST("4770_combined_lag_4" AS DOUBLE) AS "4770_combined_lag_4",
         CAST("TotalBags_conventional_lag_4" AS DOUBLE) AS "TotalBags_conventional_lag_4",
         CAST("TotalBags_organic_lag_4" AS DOUBLE) AS "TotalBags_organic_lag_4",
         CAST("TotalBags_combined_lag_4" AS DOUBLE) AS "TotalBags_combined_lag_4",
         CAST("SmallBags_conventional_lag_4" AS DOUBLE) AS "SmallBags_conventional_lag_4",
         CAST("SmallBags_organic_lag_4" AS DOUBLE) AS "SmallBags_organic_lag_4",
         CAST("SmallBags_combined_lag_4" AS DOUBLE) AS "SmallBags_combined_lag_4",
         CAST("LargeBags_conventional_lag_4" AS DOUBLE) AS "LargeBags_conventional_lag_4",
         CAST("LargeBags_organic_lag_4" AS DOUBLE) AS "LargeBags_organic_lag_4",
         CAST("LargeBags_combined_lag_4" AS DOUBLE) AS "LargeBags_combined_lag_4",
         CAST("XLargeBags_conventional_lag_4" AS DOUBLE) AS "XLargeBags_conventional_lag_4",
         CAST("XLargeBags_organic_lag_4" AS DOUBLE) AS "XLargeBags_organic_lag_4",
         CAST("XLargeBags_combined_lag_4" AS DOUBLE) AS "XLargeBags_combined_lag_4",
         CAST("National_AveragePrice_combined_lag_4" AS DOUBLE) AS "National_AveragePrice_combined_lag_4",
         CAST("Year" AS DOUBLE) AS "Year",
         CAST("Day" AS DOUBLE) AS "Day",
         CAST("MonthSin" AS DOUBLE) AS "MonthSin",
         CAST("MonthCos" AS DOUBLE) AS "MonthCos",
         CAST("DayofWeekSin" AS DOUBLE) AS "DayofWeekSin",
         CAST("DayofWeekCos" AS DOUBLE) AS "DayofWeekCos",
         CAST("WeekofYearSin" AS DOUBLE) AS "WeekofYearSin",
         CAST("WeekofYearCos" AS DOUBLE) AS "WeekofYearCos",
         CAST("QuarterSin" AS DOUBLE) AS "QuarterSin",
         CAST("QuarterCos" AS DOUBLE) AS "QuarterCos",
         CAST("TimeIndex" AS DOUBLE) AS "TimeIndex",
         CAST("rolling_12_mean" AS DOUBLE) AS "rolling_12_mean",
         CAST("rolling_12_std" AS DOUBLE) AS "rolling_12_std",
         CAST("rolling_12_max" AS DOUBLE) AS "rolling_12_max",
         CAST("rolling_12_min" AS DOUBLE) AS "rolling_12_min",
         CAST("Type_conventional" AS DOUBLE) AS "Type_conventional",
         CAST("Type_organic" AS DOUBLE) AS "Type_organic"
  FROM feats
), long AS (
  SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR name IN ("AveragePrice_conventional_lag_4", "AveragePrice_organic_lag_4", "AveragePrice_combined_lag_4", "TotalVolume_conventional_lag_4", "TotalVolume_organic_lag_4", "TotalVolume_combined_lag_4", "4046_conventional_lag_4", "4046_organic_lag_4", "4046_combined_lag_4", "4225_conventional_lag_4", "4225_organic_lag_4", "4225_combined_lag_4", "4770_conventional_lag_4", "4770_organic_lag_4", "4770_combined_lag_4", "TotalBags_conventional_lag_4", "TotalBags_organic_lag_4", "TotalBags_combined_lag_4", "SmallBags_conventional_lag_4", "SmallBags_organic_lag_4", "SmallBags_combined_lag_4", "LargeBags_conventional_lag_4", "LargeBags_organic_lag_4", "LargeBags_combined_lag_4", "XLargeBags_conventional_lag_4", "XLargeBags_organic_lag_4", "XLargeBags_combined_lag_4", "National_AveragePrice_combined_lag_4", "Year", "Day", "MonthSin", "MonthCos", "DayofWeekSin", "DayofWeekCos", "WeekofYearSin", "WeekofYearCos", "QuarterSin", "QuarterCos", "TimeIndex", "rolling_12_mean", "rolling_12_std", "rolling_12_max", "rolling_12_min", "Type_conventional", "Type_organic"))
), coefs AS (
  SELECT region, model_name, version, intercept, unnest(coefficients) AS c FROM serving
), terms AS (
  SELECT f."Date", f."Region", f."Type", f."AveragePrice" AS actual, k.model_name, k.version, k.intercept,
         k.c.weight AS weight, l.value AS value
  FROM feats f
  JOIN coefs k ON k.region = f."Region"
  LEFT JOIN long l ON l."Date" = f."Date" AND l."Region" = f."Region" AND l."Type" = f."Type" AND l.name = k.c.name
)
SELECT "Date", "Region", "Type", actual, model_name, CAST(version AS INTEGER) AS model_version,
       CASE WHEN count(*) = count(weight * value) THEN any_value(intercept) + sum(weight * value) END AS prediction
FROM terms
GROUP BY "Date", "Region", "Type", actual, model_name, version
