WITH feats AS ({{feature_table}})
SELECT "Date", "Region", "Type", "AveragePrice_conventional_lag_4", "AveragePrice_organic_lag_4", "AveragePrice_combined_lag_4", "TotalVolume_conventional_lag_4", "TotalVolume_organic_lag_4", "TotalVolume_combined_lag_4", "4046_conventional_lag_4", "4046_organic_lag_4", "4046_combined_lag_4", "4225_conventional_lag_4", "4225_organic_lag_4", "4225_combined_lag_4", "4770_conventional_lag_4", "4770_organic_lag_4", "4770_combined_lag_4", "TotalBags_conventional_lag_4", "TotalBags_organic_lag_4", "TotalBags_combined_lag_4", "SmallBags_conventional_lag_4", "SmallBags_organic_lag_4", "SmallBags_combined_lag_4", "LargeBags_conventional_lag_4", "LargeBags_organic_lag_4", "LargeBags_combined_lag_4", "XLargeBags_conventional_lag_4", "XLargeBags_organic_lag_4", "XLargeBags_combined_lag_4", "National_AveragePrice_combined_lag_4", "Year", "Day", "MonthSin", "MonthCos", "DayofWeekSin", "DayofWeekCos", "WeekofYearSin", "WeekofYearCos", "QuarterSin", "QuarterCos", "TimeIndex", "rolling_12_mean", "rolling_12_std", "rolling_12_max", "rolling_12_min", "Type_conventional", "Type_organic"
FROM feats
QUALIFY row_number() OVER (PARTITION BY "Region" ORDER BY "Date", "Type") = 1
