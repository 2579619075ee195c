WITH stage AS ({{stage_one}})
SELECT "Date", "Region", "Type",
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
       lag("XLargeBags_combined", 4) OVER (PARTITION BY "Region", "Type" ORDER BY "Date") AS "XLargeBags_combined_lag_4"
FROM stage
