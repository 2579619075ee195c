WITH panel AS ({{clean_panel}}),
pivoted AS (
SELECT "Date", "Region",
       max(CASE WHEN "Type" = 'conventional' THEN "AveragePrice" END) AS "AveragePrice_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "AveragePrice" END) AS "AveragePrice_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "TotalVolume" END) AS "TotalVolume_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "TotalVolume" END) AS "TotalVolume_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "4046" END) AS "4046_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "4046" END) AS "4046_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "4225" END) AS "4225_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "4225" END) AS "4225_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "4770" END) AS "4770_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "4770" END) AS "4770_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "TotalBags" END) AS "TotalBags_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "TotalBags" END) AS "TotalBags_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "SmallBags" END) AS "SmallBags_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "SmallBags" END) AS "SmallBags_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "LargeBags" END) AS "LargeBags_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "LargeBags" END) AS "LargeBags_organic",
       max(CASE WHEN "Type" = 'conventional' THEN "XLargeBags" END) AS "XLargeBags_conventional",
       max(CASE WHEN "Type" = 'organic' THEN "XLargeBags" END) AS "XLargeBags_organic"
FROM panel
GROUP BY 1, 2
),
combined AS (
SELECT "Date", "Region",
       CASE WHEN coalesce(sum("TotalVolume"), 0) = 0 THEN NULL
            ELSE coalesce(sum("AveragePrice" * "TotalVolume"), 0) / sum("TotalVolume") END AS "AveragePrice_combined",
       coalesce(sum("TotalVolume"), 0) AS "TotalVolume_combined",
       coalesce(sum("4046"), 0) AS "4046_combined",
       coalesce(sum("4225"), 0) AS "4225_combined",
       coalesce(sum("4770"), 0) AS "4770_combined",
       coalesce(sum("TotalBags"), 0) AS "TotalBags_combined",
       coalesce(sum("SmallBags"), 0) AS "SmallBags_combined",
       coalesce(sum("LargeBags"), 0) AS "LargeBags_combined",
       coalesce(sum("XLargeBags"), 0) AS "XLargeBags_combined"
FROM panel
GROUP BY 1, 2
)
SELECT t."Date", t."Region", t."Type", t."AveragePrice", p."AveragePrice_conventional", p."AveragePrice_organic", p."TotalVolume_conventional", p."TotalVolume_organic", p."4046_conventional", p."4046_organic", p."4225_conventional", p."4225_organic", p."4770_conventional", p."4770_organic", p."TotalBags_conventional", p."TotalBags_organic", p."SmallBags_conventional", p."SmallBags_organic", p."LargeBags_conventional", p."LargeBags_organic", p."XLargeBags_conventional", p."XLargeBags_organic", c."AveragePrice_combined", c."TotalVolume_combined", c."4046_combined", c."4225_combined", c."4770_combined", c."TotalBags_combined", c."SmallBags_combined", c."LargeBags_combined", c."XLargeBags_combined"
FROM panel t
JOIN pivoted p ON p."Date" = t."Date" AND p."Region" = t."Region"
JOIN combined c ON c."Date" = t."Date" AND c."Region" = t."Region"
