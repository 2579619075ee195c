WITH panel AS ({{clean_panel}})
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
