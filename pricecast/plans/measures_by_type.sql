WITH panel AS ({{clean_panel}})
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
