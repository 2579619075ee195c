WITH panel AS ({{clean_panel}})
SELECT "Date", "Region", "Type",
       coalesce("Type" = 'conventional', false) AS "Type_conventional",
       coalesce("Type" = 'organic', false) AS "Type_organic"
FROM panel
