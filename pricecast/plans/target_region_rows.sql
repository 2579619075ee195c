WITH feats AS ({{feature_table}})
SELECT * FROM feats
WHERE "Region" IN (SELECT region FROM param_entries)
