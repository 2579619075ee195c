SELECT model_name, count(DISTINCT version) AS versions,
       max(version) AS latest_version,
       CAST(arg_max(registered_at, version) AT TIME ZONE 'UTC' AS TIMESTAMP) AS latest_registered_at,
       max(version) + 1 AS next_version
FROM model_registry
GROUP BY model_name
