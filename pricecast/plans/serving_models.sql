WITH latest AS (
  SELECT * FROM model_registry
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
), usable AS (
  SELECT * FROM latest
  WHERE region IS NOT NULL AND region <> '' AND signature IS NOT NULL AND len(signature) > 0
    AND intercept IS NOT NULL AND coefficients IS NOT NULL
)
SELECT region AS "Region", model_name, version,
       CAST(registered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS registered_at, run_id, uri,
       CAST(len(signature) AS INTEGER) AS n_features
FROM usable
QUALIFY row_number() OVER (PARTITION BY region ORDER BY registered_at DESC, model_name DESC) = 1
