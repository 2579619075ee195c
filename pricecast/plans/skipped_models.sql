WITH latest AS (
  SELECT * FROM model_registry
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
), reasons AS (
  SELECT model_name, version,
         CASE WHEN region IS NULL OR region = '' THEN 'no_region_tag'
              WHEN signature IS NULL OR len(signature) = 0 THEN 'no_signature'
              WHEN intercept IS NULL OR coefficients IS NULL THEN 'load_error' END AS skip_reason
  FROM latest
)
SELECT * FROM reasons WHERE skip_reason IS NOT NULL
