WITH latest AS (
  SELECT * FROM model_registry
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
), served AS (
  SELECT DISTINCT region FROM latest
  WHERE region IS NOT NULL AND region <> '' AND signature IS NOT NULL AND len(signature) > 0
    AND intercept IS NOT NULL AND coefficients IS NOT NULL
), requests AS (
  SELECT request_id, any_value(region) AS region,
         CAST(min(received_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at
  FROM score_requests GROUP BY request_id
)
SELECT r.request_id, r.region, r.received_at
FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM served s WHERE s.region = r.region)
