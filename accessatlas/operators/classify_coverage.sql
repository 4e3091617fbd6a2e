-- Scan outcome re-derived from the landed error text, against the landed status.
WITH mx AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM onelake_security GROUP BY ALL
), latest AS (
  SELECT o.* FROM onelake_security o JOIN mx
    ON o.snapshot_date = mx.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM mx.k AND o.landed_at = mx.m
), s AS (
  SELECT snapshot_date, lower(itemId) AS item_id,
         CASE WHEN coverageStatus <> '' THEN coverageStatus
              WHEN coalesce(accessDenied, false) THEN 'AccessDenied' ELSE 'Ok' END AS landed_status,
         error, regexp_extract(error, 'HTTP (\d+)', 1) AS code
  FROM latest
), d AS (
  SELECT snapshot_date, item_id, landed_status,
         CASE WHEN coalesce(length(error), 0) = 0 THEN landed_status
              WHEN contains(error, 'UniversalSecurityFeatureDisabled') THEN 'FeatureDisabled'
              WHEN code IN ('401', '403') THEN 'AccessDenied'
              WHEN code IN ('400', '404') THEN 'NotSupported'
              ELSE 'Error' END AS derived_status
  FROM s
), one AS (
  SELECT snapshot_date, item_id, min([landed_status, derived_status]) AS p FROM d GROUP BY ALL
)
SELECT snapshot_date, item_id, p[1] AS landed_status, p[2] AS derived_status, p[2] = p[1] AS agrees FROM one
