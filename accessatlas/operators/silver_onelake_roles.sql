-- Data-access roles per item and day with a stable role id.
WITH mx AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM onelake_security GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM onelake_security o JOIN mx
    ON o.snapshot_date = mx.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM mx.k AND o.landed_at = mx.m
), roles AS (
  SELECT snapshot_date, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id, unnest(roles) AS r FROM latest
), rr AS (
  SELECT snapshot_date, item_id, workspace_id,
         coalesce(lower(nullif(r.id, '')), lower(coalesce(item_id, 'None') || ':' || coalesce(r.name, 'None'))) AS role_id, r
  FROM roles WHERE r IS NOT NULL
)
SELECT snapshot_date, role_id, item_id, workspace_id, r.name AS role_name,
       coalesce(lower(r.name) = 'defaultreader', false) AS is_default
FROM rr
