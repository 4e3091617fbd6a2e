-- Row filters (RLS) and hidden columns (CLS) of model roles per day.
WITH mx AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM model_security GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM model_security o JOIN mx
    ON o.snapshot_date = mx.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM mx.k AND o.landed_at = mx.m
), roles AS (
  SELECT snapshot_date, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id, unnest(roles) AS r FROM latest
), t AS (
  SELECT snapshot_date, item_id, workspace_id, r.name AS role_name, unnest(r.tablePermissions) AS t
  FROM roles WHERE r IS NOT NULL
), tt AS (
  SELECT *, regexp_replace(t.filterExpression, '^\s+|\s+$', '', 'g') AS expr FROM t WHERE t IS NOT NULL
), c AS (
  SELECT snapshot_date, item_id, workspace_id, role_name, t.name AS table_name, unnest(t.columnPermissions) AS c FROM tt
)
SELECT snapshot_date, item_id, workspace_id, role_name, 'RLS' AS rule_type, t.name AS table_name,
       NULL::VARCHAR AS column_name, substr(expr, 1, 2000) AS rule_expression,
       (contains(upper(expr), 'USERPRINCIPALNAME') OR contains(upper(expr), 'USERNAME(')
        OR contains(upper(expr), 'CUSTOMDATA')) AS is_dynamic, NULL::VARCHAR AS permission
FROM tt WHERE expr <> ''
UNION ALL
SELECT snapshot_date, item_id, workspace_id, role_name, 'CLS', table_name, c.name, NULL, false,
       coalesce(nullif(lower(c.metadataPermission), ''), 'none')
FROM c WHERE c IS NOT NULL
  AND (lower(c.metadataPermission) IS NULL OR lower(c.metadataPermission) IN ('', 'none'))
