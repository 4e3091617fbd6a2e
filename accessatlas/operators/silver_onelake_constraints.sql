-- Column and row constraints of data-access roles, one row per constraint.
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
), d AS (
  SELECT snapshot_date, role_id, item_id, workspace_id, unnest(r.decisionRules) AS d FROM rr
), c AS (
  SELECT snapshot_date, role_id, item_id, workspace_id, d.effect AS rule_effect, unnest(d.constraints.columns) AS c
  FROM d WHERE d IS NOT NULL
), w AS (
  SELECT snapshot_date, role_id, item_id, workspace_id, d.effect AS rule_effect, unnest(d.constraints.rows) AS w
  FROM d WHERE d IS NOT NULL
)
SELECT snapshot_date, role_id, item_id, workspace_id, 'Column' AS constraint_type, c.tablePath AS table_path,
       coalesce(nullif(c.columnEffect, ''), rule_effect) AS effect,
       CASE WHEN len(c.columnNames) > 0 THEN array_to_string(c.columnNames, ',') END AS columns,
       coalesce(len(c.columnNames), 0)::INT AS column_count, NULL::VARCHAR AS rule_expression,
       nullif(array_to_string(c.columnAction, ','), '') AS actions
FROM c WHERE c IS NOT NULL
UNION ALL
SELECT snapshot_date, role_id, item_id, workspace_id, 'Row', w.tablePath, rule_effect, NULL, 0,
       CASE WHEN length(w.value) > 0 THEN substr(w.value, 1, 2000) END, NULL
FROM w WHERE w IS NOT NULL
