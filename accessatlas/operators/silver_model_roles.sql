-- Model roles per day with table, row-rule, column-rule and member counts.
WITH mx AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM model_security GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM model_security o JOIN mx
    ON o.snapshot_date = mx.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM mx.k AND o.landed_at = mx.m
), roles AS (
  SELECT snapshot_date, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id, unnest(roles) AS r FROM latest
)
SELECT snapshot_date, item_id, workspace_id, r.name AS role_name,
       CASE WHEN length(r.description) > 0 THEN substr(r.description, 1, 500) END AS description,
       r.modelPermission AS model_permission,
       coalesce(len(r.tablePermissions), 0)::INT AS table_count,
       coalesce(len(list_filter(r.tablePermissions,
                lambda t: regexp_replace(t.filterExpression, '^\s+|\s+$', '', 'g') <> '')), 0)::INT AS rls_rule_count,
       coalesce(list_sum(list_transform(r.tablePermissions, lambda t: coalesce(len(list_filter(t.columnPermissions,
                lambda c: lower(c.metadataPermission) IS NULL OR lower(c.metadataPermission) IN ('', 'none'))), 0))), 0)::INT
         AS cls_rule_count,
       coalesce(len(r.members), 0)::INT AS member_count
FROM roles WHERE r IS NOT NULL
