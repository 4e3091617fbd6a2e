-- Per model and day: could its security be read, and what does it hold.
WITH r AS (
  SELECT snapshot_date, landed_at, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id, itemName AS item_name,
         coalesce(nullif(coverageStatus, ''), 'Ok') AS coverage_status,
         coalesce(len(roles), 0)::INT AS role_count,
         coalesce(list_sum(list_transform(roles, lambda x: coalesce(len(list_filter(x.tablePermissions,
                lambda t: regexp_replace(t.filterExpression, '^\s+|\s+$', '', 'g') <> '')), 0))), 0)::INT AS rls_rule_count,
         coalesce(list_sum(list_transform(roles, lambda x: coalesce(list_sum(list_transform(x.tablePermissions,
                lambda t: coalesce(len(list_filter(t.columnPermissions, lambda c: lower(c.metadataPermission) IS NULL
                     OR lower(c.metadataPermission) IN ('', 'none'))), 0))), 0))), 0)::INT AS cls_rule_count,
         coalesce(nullif(roleMemberStatus, ''), CASE WHEN len(roles) > 0 THEN 'Unknown' END, 'Ok') AS member_status,
         CASE WHEN length(error) > 0 THEN substr(error, 1, 500) END AS error
  FROM model_security
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, item_id ORDER BY landed_at DESC,
         coverage_status NULLS LAST, role_count NULLS LAST, workspace_id NULLS LAST, item_name NULLS LAST,
         rls_rule_count NULLS LAST, cls_rule_count NULLS LAST, member_status NULLS LAST, error NULLS LAST) AS rn
  FROM r
)
SELECT snapshot_date, item_id, workspace_id, item_name, coverage_status, role_count, rls_rule_count,
       cls_rule_count, member_status, error
FROM ranked WHERE rn = 1
