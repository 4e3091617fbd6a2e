-- Per day: models inspected, read gaps, models defining row or column rules, memberships.
WITH cov AS (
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
), mem AS (
WITH sp AS (
  SELECT *, CASE WHEN json_valid(payload) THEN lower(json_extract_string(payload, '$.id')) END AS k
  FROM scanner_payload
), spm AS (
  SELECT snapshot_date, k, max(landed_at) AS m FROM sp GROUP BY ALL
), lat AS (
  SELECT DISTINCT sp.snapshot_date, sp.payload FROM sp JOIN spm
    ON sp.snapshot_date = spm.snapshot_date AND sp.k IS NOT DISTINCT FROM spm.k AND sp.landed_at = spm.m
  WHERE json_valid(sp.payload) AND json_type(sp.payload) = 'OBJECT'
), kv AS (
  SELECT snapshot_date, payload, unnest(json_keys(payload)) AS key FROM lat
), coll AS (
  SELECT snapshot_date, lower(json_extract_string(payload, '$.id')) AS workspace_id,
         json_extract_string(payload, '$.name') AS workspace_name, key,
         json_extract(payload, '$."' || key || '"') AS v
  FROM kv
  WHERE key NOT IN ('id', 'name', 'type', 'state', 'isOnDedicatedCapacity', 'capacityId',
                    'defaultDatasetStorageFormat', 'description', 'users', 'reportsCount',
                    'hasWorkspaceLevelSettings')
), el AS (
  SELECT snapshot_date, workspace_id, workspace_name,
         CASE key WHEN 'reports' THEN 'Report' WHEN 'dashboards' THEN 'Dashboard'
                  WHEN 'datasets' THEN 'SemanticModel' WHEN 'dataflows' THEN 'Dataflow'
                  WHEN 'datamarts' THEN 'Datamart' WHEN 'warehouses' THEN 'Warehouse' ELSE key END AS item_type,
         unnest(json_extract(v, '$[*]')) AS e
  FROM coll WHERE json_type(v) = 'ARRAY' AND json_type(json_extract(v, '$[0]')) = 'OBJECT'
), obj AS (
  SELECT *, lower(json_extract_string(e, '$.id')) AS item_id
  FROM el WHERE json_type(e) = 'OBJECT' AND length(json_extract_string(e, '$.id')) > 0
), rls AS (
  SELECT snapshot_date, item_id, workspace_id, unnest(json_extract(e, '$.rowLevelSecurity[*]')) AS r FROM obj
), rm AS (
  SELECT snapshot_date, item_id, workspace_id, json_extract_string(r, '$.name') AS rls_role,
         coalesce(json_array_length(json_extract(r, '$.tables')), 0)::INT AS table_count,
         json_extract(r, '$.members[*]') AS ms
  FROM rls WHERE json_type(r) = 'OBJECT'
), a AS (
  SELECT snapshot_date, item_id, workspace_id, rls_role, table_count, unnest(ms) AS m FROM rm WHERE len(ms) > 0
  UNION ALL
  SELECT snapshot_date, item_id, workspace_id, rls_role, table_count, NULL FROM rm WHERE coalesce(len(ms), 0) = 0
), mx AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM model_security GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM model_security o JOIN mx
    ON o.snapshot_date = mx.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM mx.k AND o.landed_at = mx.m
), roles AS (
  SELECT snapshot_date, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id, unnest(roles) AS r FROM latest
), b AS (
  SELECT snapshot_date, item_id, workspace_id, r.name AS rls_role,
         coalesce(len(r.tablePermissions), 0)::INT AS table_count, unnest(r.members) AS m
  FROM roles WHERE r IS NOT NULL AND len(r.members) > 0
  UNION ALL
  SELECT snapshot_date, item_id, workspace_id, r.name, coalesce(len(r.tablePermissions), 0)::INT, NULL
  FROM roles WHERE r IS NOT NULL AND coalesce(len(r.members), 0) = 0
)
SELECT snapshot_date, item_id, workspace_id, rls_role,
       lower(nullif(json_extract_string(m, '$.graphId'), '')) AS principal_id,
       json_extract_string(m, '$.memberName') AS principal_upn,
       json_extract_string(m, '$.memberType') AS member_type, table_count
FROM a
UNION ALL
SELECT snapshot_date, item_id, workspace_id, rls_role, lower(nullif(m.graphId, '')),
       nullif(split_part(m.memberName, '#', 1), ''),
       CASE WHEN m IS NOT NULL THEN coalesce(nullif(m.memberType, ''), 'User') END, table_count
FROM b
), c AS (
  SELECT snapshot_date, count(*) AS models_inspected,
         count(*) FILTER (WHERE coverage_status IN ('AccessDenied', 'Error')) AS read_gaps,
         count(*) FILTER (WHERE rls_rule_count > 0) AS models_with_rls,
         count(*) FILTER (WHERE cls_rule_count > 0) AS models_with_cls FROM cov GROUP BY ALL
), m AS (
  SELECT snapshot_date, count(*) AS rls_memberships,
         count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) AS models_with_rls_members
  FROM mem GROUP BY ALL
)
SELECT c.snapshot_date, models_inspected, read_gaps, models_with_rls, models_with_cls,
       (models_inspected - read_gaps) / models_inspected AS coverage_pct,
       coalesce(rls_memberships, 0) AS rls_memberships, coalesce(models_with_rls_members, 0) AS models_with_rls_members
FROM c LEFT JOIN m USING (snapshot_date)
