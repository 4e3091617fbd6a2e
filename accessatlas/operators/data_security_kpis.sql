-- Per day: rule counts across both planes, dynamic and unassigned rules, secured items and principals.
WITH fds AS (
WITH model_rules AS (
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
), rls_members AS (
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
), constraints AS (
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
), lake_roles AS (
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
), lake_members AS (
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
), entra AS (
  SELECT snapshot_date, role_id, item_id, unnest(r.members.microsoftEntraMembers) AS m FROM rr
), items AS (
  SELECT snapshot_date, role_id, item_id, unnest(r.members.fabricItemMembers) AS m FROM rr
)
SELECT snapshot_date, role_id, item_id, lower(coalesce(m.objectId, '')) AS principal_id,
       m.objectType AS principal_type, 'EntraMember' AS source_type, NULL::VARCHAR AS source_path
FROM entra WHERE m IS NOT NULL
UNION ALL
SELECT snapshot_date, role_id, item_id, NULL::VARCHAR, 'FabricItem', 'ItemAccess', m.sourcePath
FROM items WHERE m IS NOT NULL
), wam AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), wal AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN wam
    ON a.snapshot_date = wam.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM wam.k AND a.landed_at = wam.m
), hint_rows AS (
  SELECT snapshot_date, lower(coalesce(d.principal.id, '')) AS pid,
         nullif(d.principal.userDetails.userPrincipalName, '') AS upn
  FROM (SELECT snapshot_date, unnest(accessDetails) AS d FROM wal)
  UNION ALL
  SELECT snapshot_date, principal_id, principal_upn FROM (WITH sp AS (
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
), u AS (
  SELECT snapshot_date, item_id, workspace_id, item_type, unnest(json_extract(e, '$.users[*]')) AS u FROM obj
)
SELECT snapshot_date, item_id, workspace_id, item_type,
       lower(nullif(json_extract_string(u, '$.graphId'), '')) AS principal_id,
       json_extract_string(u, '$.displayName') AS principal_name,
       CASE WHEN json_extract_string(u, '$.emailAddress') <> '' THEN json_extract_string(u, '$.emailAddress')
            ELSE json_extract_string(u, '$.identifier') END AS principal_upn,
       json_extract_string(u, '$.principalType') AS principal_type,
       json_extract_string(u, '$.userType') AS user_type,
       coalesce(nullif(json_extract_string(u, '$.artifactUserAccessRight'), ''),
                nullif(json_extract_string(u, '$.datasetUserAccessRight'), ''),
                nullif(json_extract_string(u, '$.reportUserAccessRight'), ''),
                nullif(json_extract_string(u, '$.dashboardUserAccessRight'), ''),
                nullif(json_extract_string(u, '$.dataflowUserAccessRight'), ''),
                nullif(json_extract_string(u, '$.datamartUserAccessRight'), ''),
                nullif(json_extract_string(u, '$.groupUserAccessRight'), '')) AS access_right
FROM u WHERE json_type(u) = 'OBJECT')
), hints AS (
  SELECT snapshot_date, pid, min(upn) AS upn FROM hint_rows WHERE pid IS NOT NULL GROUP BY ALL
), dir AS (
  SELECT snapshot_date, pid, upn FROM (
    SELECT snapshot_date, lower(id) AS pid, coalesce(nullif(userPrincipalName, ''), nullif(mail, '')) AS upn,
           row_number() OVER (PARTITION BY snapshot_date, lower(id) ORDER BY landed_at DESC, displayName NULLS LAST,
                              coalesce(nullif(userPrincipalName, ''), nullif(mail, '')) NULLS LAST) AS rn
    FROM directory_objects) WHERE rn = 1
), upns AS (
  SELECT coalesce(d.snapshot_date, h.snapshot_date) AS snapshot_date, coalesce(d.pid, h.pid) AS pid,
         coalesce(d.upn, h.upn) AS upn
  FROM dir d FULL OUTER JOIN hints h ON d.snapshot_date = h.snapshot_date AND d.pid = h.pid
), role_names AS (
  SELECT snapshot_date, item_id, role_id, min(role_name) AS role_name FROM lake_roles GROUP BY ALL
), model_part AS (
  SELECT r.snapshot_date, r.item_id, r.workspace_id, r.role_name, 'Model' || r.rule_type AS security_type,
         r.rule_type, 'SemanticModel' AS plane, r.table_name AS scope_table, r.column_name AS scope_column,
         r.rule_expression, r.is_dynamic, m.principal_id, m.principal_upn, m.member_type
  FROM model_rules r LEFT JOIN rls_members m
    ON m.snapshot_date = r.snapshot_date AND m.item_id = r.item_id AND m.rls_role = r.role_name
), lake_part AS (
  SELECT c.snapshot_date, c.item_id, c.workspace_id, coalesce(n.role_name, c.role_id) AS role_name,
         CASE WHEN c.constraint_type = 'Row' THEN 'OneLakeRowLS' ELSE 'OneLakeColumnLS' END AS security_type,
         CASE WHEN c.constraint_type = 'Row' THEN 'RLS' ELSE 'CLS' END AS rule_type, 'OneLake' AS plane,
         c.table_path AS scope_table, c.columns AS scope_column, c.rule_expression, false AS is_dynamic,
         m.principal_id, u.upn AS principal_upn, m.principal_type AS member_type
  FROM constraints c
  LEFT JOIN role_names n ON n.snapshot_date = c.snapshot_date AND n.item_id = c.item_id AND n.role_id = c.role_id
  LEFT JOIN lake_members m ON m.snapshot_date = c.snapshot_date AND m.item_id = c.item_id AND m.role_id = c.role_id
  LEFT JOIN upns u ON u.snapshot_date = c.snapshot_date AND u.pid = m.principal_id
), rows AS (
  SELECT *,
         CASE WHEN rule_type = 'CLS'
              THEN 'hides ' || scope_column || CASE WHEN length(scope_table) > 0 THEN ' on ' || scope_table ELSE '' END
              ELSE CASE WHEN length(scope_table) > 0 THEN scope_table || ': ' ELSE '' END
                   || coalesce(rule_expression, '(filter)') END AS rule_summary,
         principal_id IS NOT NULL AS has_member
  FROM (SELECT * FROM model_part UNION ALL SELECT * FROM lake_part)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY snapshot_date, item_id, role_name, rule_type, scope_table, scope_column, rule_expression, principal_id
    ORDER BY workspace_id NULLS LAST, security_type NULLS LAST, plane NULLS LAST, is_dynamic NULLS LAST,
             principal_upn NULLS LAST, member_type NULLS LAST, rule_summary NULLS LAST, has_member NULLS LAST) AS rn
  FROM rows
)
SELECT snapshot_date, item_id, workspace_id, role_name, security_type, rule_type, plane, scope_table, scope_column,
       rule_expression, is_dynamic, principal_id, principal_upn, member_type, rule_summary, has_member
FROM ranked WHERE rn = 1
)
SELECT snapshot_date, count(*) AS rules, count(*) FILTER (WHERE rule_type = 'RLS') AS rls_rules,
       count(*) FILTER (WHERE rule_type = 'CLS') AS cls_rules,
       count(*) FILTER (WHERE plane = 'SemanticModel') AS model_rules,
       count(*) FILTER (WHERE plane = 'OneLake') AS onelake_rules,
       count(DISTINCT role_name) + max(CASE WHEN role_name IS NULL THEN 1 ELSE 0 END) AS roles,
       count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) AS items,
       count(DISTINCT principal_id) + max(CASE WHEN principal_id IS NULL THEN 1 ELSE 0 END) AS principals,
       count(*) FILTER (WHERE is_dynamic) AS dynamic_rules,
       count(*) FILTER (WHERE has_member = false) AS unassigned_rules
FROM fds GROUP BY snapshot_date
