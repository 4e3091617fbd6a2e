-- Pairs whose paths carry a flag today that none of their paths had the day before.
WITH flags AS (
WITH paths AS (
WITH RECURSIVE
sp AS (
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
  SELECT snapshot_date, lower(json_extract_string(payload, '$.id')) AS workspace_id, key,
         json_extract(payload, '$."' || key || '"') AS v
  FROM kv
  WHERE key NOT IN ('id', 'name', 'type', 'state', 'isOnDedicatedCapacity', 'capacityId',
                    'defaultDatasetStorageFormat', 'description', 'users', 'reportsCount',
                    'hasWorkspaceLevelSettings')
), el AS (
  SELECT snapshot_date, workspace_id,
         CASE key WHEN 'reports' THEN 'Report' WHEN 'dashboards' THEN 'Dashboard'
                  WHEN 'datasets' THEN 'SemanticModel' WHEN 'dataflows' THEN 'Dataflow'
                  WHEN 'datamarts' THEN 'Datamart' WHEN 'warehouses' THEN 'Warehouse' ELSE key END AS item_type,
         unnest(json_extract(v, '$[*]')) AS e
  FROM coll WHERE json_type(v) = 'ARRAY' AND json_type(json_extract(v, '$[0]')) = 'OBJECT'
), obj AS (
  SELECT * FROM el WHERE json_type(e) = 'OBJECT' AND length(json_extract_string(e, '$.id')) > 0
), items AS (
  SELECT snapshot_date, item_id, arg_min(workspace_id, workspace_id) AS workspace_id,
         arg_min(item_type, workspace_id) AS item_type
  FROM (SELECT snapshot_date, lower(json_extract_string(e, '$.id')) AS item_id, workspace_id, item_type FROM obj)
  GROUP BY ALL
), grants AS (
  SELECT snapshot_date, lower(json_extract_string(e, '$.id')) AS item_id,
         unnest(json_extract(e, '$.users[*]')) AS u
  FROM obj
), perm AS (
  SELECT snapshot_date, item_id, lower(nullif(json_extract_string(u, '$.graphId'), '')) AS principal_id,
         coalesce(nullif(json_extract_string(u, '$.artifactUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.datasetUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.reportUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.dashboardUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.dataflowUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.datamartUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.groupUserAccessRight'), '')) AS access_right
  FROM grants WHERE json_type(u) = 'OBJECT'
), p AS (
  SELECT DISTINCT snapshot_date, item_id, principal_id, access_right,
         CASE WHEN access_right IS NULL THEN 0 WHEN contains(access_right, 'Owner') THEN 5
              WHEN contains(access_right, 'Reshare') THEN 4 WHEN contains(access_right, 'Write') THEN 3
              WHEN contains(access_right, 'Build') OR contains(access_right, 'Explore') THEN 2
              WHEN contains(access_right, 'Read') OR contains(access_right, 'Execute') THEN 1 ELSE 0 END AS lvl
  FROM perm WHERE principal_id IS NOT NULL AND principal_id <> ''
), wam AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), wal AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN wam
    ON a.snapshot_date = wam.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM wam.k
   AND a.landed_at = wam.m
), wd AS (
  SELECT snapshot_date, lower(workspaceId) AS workspace_id, unnest(accessDetails) AS d FROM wal
), w AS (
  SELECT DISTINCT snapshot_date, workspace_id, lower(coalesce(d.principal.id, '')) AS principal_id,
         d.workspaceAccessDetails.workspaceRole AS workspace_role,
         CASE d.workspaceAccessDetails.workspaceRole WHEN 'Admin' THEN 5 WHEN 'Member' THEN 4
              WHEN 'Contributor' THEN 3 WHEN 'Viewer' THEN 1 ELSE 0 END AS lvl
  FROM wd WHERE lower(coalesce(d.principal.id, '')) <> ''
), olm AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM onelake_security GROUP BY ALL
), oll AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM onelake_security o JOIN olm
    ON o.snapshot_date = olm.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM olm.k AND o.landed_at = olm.m
), roles AS (
  SELECT snapshot_date, lower(itemId) AS item_id, unnest(roles) AS r FROM oll
), role_rows AS (
  SELECT snapshot_date, item_id,
         coalesce(lower(nullif(r.id, '')), lower(coalesce(item_id, 'None') || ':' || coalesce(r.name, 'None'))) AS role_id,
         r.name AS role_name, r.members.microsoftEntraMembers AS ms
  FROM roles WHERE r IS NOT NULL
), role_members AS (
  SELECT snapshot_date, item_id, role_id, unnest(ms) AS m FROM role_rows
), o AS (
  SELECT DISTINCT rm.snapshot_date, rm.item_id, rm.role_id, rr.role_name, lower(coalesce(rm.m.objectId, '')) AS principal_id
  FROM role_members rm JOIN role_rows rr USING (snapshot_date, item_id, role_id)
  WHERE rm.m IS NOT NULL AND lower(coalesce(rm.m.objectId, '')) <> ''
), gm AS (
  SELECT snapshot_date, lower(groupId) AS group_id, unnest(members) AS m
  FROM member_pages WHERE error IS NULL AND members IS NOT NULL
), edges AS (
  SELECT DISTINCT snapshot_date, group_id, lower(coalesce(m.id, '')) AS member_id
  FROM gm WHERE m IS NOT NULL AND lower(coalesce(m.id, '')) <> ''
), closure(snapshot_date, group_id, member_id) AS (
  SELECT snapshot_date, group_id, member_id FROM edges
  UNION
  SELECT c.snapshot_date, c.group_id, e.member_id FROM closure c
  JOIN edges e ON e.snapshot_date = c.snapshot_date AND e.group_id = c.member_id
), counts AS (
  SELECT snapshot_date, group_id, count(*) AS n FROM closure WHERE member_id <> group_id GROUP BY ALL
), bridge AS (
  SELECT c.snapshot_date, c.group_id, c.member_id FROM closure c
  LEFT JOIN counts USING (snapshot_date, group_id)
  WHERE c.member_id <> c.group_id AND coalesce(counts.n, 0) <= 5000
), dirn AS (
  SELECT snapshot_date, pid, displayName AS dn FROM (
    SELECT snapshot_date, lower(id) AS pid, displayName,
           row_number() OVER (PARTITION BY snapshot_date, lower(id)
                              ORDER BY landed_at DESC, displayName NULLS LAST) AS rn
    FROM directory_objects) WHERE rn = 1
), hint_rows AS (
  SELECT snapshot_date, lower(coalesce(d.principal.id, '')) AS pid, d.principal.displayName AS nm FROM wd
  UNION ALL
  SELECT snapshot_date, lower(nullif(json_extract_string(u, '$.graphId'), '')) AS pid,
         json_extract_string(u, '$.displayName') AS nm
  FROM grants WHERE json_type(u) = 'OBJECT'
), hints AS (
  SELECT snapshot_date, pid, min(nm) AS nm FROM hint_rows WHERE pid IS NOT NULL GROUP BY ALL
), gname AS (
  SELECT b.snapshot_date, b.group_id, coalesce(dirn.dn, hints.nm, '(unknown principal)') AS name
  FROM (SELECT DISTINCT snapshot_date, group_id FROM bridge) b
  LEFT JOIN dirn ON dirn.snapshot_date = b.snapshot_date AND dirn.pid = b.group_id
  LEFT JOIN hints ON hints.snapshot_date = b.snapshot_date AND hints.pid = b.group_id
), routes AS (
  SELECT w.snapshot_date, w.principal_id, i.item_id, i.workspace_id, i.item_type, 'WorkspaceRole' AS grant_source,
         NULL AS granted_via_id, NULL AS granted_via_name, false AS is_via_group, w.lvl AS permission_level
  FROM w JOIN items i ON i.snapshot_date = w.snapshot_date AND i.workspace_id = w.workspace_id
  UNION ALL
  SELECT w.snapshot_date, b.member_id, i.item_id, i.workspace_id, i.item_type, 'WorkspaceRole', w.principal_id,
         g.name, true, w.lvl
  FROM w JOIN bridge b ON b.snapshot_date = w.snapshot_date AND b.group_id = w.principal_id
  JOIN gname g ON g.snapshot_date = w.snapshot_date AND g.group_id = w.principal_id
  JOIN items i ON i.snapshot_date = w.snapshot_date AND i.workspace_id = w.workspace_id
  UNION ALL
  SELECT p.snapshot_date, p.principal_id, i.item_id, i.workspace_id, i.item_type, 'DirectItemGrant', NULL, NULL,
         false, p.lvl
  FROM p JOIN items i ON i.snapshot_date = p.snapshot_date AND i.item_id = p.item_id
  UNION ALL
  SELECT p.snapshot_date, b.member_id, i.item_id, i.workspace_id, i.item_type, 'DirectItemGrant', p.principal_id,
         g.name, true, p.lvl
  FROM p JOIN bridge b ON b.snapshot_date = p.snapshot_date AND b.group_id = p.principal_id
  JOIN gname g ON g.snapshot_date = p.snapshot_date AND g.group_id = p.principal_id
  JOIN items i ON i.snapshot_date = p.snapshot_date AND i.item_id = p.item_id
  UNION ALL
  SELECT o.snapshot_date, o.principal_id, i.item_id, i.workspace_id, i.item_type, 'OneLakeRole', o.role_id,
         o.role_name, false, 1
  FROM o JOIN items i ON i.snapshot_date = o.snapshot_date AND i.item_id = o.item_id
  UNION ALL
  SELECT o.snapshot_date, b.member_id, i.item_id, i.workspace_id, i.item_type, 'OneLakeRole', o.role_id,
         o.role_name, true, 1
  FROM o JOIN bridge b ON b.snapshot_date = o.snapshot_date AND b.group_id = o.principal_id
  JOIN items i ON i.snapshot_date = o.snapshot_date AND i.item_id = o.item_id
)
SELECT snapshot_date, principal_id, item_id, min(workspace_id) AS workspace_id, min(item_type) AS item_type,
       grant_source, granted_via_id, min(granted_via_name) AS granted_via_name, is_via_group,
       permission_level::INT AS permission_level
FROM routes WHERE principal_id IS NOT NULL AND principal_id <> ''
GROUP BY snapshot_date, principal_id, item_id, grant_source, granted_via_id, is_via_group, permission_level
), sp AS (
WITH wam AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), wal AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN wam
    ON a.snapshot_date = wam.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM wam.k AND a.landed_at = wam.m
), ws AS (
  SELECT snapshot_date, d.principal.id AS raw_id, d.principal.type AS hint, 1 AS source
  FROM (SELECT snapshot_date, unnest(accessDetails) AS d FROM wal)
), sp AS (
  SELECT *, CASE WHEN json_valid(payload) THEN lower(json_extract_string(payload, '$.id')) END AS k
  FROM scanner_payload
), spm AS (
  SELECT snapshot_date, k, max(landed_at) AS m FROM sp GROUP BY ALL
), lat AS (
  SELECT DISTINCT sp.snapshot_date, sp.payload FROM sp JOIN spm
    ON sp.snapshot_date = spm.snapshot_date AND sp.k IS NOT DISTINCT FROM spm.k AND sp.landed_at = spm.m
  WHERE json_valid(sp.payload) AND json_type(sp.payload) = 'OBJECT'
), kv AS (
  SELECT snapshot_date, key, json_extract(payload, '$."' || key || '"') AS v
  FROM (SELECT snapshot_date, payload, unnest(json_keys(payload)) AS key FROM lat)
), arr AS (
  SELECT snapshot_date, key, unnest(json_extract(v, '$[*]')) AS e FROM kv WHERE json_type(v) = 'ARRAY'
), users AS (
  SELECT snapshot_date, e AS u FROM arr WHERE key = 'users' AND json_type(e) = 'OBJECT'
  UNION ALL
  SELECT snapshot_date, unnest(json_extract(e, '$.users[*]')) FROM arr WHERE key <> 'users' AND json_type(e) = 'OBJECT'
), scan AS (
  SELECT snapshot_date, json_extract_string(u, '$.graphId') AS raw_id,
         json_extract_string(u, '$.principalType') AS hint, 2 AS source
  FROM users WHERE json_type(u) = 'OBJECT'
), olm AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM onelake_security GROUP BY ALL
), oll AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM onelake_security o JOIN olm
    ON o.snapshot_date = olm.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM olm.k AND o.landed_at = olm.m
), lake AS (
  SELECT snapshot_date, m.objectId AS raw_id, m.objectType AS hint, 3 AS source
  FROM (SELECT snapshot_date, unnest(r.members.microsoftEntraMembers) AS m
        FROM (SELECT snapshot_date, unnest(roles) AS r FROM oll))
), refs AS (
  SELECT snapshot_date, lower(raw_id) AS principal_id, nullif(hint, '') AS hint, source
  FROM (SELECT * FROM ws UNION ALL SELECT * FROM scan UNION ALL SELECT * FROM lake)
  WHERE length(raw_id) > 0
), referenced AS (
  SELECT snapshot_date, principal_id,
         min([source::VARCHAR, hint]) FILTER (WHERE hint IS NOT NULL)[2] AS type_hint,
         coalesce(length(principal_id) = 36 AND contains(principal_id, '-'), false) AS is_guid_shaped,
         count(DISTINCT source)::INT AS sources
  FROM refs GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lower(id) ORDER BY landed_at DESC,
         displayName NULLS LAST,
         coalesce(nullif(userPrincipalName, ''), nullif(mail, '')) NULLS LAST) AS rn
  FROM directory_objects
), resolved AS (
  SELECT snapshot_date, lower(id) AS principal_id, displayName AS display_name,
         coalesce(nullif(userPrincipalName, ''), nullif(mail, '')) AS upn,
         CASE odata_type WHEN '#microsoft.graph.user' THEN 'User' WHEN '#microsoft.graph.group' THEN 'Group'
              WHEN '#microsoft.graph.servicePrincipal' THEN 'ServicePrincipal' ELSE 'Unknown' END AS principal_type,
         accountEnabled AS account_enabled, department, jobTitle AS job_title,
         coalesce(lower(userType) = 'guest', false) OR coalesce(contains(userPrincipalName, '#EXT#'), false) AS is_guest,
         appId AS app_id, true AS is_resolved
  FROM ranked WHERE rn = 1
)
SELECT * FROM resolved
UNION ALL
SELECT r.snapshot_date, r.principal_id, NULL, NULL, coalesce(r.type_hint, 'Unknown'), NULL, NULL, NULL, false, NULL, false
FROM referenced r
WHERE NOT EXISTS (SELECT 1 FROM resolved d WHERE d.snapshot_date = r.snapshot_date AND d.principal_id = r.principal_id)
), ip AS (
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
FROM u WHERE json_type(u) = 'OBJECT'
), groups AS (
WITH RECURSIVE gm AS (
  SELECT snapshot_date, lower(groupId) AS group_id, unnest(members) AS m
  FROM member_pages WHERE error IS NULL AND members IS NOT NULL
), edges AS (
  SELECT DISTINCT snapshot_date, group_id, lower(coalesce(m.id, '')) AS member_id
  FROM gm WHERE m IS NOT NULL AND lower(coalesce(m.id, '')) <> ''
), closure(snapshot_date, group_id, member_id) AS (
  SELECT snapshot_date, group_id, member_id FROM edges
  UNION
  SELECT c.snapshot_date, c.group_id, e.member_id FROM closure c
  JOIN edges e ON e.snapshot_date = c.snapshot_date AND e.group_id = c.member_id
), counts AS (
  SELECT snapshot_date, group_id, count(*) AS n FROM closure WHERE member_id <> group_id GROUP BY ALL
), listed AS (
  SELECT snapshot_date, lower(groupId) AS group_id, min(nullif(error, '')) AS error FROM member_pages GROUP BY ALL
)
SELECT l.snapshot_date, l.group_id, coalesce(c.n, 0)::INT AS member_count, coalesce(c.n, 0) > 5000 AS is_broad,
       substr(l.error, 1, 400) AS error
FROM listed l LEFT JOIN counts c USING (snapshot_date, group_id)
), wam AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), wal AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN wam
    ON a.snapshot_date = wam.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM wam.k AND a.landed_at = wam.m
), hint_rows AS (
  SELECT snapshot_date, lower(coalesce(d.principal.id, '')) AS pid, d.principal.type AS ptype
  FROM (SELECT snapshot_date, unnest(accessDetails) AS d FROM wal)
  UNION ALL
  SELECT snapshot_date, principal_id, principal_type FROM ip
), hints AS (
  SELECT snapshot_date, pid, min(ptype) AS ptype FROM hint_rows WHERE pid IS NOT NULL GROUP BY ALL
), pday AS (
  SELECT coalesce(s.snapshot_date, h.snapshot_date) AS snapshot_date, coalesce(s.principal_id, h.pid) AS principal_id,
         coalesce(s.principal_type, h.ptype, 'Unknown') AS principal_type,
         coalesce(s.is_guest, false) AS is_guest,
         (NOT coalesce(s.is_resolved, false)) OR (s.account_enabled = false) AS is_orphaned
  FROM sp s FULL OUTER JOIN hints h ON s.snapshot_date = h.snapshot_date AND s.principal_id = h.pid
), attrs AS (
  SELECT p.*, coalesce(g.is_broad, false) AS is_broad
  FROM pday p LEFT JOIN groups g ON g.snapshot_date = p.snapshot_date AND g.group_id = p.principal_id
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
), restricted AS (
  SELECT DISTINCT snapshot_date, item_id FROM lake_roles WHERE NOT is_default
), counts AS (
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
SELECT snapshot_date, item_id, principal_id, count(*) FILTER (WHERE rule_type = 'RLS') AS rls_rule_count,
       count(*) FILTER (WHERE rule_type = 'CLS') AS cls_rule_count,
       coalesce(array_to_string(list_sort(list_distinct(list(role_name))), ';'), '') AS data_security_roles
FROM fds WHERE principal_id IS NOT NULL GROUP BY ALL
), joined AS (
  SELECT p.snapshot_date, p.principal_id, p.item_id, p.grant_source, p.granted_via_id, p.is_via_group,
         p.permission_level, r.item_id IS NOT NULL AS data_plane_restricted,
         coalesce(c.rls_rule_count, 0)::BIGINT AS rls_rule_count, coalesce(c.cls_rule_count, 0)::BIGINT AS cls_rule_count,
         a.principal_type, a.is_guest, a.is_orphaned, a.is_broad
  FROM paths p
  LEFT JOIN attrs a ON a.snapshot_date = p.snapshot_date AND a.principal_id = p.principal_id
  LEFT JOIN restricted r ON r.snapshot_date = p.snapshot_date AND r.item_id = p.item_id
  LEFT JOIN counts c ON c.snapshot_date = p.snapshot_date AND c.item_id = p.item_id AND c.principal_id = p.principal_id
), flagged AS (
  SELECT *, concat_ws(';',
    CASE WHEN coalesce(is_guest, false) THEN 'GuestAccess' END,
    CASE WHEN coalesce(is_orphaned, false) THEN 'OrphanedPrincipal' END,
    CASE WHEN principal_type = 'ServicePrincipal' AND permission_level >= 3 THEN 'ServicePrincipalWriteAccess' END,
    CASE WHEN grant_source = 'DirectItemGrant' AND permission_level >= 4 THEN 'ItemResharePrivilege' END,
    CASE WHEN coalesce(is_broad, false) THEN 'BroadGroupGrant' END,
    CASE WHEN is_via_group AND data_plane_restricted THEN 'GroupGrantOnSecuredData' END,
    CASE WHEN permission_level >= 3 AND rls_rule_count > 0 THEN 'RlsBypassedByWriteAccess' END) AS risk_flags
  FROM joined
)
SELECT snapshot_date, principal_id, item_id, grant_source, granted_via_id, is_via_group, permission_level,
       data_plane_restricted, rls_rule_count, cls_rule_count, risk_flags, length(risk_flags) > 0 AS is_risk
FROM flagged
), per_pair AS (
  SELECT snapshot_date, principal_id, item_id, max(permission_level)::INT AS max_level,
         bool_or(contains(lower(risk_flags), 'guestaccess')) AS f0,
         bool_or(contains(lower(risk_flags), 'orphanedprincipal')) AS f1,
         bool_or(contains(lower(risk_flags), 'serviceprincipalwriteaccess')) AS f2,
         bool_or(contains(lower(risk_flags), 'itemreshareprivilege')) AS f3,
         bool_or(contains(lower(risk_flags), 'broadgroupgrant')) AS f4,
         bool_or(contains(lower(risk_flags), 'groupgrantonsecureddata')) AS f5,
         bool_or(contains(lower(risk_flags), 'rlsbypassedbywriteaccess')) AS f6
  FROM flags GROUP BY ALL
), days AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM flags)
), joined AS (
  SELECT c.snapshot_date, c.principal_id, c.item_id, c.max_level, p.item_id IS NOT NULL AS was_present,
    concat_ws(';',
    CASE WHEN c.f0 AND NOT coalesce(p.f0, false) THEN 'GuestAccess' END,
    CASE WHEN c.f1 AND NOT coalesce(p.f1, false) THEN 'OrphanedPrincipal' END,
    CASE WHEN c.f2 AND NOT coalesce(p.f2, false) THEN 'ServicePrincipalWriteAccess' END,
    CASE WHEN c.f3 AND NOT coalesce(p.f3, false) THEN 'ItemResharePrivilege' END,
    CASE WHEN c.f4 AND NOT coalesce(p.f4, false) THEN 'BroadGroupGrant' END,
    CASE WHEN c.f5 AND NOT coalesce(p.f5, false) THEN 'GroupGrantOnSecuredData' END,
    CASE WHEN c.f6 AND NOT coalesce(p.f6, false) THEN 'RlsBypassedByWriteAccess' END) AS new_flags
  FROM per_pair c JOIN days d ON d.snapshot_date = c.snapshot_date AND d.prev_date IS NOT NULL
  LEFT JOIN per_pair p ON p.snapshot_date = d.prev_date AND p.principal_id = c.principal_id AND p.item_id = c.item_id
)
SELECT snapshot_date, principal_id, item_id, new_flags, was_present, max_level FROM joined WHERE new_flags <> ''
