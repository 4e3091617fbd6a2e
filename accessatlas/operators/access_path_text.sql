-- Every route with its readable text, before paths are de-duplicated.
WITH RECURSIVE items AS (
WITH sp AS (
  SELECT *, CASE WHEN json_valid(payload) THEN lower(json_extract_string(payload, '$.id')) END AS k
  FROM scanner_payload
), mx AS (
  SELECT snapshot_date, k, max(landed_at) AS m FROM sp GROUP BY ALL
), lat AS (
  SELECT DISTINCT sp.snapshot_date, sp.payload FROM sp JOIN mx
    ON sp.snapshot_date = mx.snapshot_date AND sp.k IS NOT DISTINCT FROM mx.k AND sp.landed_at = mx.m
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
), rows AS (
  SELECT snapshot_date, lower(json_extract_string(e, '$.id')) AS item_id, workspace_id, item_type,
         json_extract_string(e, '$.name') AS item_name, json_extract_string(e, '$.description') AS description,
         lower(nullif(json_extract_string(e, '$.createdById'), '')) AS created_by_id,
         coalesce(nullif(json_extract_string(e, '$.createdBy'), ''),
                  nullif(json_extract_string(e, '$.configuredBy'), '')) AS created_by,
         json_extract_string(e, '$.createdDate') AS created_date,
         coalesce(nullif(json_extract_string(e, '$.lastUpdatedDate'), ''),
                  nullif(json_extract_string(e, '$.modifiedDateTime'), '')) AS modified_date,
         json_extract_string(e, '$.state') AS state,
         json_extract_string(e, '$.endorsementDetails.endorsement') AS endorsement,
         json_extract_string(e, '$.sensitivityLabel.labelId') AS sensitivity_label_id
  FROM el WHERE json_type(e) = 'OBJECT' AND length(json_extract_string(e, '$.id')) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, item_id ORDER BY
    workspace_id NULLS LAST, item_type NULLS LAST, item_name NULLS LAST, description NULLS LAST,
    created_by_id NULLS LAST, created_by NULLS LAST, created_date NULLS LAST, modified_date NULLS LAST,
    state NULLS LAST, endorsement NULLS LAST, sensitivity_label_id NULLS LAST) AS rn
  FROM rows
)
SELECT snapshot_date, item_id, workspace_id, item_type, item_name, description, created_by_id, created_by,
       created_date, modified_date, state, endorsement, sensitivity_label_id
FROM ranked WHERE rn = 1
), ws AS (
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lower(id)
                               ORDER BY landed_at DESC, name NULLS LAST) AS rn
  FROM workspace_feed WHERE id IS NOT NULL AND id <> ''
)
SELECT snapshot_date, lower(id) AS workspace_id, name AS workspace_name, type AS workspace_type, state,
       lower(nullif(capacityId, '')) AS capacity_id, coalesce(type = 'Personal', false) AS is_personal
FROM ranked WHERE rn = 1
), w AS (
WITH mx AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN mx
    ON a.snapshot_date = mx.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM mx.k
   AND a.landed_at = mx.m
), d AS (
  SELECT snapshot_date, lower(workspaceId) AS workspace_id, unnest(accessDetails) AS d FROM latest
), r AS (
  SELECT snapshot_date, workspace_id, lower(coalesce(d.principal.id, '')) AS principal_id,
         d.principal.type AS principal_type, d.workspaceAccessDetails.workspaceRole AS workspace_role
  FROM d
)
SELECT snapshot_date, workspace_id, principal_id, min(principal_type) AS principal_type, workspace_role,
       CASE workspace_role WHEN 'Admin' THEN 5 WHEN 'Member' THEN 4 WHEN 'Contributor' THEN 3
                           WHEN 'Viewer' THEN 1 ELSE 0 END AS permission_level
FROM r WHERE principal_id <> ''
GROUP BY snapshot_date, workspace_id, principal_id, workspace_role
), p AS (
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
), g AS (
  SELECT snapshot_date, item_id, workspace_id, item_type,
         lower(nullif(json_extract_string(u, '$.graphId'), '')) AS principal_id,
         json_extract_string(u, '$.principalType') AS principal_type,
         coalesce(nullif(json_extract_string(u, '$.artifactUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.datasetUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.reportUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.dashboardUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.dataflowUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.datamartUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.groupUserAccessRight'), '')) AS access_right
  FROM u WHERE json_type(u) = 'OBJECT'
)
SELECT snapshot_date, item_id, min(workspace_id) AS workspace_id, min(item_type) AS item_type, principal_id,
       min(principal_type) AS principal_type, access_right,
       CASE WHEN access_right IS NULL THEN 0 WHEN contains(access_right, 'Owner') THEN 5
            WHEN contains(access_right, 'Reshare') THEN 4 WHEN contains(access_right, 'Write') THEN 3
            WHEN contains(access_right, 'Build') OR contains(access_right, 'Explore') THEN 2
            WHEN contains(access_right, 'Read') OR contains(access_right, 'Execute') THEN 1 ELSE 0 END
         AS permission_level
FROM g WHERE principal_id IS NOT NULL AND principal_id <> ''
GROUP BY snapshot_date, item_id, principal_id, access_right
), lroles AS (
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
), lmem AS (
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
), wam AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), wal AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN wam
    ON a.snapshot_date = wam.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM wam.k AND a.landed_at = wam.m
), hint_rows AS (
  SELECT snapshot_date, lower(coalesce(d.principal.id, '')) AS pid, d.principal.displayName AS nm
  FROM (SELECT snapshot_date, unnest(accessDetails) AS d FROM wal)
  UNION ALL
  SELECT snapshot_date, principal_id, principal_name FROM ip
), hints AS (
  SELECT snapshot_date, pid, min(nm) AS nm FROM hint_rows WHERE pid IS NOT NULL GROUP BY ALL
), dir AS (
  SELECT snapshot_date, principal_id AS pid, display_name AS dn FROM sp WHERE is_resolved
), names AS (
  SELECT coalesce(d.snapshot_date, h.snapshot_date) AS snapshot_date, coalesce(d.pid, h.pid) AS pid,
         coalesce(d.dn, h.nm, '(unknown principal)') AS name
  FROM dir d FULL OUTER JOIN hints h ON d.snapshot_date = h.snapshot_date AND d.pid = h.pid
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
), bridge AS (
  SELECT c.snapshot_date, c.group_id, c.member_id, n.name AS gname FROM closure c
  JOIN groups g ON g.snapshot_date = c.snapshot_date AND g.group_id = c.group_id
  LEFT JOIN names n ON n.snapshot_date = c.snapshot_date AND n.pid = c.group_id
  WHERE c.member_id <> c.group_id AND NOT g.is_broad
), scope AS (
  SELECT i.snapshot_date, i.item_id, i.workspace_id, i.item_type, i.item_name,
         CASE WHEN s.workspace_id IS NULL THEN '(unknown)' ELSE s.workspace_name END AS ws_name,
         ' -> ' || i.item_type || ' ' || '''' || i.item_name || '''' AS tail
  FROM items i LEFT JOIN ws s ON s.snapshot_date = i.snapshot_date AND s.workspace_id = i.workspace_id
), o AS (
  SELECT m.snapshot_date, m.item_id, m.role_id, m.principal_id, r.role_name
  FROM lmem m JOIN lroles r ON r.snapshot_date = m.snapshot_date AND r.item_id = m.item_id AND r.role_id = m.role_id
  WHERE m.principal_id <> ''
), routes AS (
  SELECT w.snapshot_date, w.principal_id, s.item_id, 'WorkspaceRole' AS grant_source, NULL AS granted_via_id,
         false AS is_via_group, w.permission_level,
         'Workspace ' || '''' || s.ws_name || '''' || ' (' || w.workspace_role || ')' || s.tail AS access_path
  FROM w JOIN scope s ON s.snapshot_date = w.snapshot_date AND s.workspace_id = w.workspace_id
  UNION ALL
  SELECT w.snapshot_date, b.member_id, s.item_id, 'WorkspaceRole', w.principal_id, true, w.permission_level,
         'Group ' || '''' || coalesce(b.gname, '(group)') || '''' || ' -> ' ||
         'Workspace ' || '''' || s.ws_name || '''' || ' (' || w.workspace_role || ')' || s.tail
  FROM w JOIN bridge b ON b.snapshot_date = w.snapshot_date AND b.group_id = w.principal_id
  JOIN scope s ON s.snapshot_date = w.snapshot_date AND s.workspace_id = w.workspace_id
  UNION ALL
  SELECT p.snapshot_date, p.principal_id, s.item_id, 'DirectItemGrant', NULL, false, p.permission_level,
         'Direct grant (' || coalesce(p.access_right, 'n/a') || ')' || s.tail
  FROM p JOIN scope s ON s.snapshot_date = p.snapshot_date AND s.item_id = p.item_id
  UNION ALL
  SELECT p.snapshot_date, b.member_id, s.item_id, 'DirectItemGrant', p.principal_id, true, p.permission_level,
         'Group ' || '''' || coalesce(b.gname, '(group)') || '''' || ' -> ' ||
         'grant (' || coalesce(p.access_right, 'n/a') || ')' || s.tail
  FROM p JOIN bridge b ON b.snapshot_date = p.snapshot_date AND b.group_id = p.principal_id
  JOIN scope s ON s.snapshot_date = p.snapshot_date AND s.item_id = p.item_id
  UNION ALL
  SELECT o.snapshot_date, o.principal_id, s.item_id, 'OneLakeRole', o.role_id, false, 1,
         'OneLake role ' || '''' || o.role_name || '''' || s.tail
  FROM o JOIN scope s ON s.snapshot_date = o.snapshot_date AND s.item_id = o.item_id
  UNION ALL
  SELECT o.snapshot_date, b.member_id, s.item_id, 'OneLakeRole', o.role_id, true, 1,
         'Group ' || '''' || coalesce(b.gname, '(group)') || '''' || ' -> ' ||
         'OneLake role ' || '''' || o.role_name || '''' || s.tail
  FROM o JOIN bridge b ON b.snapshot_date = o.snapshot_date AND b.group_id = o.principal_id
  JOIN scope s ON s.snapshot_date = o.snapshot_date AND s.item_id = o.item_id
)
SELECT DISTINCT snapshot_date, principal_id, item_id, grant_source, granted_via_id, is_via_group,
       permission_level::INT AS permission_level, access_path
FROM routes WHERE principal_id IS NOT NULL AND principal_id <> ''
