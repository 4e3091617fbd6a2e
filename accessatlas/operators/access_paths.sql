-- Every route from a principal to an item per day: workspace roles, direct
-- item grants and data-access roles, each directly or through (transitive,
-- non-broad) groups.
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
