-- One row per principal: directory first, then names seen on grants; group size,
-- broad and orphan flags of the latest day; first and last day seen.
WITH RECURSIVE sp AS (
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
  SELECT snapshot_date, lower(coalesce(d.principal.id, '')) AS pid, d.principal.displayName AS nm,
         nullif(d.principal.userDetails.userPrincipalName, '') AS upn, d.principal.type AS ptype
  FROM (SELECT snapshot_date, unnest(accessDetails) AS d FROM wal)
  UNION ALL
  SELECT snapshot_date, principal_id, principal_name, principal_upn, principal_type FROM ip
), hints AS (
  SELECT snapshot_date, pid, min(nm) AS nm, min(upn) AS upn, min(ptype) AS ptype
  FROM hint_rows WHERE pid IS NOT NULL GROUP BY ALL
), pday AS (
  SELECT coalesce(s.snapshot_date, h.snapshot_date) AS snapshot_date, coalesce(s.principal_id, h.pid) AS principal_id,
         coalesce(s.display_name, h.nm, '(unknown principal)') AS display_name, coalesce(s.upn, h.upn) AS upn,
         coalesce(s.principal_type, h.ptype, 'Unknown') AS principal_type, s.account_enabled, s.department,
         s.job_title, coalesce(s.is_guest, false) AS is_guest, s.app_id, coalesce(s.is_resolved, false) AS is_resolved
  FROM sp s FULL OUTER JOIN hints h ON s.snapshot_date = h.snapshot_date AND s.principal_id = h.pid
), withg AS (
  SELECT p.*, coalesce(g.member_count, 0)::INT AS group_member_count, coalesce(g.is_broad, false) AS is_broad_group,
         (NOT p.is_resolved) OR (p.account_enabled = false) AS is_orphaned
  FROM pday p LEFT JOIN groups g ON g.snapshot_date = p.snapshot_date AND g.group_id = p.principal_id
), ranked AS (
  SELECT *, min(snapshot_date) OVER (PARTITION BY principal_id) AS first_seen_date,
         max(snapshot_date) OVER (PARTITION BY principal_id) AS last_seen_date,
         row_number() OVER (PARTITION BY principal_id ORDER BY snapshot_date DESC) AS rk
  FROM withg
)
SELECT principal_id, display_name, upn, principal_type, account_enabled, department, job_title, is_guest, app_id,
       is_resolved, group_member_count, is_broad_group, is_orphaned, first_seen_date, last_seen_date
FROM ranked WHERE rk = 1
