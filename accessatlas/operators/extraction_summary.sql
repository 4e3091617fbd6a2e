-- Per day: what the extraction could and could not see.
WITH RECURSIVE ws AS (
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lower(id)
                               ORDER BY landed_at DESC, name NULLS LAST) AS rn
  FROM workspace_feed WHERE id IS NOT NULL AND id <> ''
)
SELECT snapshot_date, lower(id) AS workspace_id, name AS workspace_name, type AS workspace_type, state,
       lower(nullif(capacityId, '')) AS capacity_id, coalesce(type = 'Personal', false) AS is_personal
FROM ranked WHERE rn = 1
), lake AS (
WITH r AS (
  SELECT snapshot_date, landed_at, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id,
         itemType AS item_type, coalesce(accessDenied, false) AS access_denied,
         CASE WHEN coverageStatus <> '' THEN coverageStatus
              WHEN coalesce(accessDenied, false) THEN 'AccessDenied' ELSE 'Ok' END AS coverage_status,
         coalesce(len(roles), 0) AS role_count,
         CASE WHEN length(error) > 0 THEN substr(error, 1, 500) END AS error
  FROM onelake_security
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, item_id
                               ORDER BY landed_at DESC, coverage_status NULLS LAST, role_count NULLS LAST,
                                        error NULLS LAST, workspace_id NULLS LAST, item_type NULLS LAST) AS rn
  FROM r
)
SELECT snapshot_date, item_id, workspace_id, item_type, access_denied, coverage_status, role_count, error
FROM ranked WHERE rn = 1
), models AS (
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
), unresolved AS (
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
)
SELECT snapshot_date, principal_id, type_hint, is_guid_shaped FROM referenced r
WHERE NOT EXISTS (SELECT 1 FROM directory_objects d
                  WHERE d.snapshot_date = r.snapshot_date AND lower(d.id) = r.principal_id)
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
), wam AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), wal AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN wam
    ON a.snapshot_date = wam.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM wam.k AND a.landed_at = wam.m
), days AS (SELECT DISTINCT snapshot_date FROM workspace_feed
), w AS (SELECT snapshot_date, count(*) AS workspaces FROM ws GROUP BY ALL
), d AS (SELECT snapshot_date, count(*) FILTER (WHERE accessDenied) AS workspaces_denied FROM wal GROUP BY ALL
), l AS (
  SELECT snapshot_date, count(*) AS onelake_items, count(*) FILTER (WHERE access_denied) AS onelake_denied,
         count(*) FILTER (WHERE coverage_status = 'FeatureDisabled') AS onelake_feature_disabled,
         count(*) FILTER (WHERE role_count > 0) AS onelake_with_roles FROM lake GROUP BY ALL
), m AS (
  SELECT snapshot_date, count(*) AS models, count(*) FILTER (WHERE role_count > 0) AS models_with_roles
  FROM models GROUP BY ALL
), g AS (
  SELECT snapshot_date, count(*) AS groups, count(*) FILTER (WHERE error IS NOT NULL) AS groups_failed,
         count(*) FILTER (WHERE is_broad) AS broad_groups FROM groups GROUP BY ALL
), c AS (SELECT snapshot_date, count(*) AS memberships FROM closure WHERE member_id <> group_id GROUP BY ALL
), u AS (SELECT snapshot_date, count(*) AS unresolved FROM unresolved GROUP BY ALL
)
SELECT snapshot_date, coalesce(workspaces, 0) AS workspaces, coalesce(workspaces_denied, 0) AS workspaces_denied,
       coalesce(onelake_items, 0) AS onelake_items, coalesce(onelake_denied, 0) AS onelake_denied,
       coalesce(onelake_feature_disabled, 0) AS onelake_feature_disabled,
       coalesce(onelake_with_roles, 0) AS onelake_with_roles, coalesce(models, 0) AS models,
       coalesce(models_with_roles, 0) AS models_with_roles, coalesce(groups, 0) AS groups,
       coalesce(groups_failed, 0) AS groups_failed, coalesce(broad_groups, 0) AS broad_groups,
       coalesce(memberships, 0) AS memberships, coalesce(unresolved, 0) AS unresolved
FROM days LEFT JOIN w USING (snapshot_date) LEFT JOIN d USING (snapshot_date) LEFT JOIN l USING (snapshot_date)
LEFT JOIN m USING (snapshot_date) LEFT JOIN g USING (snapshot_date) LEFT JOIN c USING (snapshot_date)
LEFT JOIN u USING (snapshot_date)
