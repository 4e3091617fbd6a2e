-- Per workspace and day: direct admins, admins through groups, broad groups holding admin.
WITH RECURSIVE wr AS (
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
), admins AS (
  SELECT * FROM wr WHERE workspace_role = 'Admin'
), bridge AS (
  SELECT c.snapshot_date, c.group_id, c.member_id AS principal_id FROM closure c
  JOIN groups g ON g.snapshot_date = c.snapshot_date AND g.group_id = c.group_id
  WHERE c.member_id <> c.group_id AND NOT g.is_broad
), direct AS (
  SELECT snapshot_date, workspace_id, principal_id, 1 AS src FROM admins WHERE coalesce(principal_type = 'Group', false) = false
), via AS (
  SELECT a.snapshot_date, a.workspace_id, b.principal_id, 2 AS src FROM admins a
  JOIN bridge b ON b.snapshot_date = a.snapshot_date AND b.group_id = a.principal_id
  WHERE a.principal_type = 'Group'
), counts AS (
  SELECT snapshot_date, workspace_id, count(DISTINCT principal_id) FILTER (WHERE src = 1) AS direct_admins,
         count(DISTINCT principal_id) FILTER (WHERE src = 2) AS group_admins,
         count(DISTINCT principal_id) AS total_admins
  FROM (SELECT * FROM direct UNION ALL SELECT * FROM via) GROUP BY ALL
), broad AS (
  SELECT a.snapshot_date, a.workspace_id, count(*) AS broad_admin_groups FROM admins a
  JOIN groups g ON g.snapshot_date = a.snapshot_date AND g.group_id = a.principal_id AND g.is_broad
  GROUP BY ALL
), having_admins AS (
  SELECT DISTINCT snapshot_date, workspace_id FROM admins
)
SELECT h.snapshot_date, h.workspace_id, coalesce(c.direct_admins, 0) AS direct_admins,
       coalesce(c.group_admins, 0) AS group_admins, coalesce(c.total_admins, 0) AS total_admins,
       coalesce(b.broad_admin_groups, 0) AS broad_admin_groups
FROM having_admins h LEFT JOIN counts c USING (snapshot_date, workspace_id)
LEFT JOIN broad b USING (snapshot_date, workspace_id)
