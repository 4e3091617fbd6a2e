-- Workspace role grants per day with their level on the permission scale.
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
