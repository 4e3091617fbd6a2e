-- One row per role assignment of the latest landing of each workspace and day.
WITH mx AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN mx
    ON a.snapshot_date = mx.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM mx.k
   AND a.landed_at = mx.m
), d AS (
  SELECT snapshot_date, workspaceId, unnest(accessDetails) AS d FROM latest
)
SELECT snapshot_date, lower(workspaceId) AS workspace_id,
       lower(coalesce(d.principal.id, '')) AS principal_id,
       d.principal.displayName AS principal_name, d.principal.type AS principal_type,
       nullif(d.principal.userDetails.userPrincipalName, '') AS principal_upn,
       d.workspaceAccessDetails.workspaceRole AS workspace_role
FROM d
