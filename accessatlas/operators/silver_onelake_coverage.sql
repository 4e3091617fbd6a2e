-- Per lakehouse-like item and day: could its data-access roles be read.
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
