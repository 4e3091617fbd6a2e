-- Workspaces to scan per day: latest landing, state missing or Active.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lower(id)
                               ORDER BY landed_at DESC, name NULLS LAST) AS rn
  FROM workspace_feed WHERE id IS NOT NULL AND id <> ''
)
SELECT snapshot_date, lower(id) AS workspace_id, name AS workspace_name
FROM ranked WHERE rn = 1 AND coalesce(nullif(state, ''), 'Active') = 'Active'
