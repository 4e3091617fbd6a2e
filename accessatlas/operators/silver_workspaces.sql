-- Typed workspace rows per day: latest landing per lower-cased id, blank
-- capacity ids to NULL, personal workspaces flagged.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lower(id)
                               ORDER BY landed_at DESC, name NULLS LAST) AS rn
  FROM workspace_feed WHERE id IS NOT NULL AND id <> ''
)
SELECT snapshot_date, lower(id) AS workspace_id, name AS workspace_name, type AS workspace_type, state,
       lower(nullif(capacityId, '')) AS capacity_id, coalesce(type = 'Personal', false) AS is_personal
FROM ranked WHERE rn = 1
