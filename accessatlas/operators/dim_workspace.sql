-- One row per workspace: latest day's attributes with capacity name and SKU,
-- first and last day seen.
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lower(id) ORDER BY landed_at DESC, name NULLS LAST) AS rn
  FROM workspace_feed WHERE id IS NOT NULL AND id <> ''
), ws AS (
  SELECT snapshot_date, lower(id) AS workspace_id, name AS workspace_name, type AS workspace_type, state,
         coalesce(type = 'Personal', false) AS is_personal, lower(nullif(capacityId, '')) AS capacity_id
  FROM w WHERE rn = 1
), c AS (
  SELECT *, lower(id) AS capacity_id,
         CASE WHEN displayName IS NULL OR displayName = '' THEN name ELSE displayName END AS capacity_name,
         row_number() OVER (PARTITION BY snapshot_date, lower(id) ORDER BY landed_at DESC,
           CASE WHEN displayName IS NULL OR displayName = '' THEN name ELSE displayName END NULLS LAST,
           sku NULLS LAST, region NULLS LAST, state NULLS LAST) AS rn
  FROM capacity_feed WHERE id IS NOT NULL AND id <> ''
), caps AS (
  SELECT snapshot_date, capacity_id, capacity_name, sku FROM c WHERE rn = 1
), daily AS (
  SELECT ws.*, CASE WHEN caps.capacity_id IS NULL THEN '(none)' ELSE caps.capacity_name END AS capacity_name,
         CASE WHEN caps.capacity_id IS NULL THEN '(none)' ELSE caps.sku END AS capacity_sku
  FROM ws LEFT JOIN caps ON caps.snapshot_date = ws.snapshot_date AND caps.capacity_id = ws.capacity_id
), ranked AS (
  SELECT *, min(snapshot_date) OVER (PARTITION BY workspace_id) AS first_seen_date,
         max(snapshot_date) OVER (PARTITION BY workspace_id) AS last_seen_date,
         row_number() OVER (PARTITION BY workspace_id ORDER BY snapshot_date DESC) AS rk
  FROM daily
)
SELECT workspace_id, workspace_name, workspace_type, state, is_personal, capacity_id, capacity_name, capacity_sku,
       first_seen_date, last_seen_date
FROM ranked WHERE rk = 1
