-- One row per capacity: latest day's attributes, first and last day seen.
WITH ranked AS (
  SELECT *, lower(id) AS capacity_id,
         CASE WHEN displayName IS NULL OR displayName = '' THEN name ELSE displayName END AS capacity_name,
         row_number() OVER (PARTITION BY snapshot_date, lower(id) ORDER BY landed_at DESC,
           CASE WHEN displayName IS NULL OR displayName = '' THEN name ELSE displayName END NULLS LAST,
           sku NULLS LAST, region NULLS LAST, state NULLS LAST) AS rn
  FROM capacity_feed WHERE id IS NOT NULL AND id <> ''
), daily AS (
  SELECT snapshot_date, capacity_id, capacity_name, sku, region, state FROM ranked WHERE rn = 1
)
SELECT capacity_id, arg_max(capacity_name, snapshot_date) AS capacity_name, arg_max(sku, snapshot_date) AS sku,
       arg_max(region, snapshot_date) AS region, arg_max(state, snapshot_date) AS state,
       min(snapshot_date) AS first_seen_date, max(snapshot_date) AS last_seen_date
FROM daily GROUP BY capacity_id
