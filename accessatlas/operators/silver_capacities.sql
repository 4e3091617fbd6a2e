-- Typed capacity rows per day: latest landing per lower-cased id, name from
-- displayName unless null or empty, ties by the smallest attributes.
WITH k AS (
  SELECT *, lower(id) AS capacity_id,
         CASE WHEN displayName IS NULL OR displayName = '' THEN name ELSE displayName END AS capacity_name
  FROM capacity_feed WHERE id IS NOT NULL AND id <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, capacity_id
                               ORDER BY landed_at DESC, capacity_name NULLS LAST, sku NULLS LAST,
                                        region NULLS LAST, state NULLS LAST) AS rn
  FROM k
)
SELECT snapshot_date, capacity_id, capacity_name, sku, region, state FROM ranked WHERE rn = 1
