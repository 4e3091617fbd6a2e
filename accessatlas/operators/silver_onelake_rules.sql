-- One row per role, decision rule and granted path ('*' when none).
WITH mx AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM onelake_security GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM onelake_security o JOIN mx
    ON o.snapshot_date = mx.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM mx.k AND o.landed_at = mx.m
), roles AS (
  SELECT snapshot_date, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id, unnest(roles) AS r FROM latest
), rr AS (
  SELECT snapshot_date, item_id, workspace_id,
         coalesce(lower(nullif(r.id, '')), lower(coalesce(item_id, 'None') || ':' || coalesce(r.name, 'None'))) AS role_id, r
  FROM roles WHERE r IS NOT NULL
), d AS (
  SELECT snapshot_date, role_id, item_id, unnest(r.decisionRules) AS d FROM rr
), p AS (
  SELECT snapshot_date, role_id, item_id, d.effect AS effect,
         list_filter(d.permission, lambda x: x.attributeName = 'Path') AS pl,
         list_filter(d.permission, lambda x: x.attributeName = 'Action') AS al
  FROM d WHERE d IS NOT NULL
), q AS (
  SELECT snapshot_date, role_id, item_id, effect,
         CASE WHEN len(pl) > 0 THEN pl[-1].attributeValueIncludedIn END AS paths,
         CASE WHEN len(al) > 0 THEN al[-1].attributeValueIncludedIn END AS acts
  FROM p
)
SELECT snapshot_date, role_id, item_id, effect,
       unnest(CASE WHEN len(paths) > 0 THEN paths ELSE ['*'] END) AS path,
       CASE WHEN len(acts) > 0 THEN array_to_string(acts, ',') END AS permissions
FROM q
