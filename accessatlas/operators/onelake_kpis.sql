-- Per day: data-access role counts and how much of the estate could be inspected.
WITH cov AS (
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
), roles AS (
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
)
SELECT snapshot_date, role_id, item_id, workspace_id, r.name AS role_name,
       coalesce(lower(r.name) = 'defaultreader', false) AS is_default
FROM rr
), members AS (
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
), entra AS (
  SELECT snapshot_date, role_id, item_id, unnest(r.members.microsoftEntraMembers) AS m FROM rr
), items AS (
  SELECT snapshot_date, role_id, item_id, unnest(r.members.fabricItemMembers) AS m FROM rr
)
SELECT snapshot_date, role_id, item_id, lower(coalesce(m.objectId, '')) AS principal_id,
       m.objectType AS principal_type, 'EntraMember' AS source_type, NULL::VARCHAR AS source_path
FROM entra WHERE m IS NOT NULL
UNION ALL
SELECT snapshot_date, role_id, item_id, NULL::VARCHAR, 'FabricItem', 'ItemAccess', m.sourcePath
FROM items WHERE m IS NOT NULL
), rules AS (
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
), r AS (
  SELECT snapshot_date, count(*) AS onelake_roles, count(*) FILTER (WHERE NOT is_default) AS custom_onelake_roles,
         count(DISTINCT item_id) AS items_with_onelake_security FROM roles GROUP BY ALL
), m AS (SELECT snapshot_date, count(*) AS onelake_role_members FROM members GROUP BY ALL
), u AS (SELECT snapshot_date, count(*) AS onelake_rules FROM rules GROUP BY ALL
), c AS (
  SELECT snapshot_date, count(*) AS items_scanned, count(*) FILTER (WHERE access_denied) AS scan_gaps,
         count(*) FILTER (WHERE coverage_status = 'FeatureDisabled') AS feature_disabled_items FROM cov GROUP BY ALL
)
SELECT c.snapshot_date, coalesce(onelake_roles, 0) AS onelake_roles, coalesce(custom_onelake_roles, 0) AS custom_onelake_roles,
       coalesce(items_with_onelake_security, 0) AS items_with_onelake_security,
       coalesce(onelake_role_members, 0) AS onelake_role_members, coalesce(onelake_rules, 0) AS onelake_rules,
       items_scanned, scan_gaps, feature_disabled_items, (items_scanned - scan_gaps) / items_scanned AS coverage_pct
FROM c LEFT JOIN r USING (snapshot_date) LEFT JOIN m USING (snapshot_date) LEFT JOIN u USING (snapshot_date)
