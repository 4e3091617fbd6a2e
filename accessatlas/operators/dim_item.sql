-- One row per item: workspace name, data-access roles and row/column security
-- posture of the latest day; first and last day seen.
WITH items AS (
WITH sp AS (
  SELECT *, CASE WHEN json_valid(payload) THEN lower(json_extract_string(payload, '$.id')) END AS k
  FROM scanner_payload
), mx AS (
  SELECT snapshot_date, k, max(landed_at) AS m FROM sp GROUP BY ALL
), lat AS (
  SELECT DISTINCT sp.snapshot_date, sp.payload FROM sp JOIN mx
    ON sp.snapshot_date = mx.snapshot_date AND sp.k IS NOT DISTINCT FROM mx.k AND sp.landed_at = mx.m
  WHERE json_valid(sp.payload) AND json_type(sp.payload) = 'OBJECT'
), kv AS (
  SELECT snapshot_date, payload, unnest(json_keys(payload)) AS key FROM lat
), coll AS (
  SELECT snapshot_date, lower(json_extract_string(payload, '$.id')) AS workspace_id, key,
         json_extract(payload, '$."' || key || '"') AS v
  FROM kv
  WHERE key NOT IN ('id', 'name', 'type', 'state', 'isOnDedicatedCapacity', 'capacityId',
                    'defaultDatasetStorageFormat', 'description', 'users', 'reportsCount',
                    'hasWorkspaceLevelSettings')
), el AS (
  SELECT snapshot_date, workspace_id,
         CASE key WHEN 'reports' THEN 'Report' WHEN 'dashboards' THEN 'Dashboard'
                  WHEN 'datasets' THEN 'SemanticModel' WHEN 'dataflows' THEN 'Dataflow'
                  WHEN 'datamarts' THEN 'Datamart' WHEN 'warehouses' THEN 'Warehouse' ELSE key END AS item_type,
         unnest(json_extract(v, '$[*]')) AS e
  FROM coll WHERE json_type(v) = 'ARRAY' AND json_type(json_extract(v, '$[0]')) = 'OBJECT'
), rows AS (
  SELECT snapshot_date, lower(json_extract_string(e, '$.id')) AS item_id, workspace_id, item_type,
         json_extract_string(e, '$.name') AS item_name, json_extract_string(e, '$.description') AS description,
         lower(nullif(json_extract_string(e, '$.createdById'), '')) AS created_by_id,
         coalesce(nullif(json_extract_string(e, '$.createdBy'), ''),
                  nullif(json_extract_string(e, '$.configuredBy'), '')) AS created_by,
         json_extract_string(e, '$.createdDate') AS created_date,
         coalesce(nullif(json_extract_string(e, '$.lastUpdatedDate'), ''),
                  nullif(json_extract_string(e, '$.modifiedDateTime'), '')) AS modified_date,
         json_extract_string(e, '$.state') AS state,
         json_extract_string(e, '$.endorsementDetails.endorsement') AS endorsement,
         json_extract_string(e, '$.sensitivityLabel.labelId') AS sensitivity_label_id
  FROM el WHERE json_type(e) = 'OBJECT' AND length(json_extract_string(e, '$.id')) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, item_id ORDER BY
    workspace_id NULLS LAST, item_type NULLS LAST, item_name NULLS LAST, description NULLS LAST,
    created_by_id NULLS LAST, created_by NULLS LAST, created_date NULLS LAST, modified_date NULLS LAST,
    state NULLS LAST, endorsement NULLS LAST, sensitivity_label_id NULLS LAST) AS rn
  FROM rows
)
SELECT snapshot_date, item_id, workspace_id, item_type, item_name, description, created_by_id, created_by,
       created_date, modified_date, state, endorsement, sensitivity_label_id
FROM ranked WHERE rn = 1
), ws AS (
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lower(id)
                               ORDER BY landed_at DESC, name NULLS LAST) AS rn
  FROM workspace_feed WHERE id IS NOT NULL AND id <> ''
)
SELECT snapshot_date, lower(id) AS workspace_id, name AS workspace_name, type AS workspace_type, state,
       lower(nullif(capacityId, '')) AS capacity_id, coalesce(type = 'Personal', false) AS is_personal
FROM ranked WHERE rn = 1
), lroles AS (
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
), mrules AS (
WITH mx AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM model_security GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM model_security o JOIN mx
    ON o.snapshot_date = mx.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM mx.k AND o.landed_at = mx.m
), roles AS (
  SELECT snapshot_date, lower(itemId) AS item_id, lower(workspaceId) AS workspace_id, unnest(roles) AS r FROM latest
), t AS (
  SELECT snapshot_date, item_id, workspace_id, r.name AS role_name, unnest(r.tablePermissions) AS t
  FROM roles WHERE r IS NOT NULL
), tt AS (
  SELECT *, regexp_replace(t.filterExpression, '^\s+|\s+$', '', 'g') AS expr FROM t WHERE t IS NOT NULL
), c AS (
  SELECT snapshot_date, item_id, workspace_id, role_name, t.name AS table_name, unnest(t.columnPermissions) AS c FROM tt
)
SELECT snapshot_date, item_id, workspace_id, role_name, 'RLS' AS rule_type, t.name AS table_name,
       NULL::VARCHAR AS column_name, substr(expr, 1, 2000) AS rule_expression,
       (contains(upper(expr), 'USERPRINCIPALNAME') OR contains(upper(expr), 'USERNAME(')
        OR contains(upper(expr), 'CUSTOMDATA')) AS is_dynamic, NULL::VARCHAR AS permission
FROM tt WHERE expr <> ''
UNION ALL
SELECT snapshot_date, item_id, workspace_id, role_name, 'CLS', table_name, c.name, NULL, false,
       coalesce(nullif(lower(c.metadataPermission), ''), 'none')
FROM c WHERE c IS NOT NULL
  AND (lower(c.metadataPermission) IS NULL OR lower(c.metadataPermission) IN ('', 'none'))
), cons AS (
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
  SELECT snapshot_date, role_id, item_id, workspace_id, unnest(r.decisionRules) AS d FROM rr
), c AS (
  SELECT snapshot_date, role_id, item_id, workspace_id, d.effect AS rule_effect, unnest(d.constraints.columns) AS c
  FROM d WHERE d IS NOT NULL
), w AS (
  SELECT snapshot_date, role_id, item_id, workspace_id, d.effect AS rule_effect, unnest(d.constraints.rows) AS w
  FROM d WHERE d IS NOT NULL
)
SELECT snapshot_date, role_id, item_id, workspace_id, 'Column' AS constraint_type, c.tablePath AS table_path,
       coalesce(nullif(c.columnEffect, ''), rule_effect) AS effect,
       CASE WHEN len(c.columnNames) > 0 THEN array_to_string(c.columnNames, ',') END AS columns,
       coalesce(len(c.columnNames), 0)::INT AS column_count, NULL::VARCHAR AS rule_expression,
       nullif(array_to_string(c.columnAction, ','), '') AS actions
FROM c WHERE c IS NOT NULL
UNION ALL
SELECT snapshot_date, role_id, item_id, workspace_id, 'Row', w.tablePath, rule_effect, NULL, 0,
       CASE WHEN length(w.value) > 0 THEN substr(w.value, 1, 2000) END, NULL
FROM w WHERE w IS NOT NULL
), r AS (
  SELECT snapshot_date, item_id, count(DISTINCT role_id)::INT AS n FROM lroles WHERE NOT is_default GROUP BY ALL
), m AS (
  SELECT snapshot_date, item_id, count(*) FILTER (WHERE rule_type = 'RLS') AS rls,
         count(*) FILTER (WHERE rule_type = 'CLS') AS cls, bool_or(is_dynamic) FILTER (WHERE rule_type = 'RLS') AS dyn
  FROM mrules GROUP BY ALL
), c AS (
  SELECT snapshot_date, item_id, count(*) FILTER (WHERE constraint_type = 'Row') AS rls,
         count(*) FILTER (WHERE constraint_type IS DISTINCT FROM 'Row') AS cls
  FROM cons GROUP BY ALL
), iday AS (
  SELECT i.snapshot_date, i.item_id, i.workspace_id,
         CASE WHEN w.workspace_id IS NULL THEN '(unknown)' ELSE w.workspace_name END AS workspace_name,
         i.item_type, i.item_name, i.description, i.created_by, i.created_by_id, i.created_date, i.modified_date,
         i.endorsement, i.sensitivity_label_id, i.state, coalesce(w.is_personal, false) AS is_personal_workspace,
         coalesce(r.n, 0)::INT AS onelake_role_count, coalesce(r.n, 0) > 0 AS has_onelake_security,
         (coalesce(m.rls, 0) + coalesce(c.rls, 0))::INT AS rls_rule_count,
         (coalesce(m.cls, 0) + coalesce(c.cls, 0))::INT AS cls_rule_count,
         coalesce(m.dyn, false) AS has_dynamic_rls
  FROM items i
  LEFT JOIN ws w ON w.snapshot_date = i.snapshot_date AND w.workspace_id = i.workspace_id
  LEFT JOIN r ON r.snapshot_date = i.snapshot_date AND r.item_id = i.item_id
  LEFT JOIN m ON m.snapshot_date = i.snapshot_date AND m.item_id = i.item_id
  LEFT JOIN c ON c.snapshot_date = i.snapshot_date AND c.item_id = i.item_id
), ranked AS (
  SELECT *, min(snapshot_date) OVER (PARTITION BY item_id) AS first_seen_date,
         max(snapshot_date) OVER (PARTITION BY item_id) AS last_seen_date,
         row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date DESC) AS rk
  FROM iday
)
SELECT item_id, workspace_id, workspace_name, item_type, item_name, description, created_by, created_by_id,
       created_date, modified_date, endorsement, sensitivity_label_id, state, is_personal_workspace,
       onelake_role_count, has_onelake_security, rls_rule_count, cls_rule_count, rls_rule_count > 0 AS has_rls,
       cls_rule_count > 0 AS has_cls, has_dynamic_rls, first_seen_date, last_seen_date
FROM ranked WHERE rk = 1
