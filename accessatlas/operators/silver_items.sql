-- Items of every collection of the latest scan per workspace and day.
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
