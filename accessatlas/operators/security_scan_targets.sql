-- Lakehouse-like items and semantic models whose security must be read.
WITH sp AS (
  SELECT *, CASE WHEN json_valid(payload) THEN lower(json_extract_string(payload, '$.id')) END AS k
  FROM scanner_payload
), spm AS (
  SELECT snapshot_date, k, max(landed_at) AS m FROM sp GROUP BY ALL
), lat AS (
  SELECT DISTINCT sp.snapshot_date, sp.payload FROM sp JOIN spm
    ON sp.snapshot_date = spm.snapshot_date AND sp.k IS NOT DISTINCT FROM spm.k AND sp.landed_at = spm.m
  WHERE json_valid(sp.payload) AND json_type(sp.payload) = 'OBJECT'
), kv AS (
  SELECT snapshot_date, payload, unnest(json_keys(payload)) AS key FROM lat
), coll AS (
  SELECT snapshot_date, lower(json_extract_string(payload, '$.id')) AS workspace_id,
         json_extract_string(payload, '$.name') AS workspace_name, key,
         json_extract(payload, '$."' || key || '"') AS v
  FROM kv
  WHERE key NOT IN ('id', 'name', 'type', 'state', 'isOnDedicatedCapacity', 'capacityId',
                    'defaultDatasetStorageFormat', 'description', 'users', 'reportsCount',
                    'hasWorkspaceLevelSettings')
), el AS (
  SELECT snapshot_date, workspace_id, workspace_name,
         CASE key WHEN 'reports' THEN 'Report' WHEN 'dashboards' THEN 'Dashboard'
                  WHEN 'datasets' THEN 'SemanticModel' WHEN 'dataflows' THEN 'Dataflow'
                  WHEN 'datamarts' THEN 'Datamart' WHEN 'warehouses' THEN 'Warehouse' ELSE key END AS item_type,
         unnest(json_extract(v, '$[*]')) AS e
  FROM coll WHERE json_type(v) = 'ARRAY' AND json_type(json_extract(v, '$[0]')) = 'OBJECT'
), obj AS (
  SELECT *, lower(json_extract_string(e, '$.id')) AS item_id
  FROM el WHERE json_type(e) = 'OBJECT' AND length(json_extract_string(e, '$.id')) > 0
), items AS (
  SELECT snapshot_date, item_id, workspace_id, item_type, json_extract_string(e, '$.name') AS item_name,
         workspace_name,
         row_number() OVER (PARTITION BY snapshot_date, item_id ORDER BY workspace_id NULLS LAST, item_type NULLS LAST,
                            json_extract_string(e, '$.name') NULLS LAST) AS rn
  FROM obj
)
SELECT snapshot_date, item_id, item_type, item_name, workspace_id, workspace_name,
       CASE WHEN item_type IN ('Lakehouse', 'Warehouse', 'SQLDatabase', 'MirroredDatabase') THEN 'OneLake'
            ELSE 'Model' END AS target
FROM items
WHERE rn = 1 AND item_type IN ('Lakehouse', 'Warehouse', 'SQLDatabase', 'MirroredDatabase', 'SemanticModel')
