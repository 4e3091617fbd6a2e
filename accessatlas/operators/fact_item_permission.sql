-- Direct item grants per day with the access right on the permission scale.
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
), u AS (
  SELECT snapshot_date, item_id, workspace_id, item_type, unnest(json_extract(e, '$.users[*]')) AS u FROM obj
), g AS (
  SELECT snapshot_date, item_id, workspace_id, item_type,
         lower(nullif(json_extract_string(u, '$.graphId'), '')) AS principal_id,
         json_extract_string(u, '$.principalType') AS principal_type,
         coalesce(nullif(json_extract_string(u, '$.artifactUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.datasetUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.reportUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.dashboardUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.dataflowUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.datamartUserAccessRight'), ''),
                  nullif(json_extract_string(u, '$.groupUserAccessRight'), '')) AS access_right
  FROM u WHERE json_type(u) = 'OBJECT'
)
SELECT snapshot_date, item_id, min(workspace_id) AS workspace_id, min(item_type) AS item_type, principal_id,
       min(principal_type) AS principal_type, access_right,
       CASE WHEN access_right IS NULL THEN 0 WHEN contains(access_right, 'Owner') THEN 5
            WHEN contains(access_right, 'Reshare') THEN 4 WHEN contains(access_right, 'Write') THEN 3
            WHEN contains(access_right, 'Build') OR contains(access_right, 'Explore') THEN 2
            WHEN contains(access_right, 'Read') OR contains(access_right, 'Execute') THEN 1 ELSE 0 END
         AS permission_level
FROM g WHERE principal_id IS NOT NULL AND principal_id <> ''
GROUP BY snapshot_date, item_id, principal_id, access_right
