-- Every principal id a grant or membership references per day, with the
-- smallest hint of the earliest source that has one.
WITH wam AS (
  SELECT snapshot_date, lower(workspaceId) AS k, max(landed_at) AS m FROM workspace_access GROUP BY ALL
), wal AS (
  SELECT DISTINCT ON (a.snapshot_date, lower(a.workspaceId), a.workspaceId, a.landed_at) a.*
  FROM workspace_access a JOIN wam
    ON a.snapshot_date = wam.snapshot_date AND lower(a.workspaceId) IS NOT DISTINCT FROM wam.k AND a.landed_at = wam.m
), ws AS (
  SELECT snapshot_date, d.principal.id AS raw_id, d.principal.type AS hint, 1 AS source
  FROM (SELECT snapshot_date, unnest(accessDetails) AS d FROM wal)
), sp AS (
  SELECT *, CASE WHEN json_valid(payload) THEN lower(json_extract_string(payload, '$.id')) END AS k
  FROM scanner_payload
), spm AS (
  SELECT snapshot_date, k, max(landed_at) AS m FROM sp GROUP BY ALL
), lat AS (
  SELECT DISTINCT sp.snapshot_date, sp.payload FROM sp JOIN spm
    ON sp.snapshot_date = spm.snapshot_date AND sp.k IS NOT DISTINCT FROM spm.k AND sp.landed_at = spm.m
  WHERE json_valid(sp.payload) AND json_type(sp.payload) = 'OBJECT'
), kv AS (
  SELECT snapshot_date, key, json_extract(payload, '$."' || key || '"') AS v
  FROM (SELECT snapshot_date, payload, unnest(json_keys(payload)) AS key FROM lat)
), arr AS (
  SELECT snapshot_date, key, unnest(json_extract(v, '$[*]')) AS e FROM kv WHERE json_type(v) = 'ARRAY'
), users AS (
  SELECT snapshot_date, e AS u FROM arr WHERE key = 'users' AND json_type(e) = 'OBJECT'
  UNION ALL
  SELECT snapshot_date, unnest(json_extract(e, '$.users[*]')) FROM arr WHERE key <> 'users' AND json_type(e) = 'OBJECT'
), scan AS (
  SELECT snapshot_date, json_extract_string(u, '$.graphId') AS raw_id,
         json_extract_string(u, '$.principalType') AS hint, 2 AS source
  FROM users WHERE json_type(u) = 'OBJECT'
), olm AS (
  SELECT snapshot_date, lower(itemId) AS k, max(landed_at) AS m FROM onelake_security GROUP BY ALL
), oll AS (
  SELECT DISTINCT ON (o.snapshot_date, lower(o.itemId), o.itemId, o.landed_at) o.*
  FROM onelake_security o JOIN olm
    ON o.snapshot_date = olm.snapshot_date AND lower(o.itemId) IS NOT DISTINCT FROM olm.k AND o.landed_at = olm.m
), lake AS (
  SELECT snapshot_date, m.objectId AS raw_id, m.objectType AS hint, 3 AS source
  FROM (SELECT snapshot_date, unnest(r.members.microsoftEntraMembers) AS m
        FROM (SELECT snapshot_date, unnest(roles) AS r FROM oll))
), refs AS (
  SELECT snapshot_date, lower(raw_id) AS principal_id, nullif(hint, '') AS hint, source
  FROM (SELECT * FROM ws UNION ALL SELECT * FROM scan UNION ALL SELECT * FROM lake)
  WHERE length(raw_id) > 0
), referenced AS (
  SELECT snapshot_date, principal_id,
         min([source::VARCHAR, hint]) FILTER (WHERE hint IS NOT NULL)[2] AS type_hint,
         coalesce(length(principal_id) = 36 AND contains(principal_id, '-'), false) AS is_guid_shaped,
         count(DISTINCT source)::INT AS sources
  FROM refs GROUP BY ALL
)
SELECT * FROM referenced
