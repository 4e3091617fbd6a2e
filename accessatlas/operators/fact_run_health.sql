-- Latest attempt per day and step, worst status, steps never logged as NotRun.
WITH r AS (
  SELECT snapshot_date, snapshot_ts, step AS original_step,
         CASE split_part(step, '.', 1)
           WHEN 'extract_inventory' THEN '01_extract_inventory' WHEN 'extract_scanner' THEN '02_extract_scanner'
           WHEN 'extract_onelake' THEN '03_extract_onelake' WHEN 'extract_graph' THEN '04_extract_graph'
           WHEN 'transform_silver' THEN '05_transform_silver' WHEN 'build_gold' THEN '06_build_gold'
           WHEN 'build_changes' THEN '07_build_changes' WHEN 'validate' THEN '08_validate'
           ELSE split_part(step, '.', 1) END AS step,
         CASE WHEN lower(status) IN ('success', 'succeeded', 'ok') THEN 0 WHEN lower(status) = 'skipped' THEN 1
              WHEN lower(status) IN ('warning', 'warn', 'partial') THEN 2
              WHEN lower(status) IN ('failed', 'failure', 'error') THEN 3 ELSE 2 END AS severity,
         records, detail
  FROM run_log
), mx AS (
  SELECT snapshot_date, step, max(snapshot_ts) AS m FROM r GROUP BY ALL
), att AS (
  SELECT r.snapshot_date, r.step, max(r.snapshot_ts) AS snapshot_ts, max(severity) AS severity,
         sum(records)::INT AS records,
         coalesce(string_agg(CASE WHEN length(detail) > 0 THEN original_step || ': ' || detail END, ' | '
                             ORDER BY CASE WHEN length(detail) > 0 THEN original_step || ': ' || detail END), '')
           AS detail
  FROM r JOIN mx ON r.snapshot_date = mx.snapshot_date AND r.step = mx.step AND r.snapshot_ts = mx.m
  GROUP BY ALL
), grid AS (
  SELECT DISTINCT snapshot_date, unnest(['01_extract_inventory', '02_extract_scanner', '03_extract_onelake',
         '04_extract_graph', '05_transform_silver', '06_build_gold', '07_build_changes', '08_validate',
         '09_refresh_sql_endpoint', '09_refresh_model']) AS step FROM run_log
  UNION SELECT snapshot_date, step FROM att
)
SELECT g.snapshot_date, a.snapshot_ts, g.step,
       coalesce(list_position(['01_extract_inventory', '02_extract_scanner', '03_extract_onelake',
         '04_extract_graph', '05_transform_silver', '06_build_gold', '07_build_changes', '08_validate',
         '09_refresh_sql_endpoint', '09_refresh_model'], g.step) - 1, 10)::INT AS step_order,
       CASE a.severity WHEN 0 THEN 'Success' WHEN 1 THEN 'Skipped' WHEN 2 THEN 'Warning' WHEN 3 THEN 'Failed'
            ELSE 'NotRun' END AS status,
       coalesce(a.records, 0)::INT AS records, coalesce(a.detail, '') AS detail,
       coalesce(a.severity, -1) NOT IN (3, -1) AS is_healthy
FROM grid g LEFT JOIN att a USING (snapshot_date, step)
