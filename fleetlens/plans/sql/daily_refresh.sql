-- One daily run into empty raw tables: rows inserted per table, failing raw checks, mart row counts.
WITH mark(t, m) AS (SELECT table_name, last_loaded_at FROM load_watermarks),
rv AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at) = 1),
rf AS (SELECT * FROM fault_codes
       WHERE occurred_at > coalesce((SELECT max(m) FROM mark WHERE t = 'raw_fault_codes'), TIMESTAMPTZ '2000-01-01 00:00:00+00')
         AND severity IN ('critical', 'high', 'medium', 'low')
       QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at) = 1),
rr AS (SELECT * FROM repair_logs
       WHERE repair_start > coalesce((SELECT max(m) FROM mark WHERE t = 'raw_repair_logs'), TIMESTAMPTZ '2000-01-01 00:00:00+00')
       QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at) = 1),
rt AS (SELECT * FROM telemetry
       WHERE recorded_at > coalesce((SELECT max(m) FROM mark WHERE t = 'raw_telemetry'), TIMESTAMPTZ '2000-01-01 00:00:00+00')
       QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at) = 1),
checks(failed) AS (
  SELECT count(*) FILTER (WHERE fault_id IS NULL) FROM rf UNION ALL
  SELECT count(*) FILTER (WHERE vehicle_id IS NULL) FROM rf UNION ALL
  SELECT count(*) FILTER (WHERE severity IS NULL) FROM rf UNION ALL
  SELECT count(*) FILTER (WHERE occurred_at IS NULL) FROM rf UNION ALL
  SELECT count(*) FILTER (WHERE repair_id IS NULL) FROM rr UNION ALL
  SELECT count(*) FILTER (WHERE vehicle_id IS NULL) FROM rr UNION ALL
  SELECT count(*) FILTER (WHERE mttr_hours IS NULL) FROM rr UNION ALL
  SELECT count(*) FILTER (WHERE repair_start IS NULL) FROM rr UNION ALL
  SELECT count(*) FILTER (WHERE telemetry_id IS NULL) FROM rt UNION ALL
  SELECT count(*) FILTER (WHERE vehicle_id IS NULL) FROM rt UNION ALL
  SELECT count(*) FILTER (WHERE battery_soh_pct IS NULL) FROM rt UNION ALL
  SELECT count(*) FILTER (WHERE vehicle_id IS NULL) FROM rv UNION ALL
  SELECT count(*) FILTER (WHERE model IS NULL) FROM rv UNION ALL
  SELECT count(*) FILTER (WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) FROM rf UNION ALL
  SELECT count(*) FILTER (WHERE mttr_hours <= 0) FROM rr UNION ALL
  SELECT count(*) FILTER (WHERE repair_end <= repair_start) FROM rr UNION ALL
  SELECT count(*) FILTER (WHERE battery_soh_pct < 0 OR battery_soh_pct > 100) FROM rt)
SELECT 'ingest' AS step, 'raw_vehicles' AS table_name, (SELECT count(*) FROM rv) AS rows
UNION ALL SELECT 'ingest', 'raw_fault_codes', (SELECT count(*) FROM rf)
UNION ALL SELECT 'ingest', 'raw_repair_logs', (SELECT count(*) FROM rr)
UNION ALL SELECT 'ingest', 'raw_telemetry', (SELECT count(*) FROM rt)
UNION ALL SELECT 'check', 'raw_checks', (SELECT count(*) FROM checks WHERE failed > 0)
UNION ALL SELECT 'transform', 'mart_mttr_by_component',
  (SELECT count(*) FROM (SELECT DISTINCT component, severity, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) FROM rr))
UNION ALL SELECT 'transform', 'mart_failure_rates',
  (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, component, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) FROM rf))
UNION ALL SELECT 'transform', 'mart_vehicle_health',
  (SELECT count(*) FROM (SELECT DISTINCT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) FROM rt))
