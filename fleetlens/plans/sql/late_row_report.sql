-- Rows an incremental load would skip per raw table.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("mark" AT TIME ZONE 'UTC' AS "mark") FROM (
SELECT 'raw_fault_codes' AS table_name, coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_fault_codes'), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark, count(*) AS rows, count(*) FILTER (WHERE occurred_at IS NULL) AS null_time, count(*) FILTER (WHERE occurred_at <= coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_fault_codes'), TIMESTAMPTZ '2000-01-01 00:00:00+00')) AS at_or_before_mark, count(*) FILTER (WHERE occurred_at > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_fault_codes'), TIMESTAMPTZ '2000-01-01 00:00:00+00')) AS after_mark FROM fault_codes
UNION ALL
SELECT 'raw_repair_logs' AS table_name, coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_repair_logs'), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark, count(*) AS rows, count(*) FILTER (WHERE repair_start IS NULL) AS null_time, count(*) FILTER (WHERE repair_start <= coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_repair_logs'), TIMESTAMPTZ '2000-01-01 00:00:00+00')) AS at_or_before_mark, count(*) FILTER (WHERE repair_start > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_repair_logs'), TIMESTAMPTZ '2000-01-01 00:00:00+00')) AS after_mark FROM repair_logs
UNION ALL
SELECT 'raw_telemetry' AS table_name, coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_telemetry'), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark, count(*) AS rows, count(*) FILTER (WHERE recorded_at IS NULL) AS null_time, count(*) FILTER (WHERE recorded_at <= coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_telemetry'), TIMESTAMPTZ '2000-01-01 00:00:00+00')) AS at_or_before_mark, count(*) FILTER (WHERE recorded_at > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_telemetry'), TIMESTAMPTZ '2000-01-01 00:00:00+00')) AS after_mark FROM telemetry
)
