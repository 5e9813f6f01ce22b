-- Fault rows strictly after the stored fault mark.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at", "landed_at" AT TIME ZONE 'UTC' AS "landed_at") FROM (
SELECT * FROM fault_codes WHERE occurred_at > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_fault_codes'), TIMESTAMPTZ '2000-01-01 00:00:00+00')
)
