-- Stored marks in table-name order.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("last_loaded_at" AT TIME ZONE 'UTC' AS "last_loaded_at", "updated_at" AT TIME ZONE 'UTC' AS "updated_at") FROM (
SELECT table_name, last_loaded_at, rows_loaded, updated_at FROM load_watermarks ORDER BY table_name
) ORDER BY table_name
