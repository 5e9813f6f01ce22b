-- Fault rows flagged valid by exact severity.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at", "landed_at" AT TIME ZONE 'UTC' AS "landed_at") FROM (
SELECT *, coalesce(severity IN ('critical', 'high', 'medium', 'low'), false) AS is_valid FROM fault_codes
)
