-- Faults selected by the default dashboard filter.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at") FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT * EXCLUDE (landed_at) FROM sel
)
