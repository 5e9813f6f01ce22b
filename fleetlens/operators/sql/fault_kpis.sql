-- Headline fault figures for the filter.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT count(*) AS total_faults, count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (WHERE severity = 'critical') AS critical_faults, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE severity = 'critical') / count(*) END AS critical_pct, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE resolved) / count(*) ELSE 0.0 END AS resolution_pct FROM sel
