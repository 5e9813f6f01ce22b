-- Selected faults per component.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT component, count(*) AS faults FROM sel GROUP BY 1 ORDER BY faults DESC, component
