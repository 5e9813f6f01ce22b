-- Twenty latest critical or high faults of the whole fleet.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
SELECT fault_id, strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS occurred_at, vehicle_id, component,
       fault_code, description, severity, resolved
FROM f WHERE severity IN ('critical', 'high')
ORDER BY f.occurred_at DESC NULLS LAST, fault_id DESC LIMIT 20
