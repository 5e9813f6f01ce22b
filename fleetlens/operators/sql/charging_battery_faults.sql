-- Battery faults per 100 charging sessions by model and share of fast charging.
WITH faults AS (
  SELECT * FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
),
charged AS (
  SELECT vehicle_id, count(*) AS n, count(*) FILTER (charger_type = 'dc_fast') AS fast
  FROM (SELECT DISTINCT * FROM charging_sessions WHERE vehicle_id IS NOT NULL AND charger_type IN ('ac', 'dc_fast'))
  GROUP BY vehicle_id
),
models AS (
  SELECT vehicle_id, model FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1
),
battery AS (SELECT vehicle_id, count(*) AS faults FROM faults WHERE component = 'battery_pack' GROUP BY vehicle_id)
SELECT m.model AS vehicle_model, CAST((4 * c.fast // c.n) * 25 AS INT) AS fast_share_from_pct, count(*) AS vehicles,
       sum(c.n) AS sessions, coalesce(sum(b.faults), 0) AS battery_faults,
       100.0::DOUBLE * coalesce(sum(b.faults), 0) / sum(c.n) AS faults_per_100_sessions
FROM charged c LEFT JOIN models m USING (vehicle_id) LEFT JOIN battery b USING (vehicle_id)
GROUP BY ALL
