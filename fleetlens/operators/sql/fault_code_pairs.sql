-- Fault codes that share a vehicle and month, with their lift over chance.
WITH faults AS (
  SELECT * FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
),
seen AS (
  SELECT DISTINCT vehicle_id, date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS month, fault_code FROM faults
  WHERE fault_code IS NOT NULL AND occurred_at IS NOT NULL
),
single AS (SELECT fault_code, count(*) AS months FROM seen GROUP BY fault_code),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT vehicle_id, month FROM seen)),
pairs AS (
  SELECT a.fault_code AS code_a, b.fault_code AS code_b, count(*) AS months_both
  FROM seen a JOIN seen b ON a.vehicle_id = b.vehicle_id AND a.month = b.month AND a.fault_code < b.fault_code
  GROUP BY ALL
)
SELECT code_a, code_b, a.months AS months_a, b.months AS months_b, months_both,
       months_both::DOUBLE * n / (a.months::DOUBLE * b.months) AS lift
FROM pairs JOIN single a ON a.fault_code = code_a JOIN single b ON b.fault_code = code_b, total
