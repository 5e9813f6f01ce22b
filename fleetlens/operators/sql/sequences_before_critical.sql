-- Code sequences in the 30 days before a fault, where they precede critical faults more often than others.
WITH faults AS (
  SELECT fault_id, vehicle_id, fault_code AS code, severity = 'critical' AS critical, epoch_us(occurred_at) AS at
  FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low') AND fault_code IS NOT NULL AND occurred_at IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER () AS n FROM faults),
earlier AS (
  SELECT f.n, f.critical, e.code, e.at FROM numbered f JOIN faults e
  ON e.vehicle_id = f.vehicle_id AND e.at < f.at AND e.at >= f.at - 30 * 86400000000
),
sequences AS (
  SELECT DISTINCT a.n, a.critical, a.code AS code_1, b.code AS code_2, NULL AS code_3
  FROM earlier a JOIN earlier b ON a.n = b.n AND a.at < b.at
  UNION ALL
  SELECT DISTINCT a.n, a.critical, a.code, b.code, c.code
  FROM earlier a JOIN earlier b ON a.n = b.n AND a.at < b.at JOIN earlier c ON b.n = c.n AND b.at < c.at
),
counted AS (
  SELECT code_1, code_2, code_3, count(*) AS faults_after, count(*) FILTER (WHERE critical) AS critical_after FROM sequences GROUP BY ALL
),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE critical) AS n_critical FROM faults)
SELECT code_1, code_2, code_3, faults_after, critical_after, (critical_after / n_critical) / (faults_after / n) AS lift
FROM counted, totals WHERE critical_after >= 3 AND critical_after::HUGEINT * n > faults_after::HUGEINT * n_critical
