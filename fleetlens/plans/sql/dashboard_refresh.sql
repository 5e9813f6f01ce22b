-- Rows of every dashboard view for the default filter, in serving order.
SELECT view, rows FROM (
SELECT 'fault_kpis' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT count(*) AS total_faults, count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (WHERE severity = 'critical') AS critical_faults, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE severity = 'critical') / count(*) END AS critical_pct, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE resolved) / count(*) ELSE 0.0 END AS resolution_pct FROM sel
)) AS rows, 0 AS pos
UNION ALL
SELECT 'repair_kpis' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT coalesce(avg(CAST(mttr_hours AS DOUBLE)), 0.0) AS avg_mttr_hours, CAST(coalesce(sum(parts_cost_usd), 0) + coalesce(sum(labor_cost_usd), 0) AS DECIMAL(22, 2)) AS total_cost FROM l
)) AS rows, 1 AS pos
UNION ALL
SELECT 'monthly_fault_trend' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
, mm AS (SELECT CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS m, count(*) AS n FROM sel GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM mm HAVING count(*) > 0)
SELECT last_day(sp.m) AS month, coalesce(mm.n, 0) AS faults FROM sp LEFT JOIN mm ON sp.m = mm.m
)) AS rows, 2 AS pos
UNION ALL
SELECT 'faults_by_severity' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT severity, count(*) AS faults FROM sel GROUP BY 1 ORDER BY faults DESC, severity
)) AS rows, 3 AS pos
UNION ALL
SELECT 'faults_by_component' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT component, count(*) AS faults FROM sel GROUP BY 1 ORDER BY faults DESC, component
)) AS rows, 4 AS pos
UNION ALL
SELECT 'mttr_by_component' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT component, avg(CAST(mttr_hours AS DOUBLE)) AS mttr_hours FROM l GROUP BY 1 ORDER BY mttr_hours, component
)) AS rows, 5 AS pos
UNION ALL
SELECT 'fleet_soh_trend' AS view, (SELECT count(*) FROM (
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1),
vm AS (SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
              round(CAST(avg(battery_soh_pct) AS DECIMAL(18, 6)), 2) AS soh
       FROM t WHERE battery_soh_pct BETWEEN 0 AND 100 GROUP BY ALL)
SELECT period_month, avg(CAST(soh AS DOUBLE)) AS avg_battery_soh_pct, avg(CAST(soh AS DOUBLE)) < 80 AS below_threshold
FROM vm GROUP BY 1
)) AS rows, 6 AS pos
UNION ALL
SELECT 'top_vehicles_by_faults' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT vehicle_id, count(*) AS faults FROM sel WHERE vehicle_id IS NOT NULL GROUP BY 1 ORDER BY faults DESC, vehicle_id LIMIT 10
)) AS rows, 7 AS pos
UNION ALL
SELECT 'recent_severe_faults' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
SELECT fault_id, strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS occurred_at, vehicle_id, component,
       fault_code, description, severity, resolved
FROM f WHERE severity IN ('critical', 'high')
ORDER BY f.occurred_at DESC NULLS LAST, fault_id DESC LIMIT 20
)) AS rows, 8 AS pos
UNION ALL
SELECT 'cost_kpis' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_spend, avg(CAST(total_cost AS DOUBLE)) AS avg_cost, count(*) FILTER (WHERE warranty_claim) AS warranty_claims, CAST(coalesce(sum(total_cost) FILTER (WHERE warranty_claim), 0) AS DECIMAL(22, 2)) AS warranty_savings FROM l
)) AS rows, 9 AS pos
UNION ALL
SELECT 'cost_by_component' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT component, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_cost FROM l GROUP BY 1 ORDER BY total_cost, component
)) AS rows, 10 AS pos
UNION ALL
SELECT 'cost_by_root_cause' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT root_cause, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_cost FROM l WHERE root_cause IS NOT NULL GROUP BY 1 ORDER BY total_cost DESC, root_cause
)) AS rows, 11 AS pos
UNION ALL
SELECT 'monthly_repair_spend' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
, mm AS (SELECT CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS m, coalesce(sum(total_cost), 0) AS c FROM l WHERE repair_start IS NOT NULL GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM mm HAVING count(*) > 0)
SELECT last_day(sp.m) AS month, CAST(coalesce(mm.c, 0) AS DECIMAL(22, 2)) AS total_cost FROM sp LEFT JOIN mm ON sp.m = mm.m
)) AS rows, 12 AS pos
UNION ALL
SELECT 'parts_vs_labor' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT 'Parts' AS cost_type, CAST(coalesce(sum(parts_cost_usd), 0) AS DECIMAL(22, 2)) AS amount FROM l UNION ALL SELECT 'Labor', CAST(coalesce(sum(labor_cost_usd), 0) AS DECIMAL(22, 2)) FROM l
)) AS rows, 13 AS pos
UNION ALL
SELECT 'cost_by_service_center' AS view, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT service_center, count(total_cost) AS total_repairs, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_cost, avg(CAST(total_cost AS DOUBLE)) AS avg_cost, count(*) FILTER (WHERE warranty_claim) AS warranty_claims FROM l WHERE service_center IS NOT NULL GROUP BY 1 ORDER BY total_cost DESC, service_center
)) AS rows, 14 AS pos
UNION ALL
SELECT 'alert_summary' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
mon AS (SELECT f.vehicle_id, v.model AS vehicle_model, v.fleet_id, f.component,
               CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
               count(*) AS total_faults, count(*) FILTER (WHERE f.severity = 'critical') AS critical_faults
        FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
        WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low')
        GROUP BY ALL),
base AS (SELECT vehicle_id, component, avg(total_faults) AS avg_faults, stddev_samp(total_faults) AS stddev_faults,
                CAST(count(*) AS HUGEINT) AS n, CAST(sum(total_faults) AS HUGEINT) AS s,
                CAST(sum(total_faults * total_faults) AS HUGEINT) AS q
         FROM mon GROUP BY vehicle_id, component HAVING count(*) >= 3),
j AS (SELECT mon.*, b.avg_faults, b.stddev_faults, b.n * mon.total_faults - b.s AS d, b.n * b.q - b.s * b.s AS sp, b.n
      FROM mon JOIN base b ON mon.vehicle_id = b.vehicle_id AND mon.component IS NOT DISTINCT FROM b.component),
z AS (SELECT vehicle_id, vehicle_model, fleet_id, component, period_month, total_faults, critical_faults,
             avg_faults, stddev_faults,
             CAST(round(CAST(total_faults - avg_faults AS DECIMAL(18, 6)), 2) AS DECIMAL(12, 2)) AS deviation_from_mean,
             CAST(CASE WHEN sp <= 0 OR stddev_faults IS NULL THEN 0
                       ELSE round((total_faults - avg_faults) / stddev_faults, 2) END AS DECIMAL(12, 2)) AS z_score,
             (d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp) AS is_anomaly,
             CASE WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 9 * n * sp THEN 'critical'
                  WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp THEN 'warning'
                  ELSE 'normal' END AS alert_level
      FROM j)
SELECT count(*) AS total_alerts, count(*) FILTER (WHERE alert_level = 'critical') AS critical_alerts, count(*) FILTER (WHERE alert_level = 'warning') AS warning_alerts FROM z WHERE is_anomaly
)) AS rows, 15 AS pos
UNION ALL
SELECT 'alert_table' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
mon AS (SELECT f.vehicle_id, v.model AS vehicle_model, v.fleet_id, f.component,
               CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
               count(*) AS total_faults, count(*) FILTER (WHERE f.severity = 'critical') AS critical_faults
        FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
        WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low')
        GROUP BY ALL),
base AS (SELECT vehicle_id, component, avg(total_faults) AS avg_faults, stddev_samp(total_faults) AS stddev_faults,
                CAST(count(*) AS HUGEINT) AS n, CAST(sum(total_faults) AS HUGEINT) AS s,
                CAST(sum(total_faults * total_faults) AS HUGEINT) AS q
         FROM mon GROUP BY vehicle_id, component HAVING count(*) >= 3),
j AS (SELECT mon.*, b.avg_faults, b.stddev_faults, b.n * mon.total_faults - b.s AS d, b.n * b.q - b.s * b.s AS sp, b.n
      FROM mon JOIN base b ON mon.vehicle_id = b.vehicle_id AND mon.component IS NOT DISTINCT FROM b.component),
z AS (SELECT vehicle_id, vehicle_model, fleet_id, component, period_month, total_faults, critical_faults,
             avg_faults, stddev_faults,
             CAST(round(CAST(total_faults - avg_faults AS DECIMAL(18, 6)), 2) AS DECIMAL(12, 2)) AS deviation_from_mean,
             CAST(CASE WHEN sp <= 0 OR stddev_faults IS NULL THEN 0
                       ELSE round((total_faults - avg_faults) / stddev_faults, 2) END AS DECIMAL(12, 2)) AS z_score,
             (d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp) AS is_anomaly,
             CASE WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 9 * n * sp THEN 'critical'
                  WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp THEN 'warning'
                  ELSE 'normal' END AS alert_level
      FROM j)
SELECT alert_level, vehicle_id, vehicle_model, component, strftime(period_month, '%Y-%m') AS month, total_faults, round_even(avg_faults, 1) AS avg_faults, z_score FROM z WHERE is_anomaly
)) AS rows, 16 AS pos
UNION ALL
SELECT 'top_anomalies' AS view, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
mon AS (SELECT f.vehicle_id, v.model AS vehicle_model, v.fleet_id, f.component,
               CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
               count(*) AS total_faults, count(*) FILTER (WHERE f.severity = 'critical') AS critical_faults
        FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
        WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low')
        GROUP BY ALL),
base AS (SELECT vehicle_id, component, avg(total_faults) AS avg_faults, stddev_samp(total_faults) AS stddev_faults,
                CAST(count(*) AS HUGEINT) AS n, CAST(sum(total_faults) AS HUGEINT) AS s,
                CAST(sum(total_faults * total_faults) AS HUGEINT) AS q
         FROM mon GROUP BY vehicle_id, component HAVING count(*) >= 3),
j AS (SELECT mon.*, b.avg_faults, b.stddev_faults, b.n * mon.total_faults - b.s AS d, b.n * b.q - b.s * b.s AS sp, b.n
      FROM mon JOIN base b ON mon.vehicle_id = b.vehicle_id AND mon.component IS NOT DISTINCT FROM b.component),
z AS (SELECT vehicle_id, vehicle_model, fleet_id, component, period_month, total_faults, critical_faults,
             avg_faults, stddev_faults,
             CAST(round(CAST(total_faults - avg_faults AS DECIMAL(18, 6)), 2) AS DECIMAL(12, 2)) AS deviation_from_mean,
             CAST(CASE WHEN sp <= 0 OR stddev_faults IS NULL THEN 0
                       ELSE round((total_faults - avg_faults) / stddev_faults, 2) END AS DECIMAL(12, 2)) AS z_score,
             (d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp) AS is_anomaly,
             CASE WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 9 * n * sp THEN 'critical'
                  WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp THEN 'warning'
                  ELSE 'normal' END AS alert_level
      FROM j)
SELECT * FROM z WHERE is_anomaly ORDER BY z_score DESC, period_month DESC NULLS LAST, vehicle_id ASC NULLS LAST, component ASC NULLS LAST LIMIT 20
)) AS rows, 17 AS pos
) ORDER BY pos
