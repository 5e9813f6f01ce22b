-- Repairs, spend and warranty claims per service center.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT service_center, count(total_cost) AS total_repairs, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_cost, avg(CAST(total_cost AS DOUBLE)) AS avg_cost, count(*) FILTER (WHERE warranty_claim) AS warranty_claims FROM l WHERE service_center IS NOT NULL GROUP BY 1 ORDER BY total_cost DESC, service_center
