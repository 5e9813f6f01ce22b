-- Parts and labor totals.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT 'Parts' AS cost_type, CAST(coalesce(sum(parts_cost_usd), 0) AS DECIMAL(22, 2)) AS amount FROM l UNION ALL SELECT 'Labor', CAST(coalesce(sum(labor_cost_usd), 0) AS DECIMAL(22, 2)) FROM l
