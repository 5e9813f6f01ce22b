-- Spend per component.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT component, CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_cost FROM l GROUP BY 1 ORDER BY total_cost, component
