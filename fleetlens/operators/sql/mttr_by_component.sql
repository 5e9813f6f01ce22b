-- Mean repair hours per selected component.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
SELECT component, avg(CAST(mttr_hours AS DOUBLE)) AS mttr_hours FROM l GROUP BY 1 ORDER BY mttr_hours, component
