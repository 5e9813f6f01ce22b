-- Repair costs by every combination of component, root cause and service center.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
lines AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r)
SELECT grouping(component) = 0 AS by_component, grouping(root_cause) = 0 AS by_root_cause, grouping(service_center) = 0 AS by_service_center,
       component, root_cause, service_center, count(total_cost) AS total_repairs,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(22, 2)) AS total_cost, avg(CAST(total_cost AS DOUBLE)) AS avg_cost,
       count(*) FILTER (WHERE warranty_claim) AS warranty_claims
FROM lines GROUP BY CUBE (component, root_cause, service_center)
