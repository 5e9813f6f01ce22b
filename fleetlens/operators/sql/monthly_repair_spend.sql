-- Spend per month end of repair start, gaps as zero.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
l AS (SELECT *, parts_cost_usd + labor_cost_usd AS total_cost FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac'))
, mm AS (SELECT CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS m, coalesce(sum(total_cost), 0) AS c FROM l WHERE repair_start IS NOT NULL GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM mm HAVING count(*) > 0)
SELECT last_day(sp.m) AS month, CAST(coalesce(mm.c, 0) AS DECIMAL(22, 2)) AS total_cost FROM sp LEFT JOIN mm ON sp.m = mm.m
