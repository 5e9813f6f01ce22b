-- Selected faults per month end, gaps as zero.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sel AS (SELECT * FROM f WHERE component IN ('battery_pack', 'charging_system', 'hvac') AND severity IN ('critical', 'high')
        AND occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
, mm AS (SELECT CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS m, count(*) AS n FROM sel GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM mm HAVING count(*) > 0)
SELECT last_day(sp.m) AS month, coalesce(mm.n, 0) AS faults FROM sp LEFT JOIN mm ON sp.m = mm.m
