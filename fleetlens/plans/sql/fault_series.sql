-- Monthly raw fault counts per component.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
s AS (SELECT CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS ds, component, CAST(count(*) AS DOUBLE) AS y FROM f GROUP BY ALL)
SELECT ds, component, y FROM s
