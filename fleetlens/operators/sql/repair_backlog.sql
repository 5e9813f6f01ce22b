-- Unresolved faults with no repair, per component and severity, aged to the latest landing.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("oldest_occurred_at" AT TIME ZONE 'UTC' AS "oldest_occurred_at") FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
cut AS (SELECT CAST(greatest((SELECT max(landed_at) FROM fault_codes), (SELECT max(landed_at) FROM repair_logs)) AT TIME ZONE 'UTC' AS DATE) AS d),
w AS (SELECT f.*, date_diff('day', CAST(f.occurred_at AT TIME ZONE 'UTC' AS DATE), (SELECT d FROM cut)) AS age
      FROM f WHERE f.resolved = false AND f.fault_id NOT IN (SELECT fault_id FROM repair_logs WHERE fault_id IS NOT NULL))
SELECT component, severity, count(*) AS open_faults, min(occurred_at) AS oldest_occurred_at,
       CAST(round(CAST(avg(age) AS DECIMAL(18, 6)), 1) AS DECIMAL(12, 1)) AS mean_age_days,
       CAST(max(age) AS INTEGER) AS max_age_days
FROM w GROUP BY ALL
)
