-- Each vehicle's faults in episodes that end after more than seven days without a fault.
WITH faults AS (
  SELECT * FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low') AND occurred_at IS NOT NULL
),
marked AS (
  SELECT *, coalesce(epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER (PARTITION BY vehicle_id ORDER BY occurred_at, fault_id))
                     > 7 * 86400000000, true) AS starts
  FROM faults
),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY vehicle_id ORDER BY occurred_at, fault_id) AS episode FROM marked
)
SELECT vehicle_id, min(occurred_at) AT TIME ZONE 'UTC' AS started_at, max(occurred_at) AT TIME ZONE 'UTC' AS ended_at,
       count(*) AS faults, count(DISTINCT component) AS components,
       CASE min(CASE severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 ELSE 4 END)
         WHEN 1 THEN 'critical' WHEN 2 THEN 'high' WHEN 3 THEN 'medium' ELSE 'low' END AS worst_severity,
       count(*) FILTER (WHERE NOT resolved) AS unresolved_faults
FROM numbered GROUP BY vehicle_id, episode
