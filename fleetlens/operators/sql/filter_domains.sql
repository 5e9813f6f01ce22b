-- Filter choices: sorted distinct components, first and last fault date.
SELECT list_sort(list_distinct(list(component))) AS components,
       min(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS date_min,
       max(CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS date_max
FROM fault_codes
