-- Fault table row count within bounds.
SELECT 'fault_codes' AS table_name, count(*) AS row_count, CAST(1000 AS BIGINT) AS min_rows, CAST(20000 AS BIGINT) AS max_rows, count(*) BETWEEN 1000 AND 20000 AS success FROM fault_codes
