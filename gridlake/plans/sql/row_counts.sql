-- row_counts: the full result computed from the landing tables.
SELECT 'utility_1_circuits' AS table_name, delivery_period, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(DISTINCT Circuits_Phase3_CIRCUIT) AS distinct_keys, count(*) FILTER (WHERE Circuits_Phase3_CIRCUIT IS NULL) AS null_keys FROM (SELECT *, utility_1_circuits AS t FROM utility_1_circuits) GROUP BY delivery_period UNION ALL SELECT 'utility_1_install_der' AS table_name, delivery_period, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(DISTINCT ProjectID) AS distinct_keys, count(*) FILTER (WHERE ProjectID IS NULL) AS null_keys FROM (SELECT *, utility_1_install_der AS t FROM utility_1_install_der) GROUP BY delivery_period UNION ALL SELECT 'utility_1_planned_der' AS table_name, delivery_period, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(DISTINCT ProjectID) AS distinct_keys, count(*) FILTER (WHERE ProjectID IS NULL) AS null_keys FROM (SELECT *, utility_1_planned_der AS t FROM utility_1_planned_der) GROUP BY delivery_period UNION ALL SELECT 'utility_2_circuits' AS table_name, delivery_period, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(DISTINCT Master_CDF) AS distinct_keys, count(*) FILTER (WHERE Master_CDF IS NULL) AS null_keys FROM (SELECT *, utility_2_circuits AS t FROM utility_2_circuits) GROUP BY delivery_period UNION ALL SELECT 'utility_2_install_der' AS table_name, delivery_period, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(DISTINCT DER_ID) AS distinct_keys, count(*) FILTER (WHERE DER_ID IS NULL) AS null_keys FROM (SELECT *, utility_2_install_der AS t FROM utility_2_install_der) GROUP BY delivery_period UNION ALL SELECT 'utility_2_planned_der' AS table_name, delivery_period, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(DISTINCT INTERCONNECTION_QUEUE_REQUEST_ID) AS distinct_keys, count(*) FILTER (WHERE INTERCONNECTION_QUEUE_REQUEST_ID IS NULL) AS null_keys FROM (SELECT *, utility_2_planned_der AS t FROM utility_2_planned_der) GROUP BY delivery_period
