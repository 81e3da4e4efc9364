-- batch_duplicate_keys: the full result computed from the landing tables.
SELECT 'utility_1_install_der' AS table_name, delivery_period, CAST(ProjectID AS VARCHAR) AS key_text, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT *, utility_1_install_der AS t FROM utility_1_install_der) GROUP BY delivery_period, ProjectID HAVING count(*) >= 2 UNION ALL SELECT 'utility_1_planned_der' AS table_name, delivery_period, CAST(ProjectID AS VARCHAR) AS key_text, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT *, utility_1_planned_der AS t FROM utility_1_planned_der) GROUP BY delivery_period, ProjectID HAVING count(*) >= 2 UNION ALL SELECT 'utility_2_circuits' AS table_name, delivery_period, CAST(Master_CDF AS VARCHAR) AS key_text, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT *, utility_2_circuits AS t FROM utility_2_circuits) GROUP BY delivery_period, Master_CDF HAVING count(*) >= 2 UNION ALL SELECT 'utility_2_install_der' AS table_name, delivery_period, CAST(DER_ID AS VARCHAR) AS key_text, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT *, utility_2_install_der AS t FROM utility_2_install_der) GROUP BY delivery_period, DER_ID HAVING count(*) >= 2 UNION ALL SELECT 'utility_2_planned_der' AS table_name, delivery_period, CAST(INTERCONNECTION_QUEUE_REQUEST_ID AS VARCHAR) AS key_text, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT *, utility_2_planned_der AS t FROM utility_2_planned_der) GROUP BY delivery_period, INTERCONNECTION_QUEUE_REQUEST_ID HAVING count(*) >= 2
