-- der_monthly_additions: the full result computed from the landing tables.
SELECT 'utility_1_install_der' AS table_name, delivery_period, count(*) FILTER (WHERE delivery_period = first) AS new_keys, count(*) FILTER (WHERE delivery_period > first) AS repeat_keys FROM (SELECT k, delivery_period, min(delivery_period) OVER (PARTITION BY k) AS first FROM (SELECT DISTINCT ProjectID AS k, delivery_period FROM utility_1_install_der WHERE ProjectID IS NOT NULL)) GROUP BY delivery_period UNION ALL SELECT 'utility_1_planned_der' AS table_name, delivery_period, count(*) FILTER (WHERE delivery_period = first) AS new_keys, count(*) FILTER (WHERE delivery_period > first) AS repeat_keys FROM (SELECT k, delivery_period, min(delivery_period) OVER (PARTITION BY k) AS first FROM (SELECT DISTINCT ProjectID AS k, delivery_period FROM utility_1_planned_der WHERE ProjectID IS NOT NULL)) GROUP BY delivery_period UNION ALL SELECT 'utility_2_install_der' AS table_name, delivery_period, count(*) FILTER (WHERE delivery_period = first) AS new_keys, count(*) FILTER (WHERE delivery_period > first) AS repeat_keys FROM (SELECT k, delivery_period, min(delivery_period) OVER (PARTITION BY k) AS first FROM (SELECT DISTINCT DER_ID AS k, delivery_period FROM utility_2_install_der WHERE DER_ID IS NOT NULL)) GROUP BY delivery_period UNION ALL SELECT 'utility_2_planned_der' AS table_name, delivery_period, count(*) FILTER (WHERE delivery_period = first) AS new_keys, count(*) FILTER (WHERE delivery_period > first) AS repeat_keys FROM (SELECT k, delivery_period, min(delivery_period) OVER (PARTITION BY k) AS first FROM (SELECT DISTINCT INTERCONNECTION_QUEUE_REQUEST_ID AS k, delivery_period FROM utility_2_planned_der WHERE INTERCONNECTION_QUEUE_REQUEST_ID IS NOT NULL)) GROUP BY delivery_period
