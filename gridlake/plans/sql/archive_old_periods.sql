-- archive_old_periods: the full result computed from the landing tables.
SELECT 'raw_utility1_circuits' AS table_name, year_of_data, month_of_data, count(*) AS rows FROM (SELECT *, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_circuits) WHERE delivery_period >= '2024-12' GROUP BY year_of_data, month_of_data UNION ALL SELECT 'raw_utility1_install_der' AS table_name, year_of_data, month_of_data, count(*) AS rows FROM (SELECT *, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_install_der) WHERE delivery_period >= '2024-12' GROUP BY year_of_data, month_of_data UNION ALL SELECT 'raw_utility1_planned_der' AS table_name, year_of_data, month_of_data, count(*) AS rows FROM (SELECT *, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_planned_der) WHERE delivery_period >= '2024-12' GROUP BY year_of_data, month_of_data UNION ALL SELECT 'raw_utility2_circuits' AS table_name, year_of_data, month_of_data, count(*) AS rows FROM (SELECT *, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_2_circuits) WHERE delivery_period >= '2024-12' GROUP BY year_of_data, month_of_data UNION ALL SELECT 'raw_utility2_install_der' AS table_name, year_of_data, month_of_data, count(*) AS rows FROM (SELECT *, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_2_install_der) WHERE delivery_period >= '2024-12' GROUP BY year_of_data, month_of_data UNION ALL SELECT 'raw_utility2_planned_der' AS table_name, year_of_data, month_of_data, count(*) AS rows FROM (SELECT *, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_2_planned_der) WHERE delivery_period >= '2024-12' GROUP BY year_of_data, month_of_data
