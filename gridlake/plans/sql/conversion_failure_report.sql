-- conversion_failure_report: the full result computed from the landing tables.
SELECT 'utility_1_install_der' AS table_name, 'NamePlateRating' AS column_name, count(NamePlateRating) AS non_null, count(*) FILTER (WHERE NamePlateRating IS NOT NULL AND NOT regexp_full_match(trim(NamePlateRating), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS failed FROM utility_1_install_der UNION ALL SELECT 'utility_1_install_der' AS table_name, 'TotalChargesCESIR' AS column_name, count(TotalChargesCESIR) AS non_null, count(*) FILTER (WHERE TotalChargesCESIR IS NOT NULL AND NOT regexp_full_match(trim(TotalChargesCESIR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS failed FROM utility_1_install_der UNION ALL SELECT 'utility_1_install_der' AS table_name, 'TotalChargesConstruction' AS column_name, count(TotalChargesConstruction) AS non_null, count(*) FILTER (WHERE TotalChargesConstruction IS NOT NULL AND NOT regexp_full_match(trim(TotalChargesConstruction), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS failed FROM utility_1_install_der UNION ALL SELECT 'utility_1_install_der' AS table_name, 'CESIR_EST' AS column_name, count(CESIR_EST) AS non_null, count(*) FILTER (WHERE CESIR_EST IS NOT NULL AND NOT regexp_full_match(trim(CESIR_EST), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS failed FROM utility_1_install_der UNION ALL SELECT 'utility_1_install_der' AS table_name, 'SystemUpgrade_EST' AS column_name, count(SystemUpgrade_EST) AS non_null, count(*) FILTER (WHERE SystemUpgrade_EST IS NOT NULL AND NOT regexp_full_match(trim(SystemUpgrade_EST), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS failed FROM utility_1_install_der UNION ALL SELECT 'utility_1_planned_der' AS table_name, 'NamePlateRating' AS column_name, count(NamePlateRating) AS non_null, count(*) FILTER (WHERE NamePlateRating IS NOT NULL AND NOT regexp_full_match(trim(NamePlateRating), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS failed FROM utility_1_planned_der UNION ALL SELECT 'utility_2_circuits', 'hca_refresh_date', count(hca_refresh_date), count(*) FILTER (WHERE hca_refresh_date IS NOT NULL AND (NOT regexp_full_match(substr(hca_refresh_date,1,10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') OR try_strptime(substr(hca_refresh_date,1,10), '%Y/%m/%d') IS NULL)) FROM utility_2_circuits
