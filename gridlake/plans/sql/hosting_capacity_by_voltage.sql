-- hosting_capacity_by_voltage: the full result computed from the landing tables.
WITH b1c AS (SELECT DISTINCT Circuits_Phase3_CIRCUIT AS circuits_phase3_circuit, Circuits_Phase3_NUMPHASES AS circuits_phase3_numphases, Circuits_Phase3_OVERUNDER AS circuits_phase3_overunder, Circuits_Phase3_PHASE AS circuits_phase3_phase, NYHCPV_csv_NSECTION AS nyhcpv_csv_nsection, NYHCPV_csv_NFEEDER AS nyhcpv_csv_nfeeder, NYHCPV_csv_NVOLTAGE AS nyhcpv_csv_nvoltage, NYHCPV_csv_NMAXHC AS nyhcpv_csv_nmaxhc, NYHCPV_csv_NMAPCOLOR AS nyhcpv_csv_nmapcolor, NYHCPV_csv_FFEEDER AS nyhcpv_csv_ffeeder, NYHCPV_csv_FVOLTAGE AS nyhcpv_csv_fvoltage, NYHCPV_csv_FMAXHC AS nyhcpv_csv_fmaxhc, NYHCPV_csv_FMINHC AS nyhcpv_csv_fminhc, NYHCPV_csv_FHCADATE AS nyhcpv_csv_fhcadate, NYHCPV_csv_FNOTES AS nyhcpv_csv_fnotes, Shape_Length AS shape_length, delivery_period, received_at, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_circuits),
s1c AS (SELECT circuit_id, color, feeder_voltage, feeder_max_hc, feeder_min_hc, hca_refresh_date, shape_length, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY delivery_period DESC) AS rn FROM (SELECT * EXCLUDE (rn) FROM (SELECT delivery_period, CAST(circuits_phase3_circuit AS VARCHAR) || '_' || coalesce(CAST(nyhcpv_csv_nsection AS VARCHAR), '') AS circuit_id, nyhcpv_csv_nmapcolor AS color, feeder_voltage, feeder_max_hc, feeder_min_hc, hca_refresh_date, shape_length, row_number() OVER (PARTITION BY delivery_period, CAST(circuits_phase3_circuit AS VARCHAR) || '_' || coalesce(CAST(nyhcpv_csv_nsection AS VARCHAR), '') ORDER BY hca_refresh_date DESC NULLS LAST, shape_length DESC NULLS LAST, nyhcpv_csv_nmapcolor ASC NULLS LAST) AS rn FROM (SELECT delivery_period, circuits_phase3_circuit, nyhcpv_csv_nsection, nyhcpv_csv_nmapcolor, (CAST(sum(TRY_CAST(nyhcpv_csv_fvoltage AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fvoltage)) AS feeder_voltage, (CAST(sum(TRY_CAST(nyhcpv_csv_fmaxhc AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fmaxhc)) AS feeder_max_hc, (CAST(sum(TRY_CAST(nyhcpv_csv_fminhc AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fminhc)) AS feeder_min_hc, max(nyhcpv_csv_fhcadate) AS hca_refresh_date, CAST(sum(TRY_CAST(shape_length AS DECIMAL(38,9))) AS DOUBLE) AS shape_length, count(*) AS n_segments FROM b1c GROUP BY delivery_period, circuits_phase3_circuit, nyhcpv_csv_nsection, nyhcpv_csv_nmapcolor)) WHERE rn = 1)) WHERE rn = 1),
b2c AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY delivery_period DESC, color ASC NULLS LAST, feeder_voltage ASC NULLS LAST, feeder_max_hc ASC NULLS LAST, feeder_min_hc ASC NULLS LAST, feeder_dg_connected_since_refresh ASC NULLS LAST, hca_refresh_date ASC NULLS LAST, shape_length ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT Master_CDF AS circuit_id, color, feeder_voltage, feeder_max_hc, feeder_min_hc, feeder_dg_connected_since_refresh, CASE WHEN regexp_full_match(substr(hca_refresh_date,1,10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(substr(hca_refresh_date,1,10), '%Y/%m/%d') AS DATE) END AS hca_refresh_date, shape_length, delivery_period, received_at FROM utility_2_circuits)) WHERE rn = 1),
s2c AS (SELECT circuit_id, color, feeder_voltage, feeder_max_hc, feeder_min_hc, CAST(hca_refresh_date AS TIMESTAMP) AS hca_refresh_date, shape_length, processed_timestamp FROM b2c),
gnet AS (SELECT 'utility1' AS utility_name, * FROM s1c UNION ALL SELECT 'utility2' AS utility_name, * FROM s2c)
SELECT utility_name, feeder_voltage, count(*) AS circuits, (CAST(sum(TRY_CAST(feeder_max_hc AS DECIMAL(38,9))) AS DOUBLE) / count(feeder_max_hc)) AS mean_max_hc, (CAST(sum(TRY_CAST(feeder_min_hc AS DECIMAL(38,9))) AS DOUBLE) / count(feeder_min_hc)) AS mean_min_hc, CAST(sum(TRY_CAST(shape_length AS DECIMAL(38,9))) AS DOUBLE) AS total_length FROM gnet GROUP BY utility_name, feeder_voltage
