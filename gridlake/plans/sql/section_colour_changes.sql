-- section_colour_changes: the full result computed from the landing tables.
WITH b1c AS (SELECT DISTINCT Circuits_Phase3_CIRCUIT AS circuits_phase3_circuit, Circuits_Phase3_NUMPHASES AS circuits_phase3_numphases, Circuits_Phase3_OVERUNDER AS circuits_phase3_overunder, Circuits_Phase3_PHASE AS circuits_phase3_phase, NYHCPV_csv_NSECTION AS nyhcpv_csv_nsection, NYHCPV_csv_NFEEDER AS nyhcpv_csv_nfeeder, NYHCPV_csv_NVOLTAGE AS nyhcpv_csv_nvoltage, NYHCPV_csv_NMAXHC AS nyhcpv_csv_nmaxhc, NYHCPV_csv_NMAPCOLOR AS nyhcpv_csv_nmapcolor, NYHCPV_csv_FFEEDER AS nyhcpv_csv_ffeeder, NYHCPV_csv_FVOLTAGE AS nyhcpv_csv_fvoltage, NYHCPV_csv_FMAXHC AS nyhcpv_csv_fmaxhc, NYHCPV_csv_FMINHC AS nyhcpv_csv_fminhc, NYHCPV_csv_FHCADATE AS nyhcpv_csv_fhcadate, NYHCPV_csv_FNOTES AS nyhcpv_csv_fnotes, Shape_Length AS shape_length, delivery_period, received_at, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_circuits),
sec AS (SELECT * EXCLUDE (rn) FROM (SELECT delivery_period, CAST(circuits_phase3_circuit AS VARCHAR) || '_' || coalesce(CAST(nyhcpv_csv_nsection AS VARCHAR), '') AS circuit_id, nyhcpv_csv_nmapcolor AS color, feeder_voltage, feeder_max_hc, feeder_min_hc, hca_refresh_date, shape_length, row_number() OVER (PARTITION BY delivery_period, CAST(circuits_phase3_circuit AS VARCHAR) || '_' || coalesce(CAST(nyhcpv_csv_nsection AS VARCHAR), '') ORDER BY hca_refresh_date DESC NULLS LAST, shape_length DESC NULLS LAST, nyhcpv_csv_nmapcolor ASC NULLS LAST) AS rn FROM (SELECT delivery_period, circuits_phase3_circuit, nyhcpv_csv_nsection, nyhcpv_csv_nmapcolor, (CAST(sum(TRY_CAST(nyhcpv_csv_fvoltage AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fvoltage)) AS feeder_voltage, (CAST(sum(TRY_CAST(nyhcpv_csv_fmaxhc AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fmaxhc)) AS feeder_max_hc, (CAST(sum(TRY_CAST(nyhcpv_csv_fminhc AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fminhc)) AS feeder_min_hc, max(nyhcpv_csv_fhcadate) AS hca_refresh_date, CAST(sum(TRY_CAST(shape_length AS DECIMAL(38,9))) AS DOUBLE) AS shape_length, count(*) AS n_segments FROM b1c GROUP BY delivery_period, circuits_phase3_circuit, nyhcpv_csv_nsection, nyhcpv_csv_nmapcolor)) WHERE rn = 1)
SELECT circuit_id, from_period, to_period, from_color, to_color FROM (SELECT circuit_id, lag(delivery_period) OVER w AS from_period, delivery_period AS to_period, lag(color) OVER w AS from_color, color AS to_color FROM sec WINDOW w AS (PARTITION BY circuit_id ORDER BY delivery_period)) WHERE from_period IS NOT NULL AND from_color IS DISTINCT FROM to_color
