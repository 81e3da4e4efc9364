-- bronze_utility1_circuits: the full result computed from the landing tables.
WITH b1c AS (SELECT DISTINCT Circuits_Phase3_CIRCUIT AS circuits_phase3_circuit, Circuits_Phase3_NUMPHASES AS circuits_phase3_numphases, Circuits_Phase3_OVERUNDER AS circuits_phase3_overunder, Circuits_Phase3_PHASE AS circuits_phase3_phase, NYHCPV_csv_NSECTION AS nyhcpv_csv_nsection, NYHCPV_csv_NFEEDER AS nyhcpv_csv_nfeeder, NYHCPV_csv_NVOLTAGE AS nyhcpv_csv_nvoltage, NYHCPV_csv_NMAXHC AS nyhcpv_csv_nmaxhc, NYHCPV_csv_NMAPCOLOR AS nyhcpv_csv_nmapcolor, NYHCPV_csv_FFEEDER AS nyhcpv_csv_ffeeder, NYHCPV_csv_FVOLTAGE AS nyhcpv_csv_fvoltage, NYHCPV_csv_FMAXHC AS nyhcpv_csv_fmaxhc, NYHCPV_csv_FMINHC AS nyhcpv_csv_fminhc, NYHCPV_csv_FHCADATE AS nyhcpv_csv_fhcadate, NYHCPV_csv_FNOTES AS nyhcpv_csv_fnotes, Shape_Length AS shape_length, delivery_period, received_at, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_circuits)
SELECT * FROM b1c
