-- circuit_der_headroom: the full result computed from the landing tables.
WITH b1c AS (SELECT DISTINCT Circuits_Phase3_CIRCUIT AS circuits_phase3_circuit, Circuits_Phase3_NUMPHASES AS circuits_phase3_numphases, Circuits_Phase3_OVERUNDER AS circuits_phase3_overunder, Circuits_Phase3_PHASE AS circuits_phase3_phase, NYHCPV_csv_NSECTION AS nyhcpv_csv_nsection, NYHCPV_csv_NFEEDER AS nyhcpv_csv_nfeeder, NYHCPV_csv_NVOLTAGE AS nyhcpv_csv_nvoltage, NYHCPV_csv_NMAXHC AS nyhcpv_csv_nmaxhc, NYHCPV_csv_NMAPCOLOR AS nyhcpv_csv_nmapcolor, NYHCPV_csv_FFEEDER AS nyhcpv_csv_ffeeder, NYHCPV_csv_FVOLTAGE AS nyhcpv_csv_fvoltage, NYHCPV_csv_FMAXHC AS nyhcpv_csv_fmaxhc, NYHCPV_csv_FMINHC AS nyhcpv_csv_fminhc, NYHCPV_csv_FHCADATE AS nyhcpv_csv_fhcadate, NYHCPV_csv_FNOTES AS nyhcpv_csv_fnotes, Shape_Length AS shape_length, delivery_period, received_at, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_circuits),
s1c AS (SELECT circuit_id, color, feeder_voltage, feeder_max_hc, feeder_min_hc, hca_refresh_date, shape_length, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY delivery_period DESC) AS rn FROM (SELECT * EXCLUDE (rn) FROM (SELECT delivery_period, CAST(circuits_phase3_circuit AS VARCHAR) || '_' || coalesce(CAST(nyhcpv_csv_nsection AS VARCHAR), '') AS circuit_id, nyhcpv_csv_nmapcolor AS color, feeder_voltage, feeder_max_hc, feeder_min_hc, hca_refresh_date, shape_length, row_number() OVER (PARTITION BY delivery_period, CAST(circuits_phase3_circuit AS VARCHAR) || '_' || coalesce(CAST(nyhcpv_csv_nsection AS VARCHAR), '') ORDER BY hca_refresh_date DESC NULLS LAST, shape_length DESC NULLS LAST, nyhcpv_csv_nmapcolor ASC NULLS LAST) AS rn FROM (SELECT delivery_period, circuits_phase3_circuit, nyhcpv_csv_nsection, nyhcpv_csv_nmapcolor, (CAST(sum(TRY_CAST(nyhcpv_csv_fvoltage AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fvoltage)) AS feeder_voltage, (CAST(sum(TRY_CAST(nyhcpv_csv_fmaxhc AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fmaxhc)) AS feeder_max_hc, (CAST(sum(TRY_CAST(nyhcpv_csv_fminhc AS DECIMAL(38,9))) AS DOUBLE) / count(nyhcpv_csv_fminhc)) AS feeder_min_hc, max(nyhcpv_csv_fhcadate) AS hca_refresh_date, CAST(sum(TRY_CAST(shape_length AS DECIMAL(38,9))) AS DOUBLE) AS shape_length, count(*) AS n_segments FROM b1c GROUP BY delivery_period, circuits_phase3_circuit, nyhcpv_csv_nsection, nyhcpv_csv_nmapcolor)) WHERE rn = 1)) WHERE rn = 1),
b2c AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY delivery_period DESC, color ASC NULLS LAST, feeder_voltage ASC NULLS LAST, feeder_max_hc ASC NULLS LAST, feeder_min_hc ASC NULLS LAST, feeder_dg_connected_since_refresh ASC NULLS LAST, hca_refresh_date ASC NULLS LAST, shape_length ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT Master_CDF AS circuit_id, color, feeder_voltage, feeder_max_hc, feeder_min_hc, feeder_dg_connected_since_refresh, CASE WHEN regexp_full_match(substr(hca_refresh_date,1,10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(substr(hca_refresh_date,1,10), '%Y/%m/%d') AS DATE) END AS hca_refresh_date, shape_length, delivery_period, received_at FROM utility_2_circuits)) WHERE rn = 1),
s2c AS (SELECT circuit_id, color, feeder_voltage, feeder_max_hc, feeder_min_hc, CAST(hca_refresh_date AS TIMESTAMP) AS hca_refresh_date, shape_length, processed_timestamp FROM b2c),
b1i AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY delivery_period DESC, project_type ASC NULLS LAST, name_plate_rating ASC NULLS LAST, total_charge_cesir ASC NULLS LAST, total_charges_construction ASC NULLS LAST, cesir_est ASC NULLS LAST, system_upgrade_est ASC NULLS LAST, project_circuit_id ASC NULLS LAST, hybrid ASC NULLS LAST, solar_pv ASC NULLS LAST, energy_storage_system ASC NULLS LAST, wind ASC NULLS LAST, micro_turbine ASC NULLS LAST, synchronous_generator ASC NULLS LAST, induction_generator ASC NULLS LAST, farm_waste ASC NULLS LAST, fuel_cell ASC NULLS LAST, combined_heat_and_power ASC NULLS LAST, gasturbine ASC NULLS LAST, hydro ASC NULLS LAST, internal_combustion_engine ASC NULLS LAST, steam_turbine ASC NULLS LAST, other ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT ProjectID AS project_id, ProjectType AS project_type, NamePlateRating AS name_plate_rating, TotalChargesCESIR AS total_charge_cesir, TotalChargesConstruction AS total_charges_construction, CESIR_EST AS cesir_est, SystemUpgrade_EST AS system_upgrade_est, ProjectCircuitID AS project_circuit_id, Hybrid AS hybrid, SolarPV AS solar_pv, EnergyStorageSystem AS energy_storage_system, Wind AS wind, MicroTurbine AS micro_turbine, SynchronousGenerator AS synchronous_generator, InductionGenerator AS induction_generator, FarmWaste AS farm_waste, FuelCell AS fuel_cell, CombinedHeatandPower AS combined_heat_and_power, GasTurbine AS gasturbine, Hydro AS hydro, InternalCombustionEngine AS internal_combustion_engine, SteamTurbine AS steam_turbine, Other AS other, delivery_period, received_at FROM utility_1_install_der)) WHERE rn = 1),
b1p AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY delivery_period DESC, project_type ASC NULLS LAST, name_plate_rating ASC NULLS LAST, in_service_date ASC NULLS LAST, project_status ASC NULLS LAST, completion_date ASC NULLS LAST, project_circuit_id ASC NULLS LAST, hybrid ASC NULLS LAST, solar_pv ASC NULLS LAST, energy_storage_system ASC NULLS LAST, wind ASC NULLS LAST, micro_turbine ASC NULLS LAST, synchronous_generator ASC NULLS LAST, induction_generator ASC NULLS LAST, farm_waste ASC NULLS LAST, fuel_cell ASC NULLS LAST, combined_heat_and_power ASC NULLS LAST, gasturbine ASC NULLS LAST, hydro ASC NULLS LAST, internal_combustion_engine ASC NULLS LAST, steam_turbine ASC NULLS LAST, other ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT ProjectType AS project_type, NamePlateRating AS name_plate_rating, InServiceDate AS in_service_date, ProjectStatus AS project_status, ProjectID AS project_id, CompletionDate AS completion_date, ProjectCircuitID AS project_circuit_id, Hybrid AS hybrid, SolarPV AS solar_pv, EnergyStorageSystem AS energy_storage_system, Wind AS wind, MicroTurbine AS micro_turbine, SynchronousGenerator AS synchronous_generator, InductionGenerator AS induction_generator, FarmWaste AS farm_waste, FuelCell AS fuel_cell, CombinedHeatandPower AS combined_heat_and_power, GasTurbine AS gasturbine, Hydro AS hydro, InternalCombustionEngine AS internal_combustion_engine, SteamTurbine AS steam_turbine, Other AS other, delivery_period, received_at FROM utility_1_planned_der)) WHERE rn = 1),
s1d AS (SELECT project_id, project_type, name_plate_rating, total_charge_cesir, total_charges_construction, cesir_est, system_upgrade_est, project_circuit_id, hybrid, der_type, der_count, in_service_date, project_status, completion_date, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY inst DESC) AS rn FROM (SELECT project_id, project_type, CASE WHEN regexp_full_match(trim(name_plate_rating), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(name_plate_rating) AS DOUBLE) END AS name_plate_rating, CASE WHEN regexp_full_match(trim(total_charge_cesir), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_charge_cesir) AS DOUBLE) END AS total_charge_cesir, CASE WHEN regexp_full_match(trim(total_charges_construction), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total_charges_construction) AS DOUBLE) END AS total_charges_construction, CASE WHEN regexp_full_match(trim(cesir_est), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cesir_est) AS DOUBLE) END AS cesir_est, CASE WHEN regexp_full_match(trim(system_upgrade_est), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(system_upgrade_est) AS DOUBLE) END AS system_upgrade_est, project_circuit_id, hybrid, CASE WHEN solar_pv <> 0 THEN 'solar_pv' WHEN energy_storage_system <> 0 THEN 'energy_storage_system' WHEN wind <> 0 THEN 'wind' WHEN micro_turbine <> 0 THEN 'micro_turbine' WHEN synchronous_generator <> 0 THEN 'synchronous_generator' WHEN induction_generator <> 0 THEN 'induction_generator' WHEN farm_waste <> 0 THEN 'farm_waste' WHEN fuel_cell <> 0 THEN 'fuel_cell' WHEN combined_heat_and_power <> 0 THEN 'combined_heat_and_power' WHEN gasturbine <> 0 THEN 'gasturbine' WHEN hydro <> 0 THEN 'hydro' WHEN internal_combustion_engine <> 0 THEN 'internal_combustion_engine' WHEN steam_turbine <> 0 THEN 'steam_turbine' WHEN other <> 0 THEN 'other' ELSE 'unknown' END AS der_type, CASE WHEN solar_pv <> 0 THEN CAST(solar_pv AS DOUBLE) WHEN energy_storage_system <> 0 THEN CAST(energy_storage_system AS DOUBLE) WHEN wind <> 0 THEN CAST(wind AS DOUBLE) WHEN micro_turbine <> 0 THEN CAST(micro_turbine AS DOUBLE) WHEN synchronous_generator <> 0 THEN CAST(synchronous_generator AS DOUBLE) WHEN induction_generator <> 0 THEN CAST(induction_generator AS DOUBLE) WHEN farm_waste <> 0 THEN CAST(farm_waste AS DOUBLE) WHEN fuel_cell <> 0 THEN CAST(fuel_cell AS DOUBLE) WHEN combined_heat_and_power <> 0 THEN CAST(combined_heat_and_power AS DOUBLE) WHEN gasturbine <> 0 THEN CAST(gasturbine AS DOUBLE) WHEN hydro <> 0 THEN CAST(hydro AS DOUBLE) WHEN internal_combustion_engine <> 0 THEN CAST(internal_combustion_engine AS DOUBLE) WHEN steam_turbine <> 0 THEN CAST(steam_turbine AS DOUBLE) WHEN other <> 0 THEN CAST(other AS DOUBLE) END AS der_count, CAST(NULL AS DATE) AS in_service_date, 'Installed' AS project_status, CAST(NULL AS DATE) AS completion_date, 1 AS inst FROM b1i UNION ALL SELECT project_id, project_type, CASE WHEN regexp_full_match(trim(name_plate_rating), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(name_plate_rating) AS DOUBLE) END, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, project_circuit_id, hybrid, CASE WHEN solar_pv <> 0 THEN 'solar_pv' WHEN energy_storage_system <> 0 THEN 'energy_storage_system' WHEN wind <> 0 THEN 'wind' WHEN micro_turbine <> 0 THEN 'micro_turbine' WHEN synchronous_generator <> 0 THEN 'synchronous_generator' WHEN induction_generator <> 0 THEN 'induction_generator' WHEN farm_waste <> 0 THEN 'farm_waste' WHEN fuel_cell <> 0 THEN 'fuel_cell' WHEN combined_heat_and_power <> 0 THEN 'combined_heat_and_power' WHEN gasturbine <> 0 THEN 'gasturbine' WHEN hydro <> 0 THEN 'hydro' WHEN internal_combustion_engine <> 0 THEN 'internal_combustion_engine' WHEN steam_turbine <> 0 THEN 'steam_turbine' WHEN other <> 0 THEN 'other' ELSE 'unknown' END, CASE WHEN solar_pv <> 0 THEN CAST(solar_pv AS DOUBLE) WHEN energy_storage_system <> 0 THEN CAST(energy_storage_system AS DOUBLE) WHEN wind <> 0 THEN CAST(wind AS DOUBLE) WHEN micro_turbine <> 0 THEN CAST(micro_turbine AS DOUBLE) WHEN synchronous_generator <> 0 THEN CAST(synchronous_generator AS DOUBLE) WHEN induction_generator <> 0 THEN CAST(induction_generator AS DOUBLE) WHEN farm_waste <> 0 THEN CAST(farm_waste AS DOUBLE) WHEN fuel_cell <> 0 THEN CAST(fuel_cell AS DOUBLE) WHEN combined_heat_and_power <> 0 THEN CAST(combined_heat_and_power AS DOUBLE) WHEN gasturbine <> 0 THEN CAST(gasturbine AS DOUBLE) WHEN hydro <> 0 THEN CAST(hydro AS DOUBLE) WHEN internal_combustion_engine <> 0 THEN CAST(internal_combustion_engine AS DOUBLE) WHEN steam_turbine <> 0 THEN CAST(steam_turbine AS DOUBLE) WHEN other <> 0 THEN CAST(other AS DOUBLE) END, in_service_date, coalesce(project_status, 'Planned'), completion_date, 0 FROM b1p)) WHERE rn = 1),
b2i AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY der_id ORDER BY delivery_period DESC, service_street_address ASC NULLS LAST, der_type ASC NULLS LAST, der_nameplate_rating ASC NULLS LAST, der_interconnection_location ASC NULLS LAST, interconnection_cost ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT DER_ID AS der_id, SERVICE_STREET_ADDRESS AS service_street_address, DER_TYPE AS der_type, DER_NAMEPLATE_RATING AS der_nameplate_rating, DER_INTERCONNECTION_LOCATION AS der_interconnection_location, INTERCONNECTION_COST AS interconnection_cost, delivery_period, received_at FROM utility_2_install_der)) WHERE rn = 1),
b2p AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY interconnection_queue_request_id ORDER BY delivery_period DESC, der_type ASC NULLS LAST, der_nameplate_rating ASC NULLS LAST, inverter_nameplate_rating ASC NULLS LAST, planned_installation_date ASC NULLS LAST, der_status ASC NULLS LAST, der_status_rationale ASC NULLS LAST, total_mw_for_substation ASC NULLS LAST, interconnection_queue_position ASC NULLS LAST, der_interconnection_location ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT DER_TYPE AS der_type, DER_NAMEPLATE_RATING AS der_nameplate_rating, INVERTER_NAMEPLATE_RATING AS inverter_nameplate_rating, PLANNED_INSTALLATION_DATE AS planned_installation_date, DER_STATUS AS der_status, DER_STATUS_RATIONALE AS der_status_rationale, TOTAL_MW_FOR_SUBSTATION AS total_mw_for_substation, INTERCONNECTION_QUEUE_REQUEST_ID AS interconnection_queue_request_id, INTERCONNECTION_QUEUE_POSITION AS interconnection_queue_position, DER_INTERCONNECTION_LOCATION AS der_interconnection_location, delivery_period, received_at FROM utility_2_planned_der)) WHERE rn = 1),
s2d AS (SELECT * EXCLUDE (rn, inst) FROM (SELECT *, row_number() OVER (PARTITION BY der_id, interconnection_queue_request_id ORDER BY inst DESC) AS rn FROM (SELECT der_id, service_street_address, der_type, interconnection_cost, der_nameplate_rating, NULL::VARCHAR AS inverter_nameplate_rating, NULL::DATE AS planned_installation_date, 'Installed' AS der_status, NULL::VARCHAR AS der_status_rationale, NULL::DOUBLE AS total_mw_for_substation, NULL::BIGINT AS interconnection_queue_request_id, NULL::VARCHAR AS interconnection_queue_position, der_interconnection_location, processed_timestamp, 1 AS inst FROM b2i UNION ALL SELECT NULL::BIGINT, NULL::VARCHAR, der_type, NULL::DOUBLE, der_nameplate_rating, inverter_nameplate_rating, planned_installation_date, der_status, der_status_rationale, total_mw_for_substation, interconnection_queue_request_id, interconnection_queue_position, der_interconnection_location, processed_timestamp, 0 FROM b2p)) WHERE rn = 1),
res AS (SELECT 'utility1' AS utility_name, project_id AS resource_id, project_status AS der_status, split_part(trim(project_circuit_id), '_', 1) AS reference, name_plate_rating AS rating FROM s1d UNION ALL SELECT 'utility2', coalesce(der_id, interconnection_queue_request_id), der_status, trim(der_interconnection_location), der_nameplate_rating FROM s2d),
cir AS (SELECT utility_name, circuit, max(feeder_max_hc) AS max_hc_mw FROM (SELECT 'utility1' AS utility_name, split_part(circuit_id, '_', 1) AS circuit, feeder_max_hc FROM s1c UNION ALL SELECT 'utility2', circuit_id, feeder_max_hc FROM s2c) GROUP BY utility_name, circuit)
SELECT c.utility_name, c.circuit, c.max_hc_mw, coalesce(a.ic, 0) AS installed_count, coalesce(a.ikw, 0) AS installed_kw, coalesce(a.qc, 0) AS queued_count, coalesce(a.qkw, 0) AS queued_kw, c.max_hc_mw - (coalesce(a.ikw, 0) + coalesce(a.qkw, 0)) / 1000 AS headroom_mw FROM cir c LEFT JOIN (SELECT utility_name, reference, count(*) FILTER (WHERE der_status = 'Installed') AS ic, sum(rating) FILTER (WHERE der_status = 'Installed') AS ikw, count(*) FILTER (WHERE der_status IS DISTINCT FROM 'Installed') AS qc, sum(rating) FILTER (WHERE der_status IS DISTINCT FROM 'Installed') AS qkw FROM res GROUP BY utility_name, reference) a ON a.utility_name = c.utility_name AND a.reference = c.circuit
