-- hybrid_projects_report: the full result computed from the landing tables.
WITH b1i AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY delivery_period DESC, project_type ASC NULLS LAST, name_plate_rating ASC NULLS LAST, total_charge_cesir ASC NULLS LAST, total_charges_construction ASC NULLS LAST, cesir_est ASC NULLS LAST, system_upgrade_est ASC NULLS LAST, project_circuit_id ASC NULLS LAST, hybrid ASC NULLS LAST, solar_pv ASC NULLS LAST, energy_storage_system ASC NULLS LAST, wind ASC NULLS LAST, micro_turbine ASC NULLS LAST, synchronous_generator ASC NULLS LAST, induction_generator ASC NULLS LAST, farm_waste ASC NULLS LAST, fuel_cell ASC NULLS LAST, combined_heat_and_power ASC NULLS LAST, gasturbine ASC NULLS LAST, hydro ASC NULLS LAST, internal_combustion_engine ASC NULLS LAST, steam_turbine ASC NULLS LAST, other ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT ProjectID AS project_id, ProjectType AS project_type, NamePlateRating AS name_plate_rating, TotalChargesCESIR AS total_charge_cesir, TotalChargesConstruction AS total_charges_construction, CESIR_EST AS cesir_est, SystemUpgrade_EST AS system_upgrade_est, ProjectCircuitID AS project_circuit_id, Hybrid AS hybrid, SolarPV AS solar_pv, EnergyStorageSystem AS energy_storage_system, Wind AS wind, MicroTurbine AS micro_turbine, SynchronousGenerator AS synchronous_generator, InductionGenerator AS induction_generator, FarmWaste AS farm_waste, FuelCell AS fuel_cell, CombinedHeatandPower AS combined_heat_and_power, GasTurbine AS gasturbine, Hydro AS hydro, InternalCombustionEngine AS internal_combustion_engine, SteamTurbine AS steam_turbine, Other AS other, delivery_period, received_at FROM utility_1_install_der)) WHERE rn = 1),
b1p AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY delivery_period DESC, project_type ASC NULLS LAST, name_plate_rating ASC NULLS LAST, in_service_date ASC NULLS LAST, project_status ASC NULLS LAST, completion_date ASC NULLS LAST, project_circuit_id ASC NULLS LAST, hybrid ASC NULLS LAST, solar_pv ASC NULLS LAST, energy_storage_system ASC NULLS LAST, wind ASC NULLS LAST, micro_turbine ASC NULLS LAST, synchronous_generator ASC NULLS LAST, induction_generator ASC NULLS LAST, farm_waste ASC NULLS LAST, fuel_cell ASC NULLS LAST, combined_heat_and_power ASC NULLS LAST, gasturbine ASC NULLS LAST, hydro ASC NULLS LAST, internal_combustion_engine ASC NULLS LAST, steam_turbine ASC NULLS LAST, other ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT ProjectType AS project_type, NamePlateRating AS name_plate_rating, InServiceDate AS in_service_date, ProjectStatus AS project_status, ProjectID AS project_id, CompletionDate AS completion_date, ProjectCircuitID AS project_circuit_id, Hybrid AS hybrid, SolarPV AS solar_pv, EnergyStorageSystem AS energy_storage_system, Wind AS wind, MicroTurbine AS micro_turbine, SynchronousGenerator AS synchronous_generator, InductionGenerator AS induction_generator, FarmWaste AS farm_waste, FuelCell AS fuel_cell, CombinedHeatandPower AS combined_heat_and_power, GasTurbine AS gasturbine, Hydro AS hydro, InternalCombustionEngine AS internal_combustion_engine, SteamTurbine AS steam_turbine, Other AS other, delivery_period, received_at FROM utility_1_planned_der)) WHERE rn = 1)
SELECT der_type, count(*) FILTER (WHERE hybrid) AS hybrid_projects, sum(secondary) FILTER (WHERE hybrid) AS secondary_total FROM (SELECT CASE WHEN solar_pv <> 0 THEN 'solar_pv' WHEN energy_storage_system <> 0 THEN 'energy_storage_system' WHEN wind <> 0 THEN 'wind' WHEN micro_turbine <> 0 THEN 'micro_turbine' WHEN synchronous_generator <> 0 THEN 'synchronous_generator' WHEN induction_generator <> 0 THEN 'induction_generator' WHEN farm_waste <> 0 THEN 'farm_waste' WHEN fuel_cell <> 0 THEN 'fuel_cell' WHEN combined_heat_and_power <> 0 THEN 'combined_heat_and_power' WHEN gasturbine <> 0 THEN 'gasturbine' WHEN hydro <> 0 THEN 'hydro' WHEN internal_combustion_engine <> 0 THEN 'internal_combustion_engine' WHEN steam_turbine <> 0 THEN 'steam_turbine' WHEN other <> 0 THEN 'other' ELSE 'unknown' END AS der_type, (CASE WHEN solar_pv <> 0 THEN 1 ELSE 0 END + CASE WHEN energy_storage_system <> 0 THEN 1 ELSE 0 END + CASE WHEN wind <> 0 THEN 1 ELSE 0 END + CASE WHEN micro_turbine <> 0 THEN 1 ELSE 0 END + CASE WHEN synchronous_generator <> 0 THEN 1 ELSE 0 END + CASE WHEN induction_generator <> 0 THEN 1 ELSE 0 END + CASE WHEN farm_waste <> 0 THEN 1 ELSE 0 END + CASE WHEN fuel_cell <> 0 THEN 1 ELSE 0 END + CASE WHEN combined_heat_and_power <> 0 THEN 1 ELSE 0 END + CASE WHEN gasturbine <> 0 THEN 1 ELSE 0 END + CASE WHEN hydro <> 0 THEN 1 ELSE 0 END + CASE WHEN internal_combustion_engine <> 0 THEN 1 ELSE 0 END + CASE WHEN steam_turbine <> 0 THEN 1 ELSE 0 END + CASE WHEN other <> 0 THEN 1 ELSE 0 END) >= 2 AS hybrid, (CASE WHEN solar_pv <> 0 THEN CAST(solar_pv AS DOUBLE) ELSE 0 END + CASE WHEN energy_storage_system <> 0 THEN CAST(energy_storage_system AS DOUBLE) ELSE 0 END + CASE WHEN wind <> 0 THEN CAST(wind AS DOUBLE) ELSE 0 END + CASE WHEN micro_turbine <> 0 THEN CAST(micro_turbine AS DOUBLE) ELSE 0 END + CASE WHEN synchronous_generator <> 0 THEN CAST(synchronous_generator AS DOUBLE) ELSE 0 END + CASE WHEN induction_generator <> 0 THEN CAST(induction_generator AS DOUBLE) ELSE 0 END + CASE WHEN farm_waste <> 0 THEN CAST(farm_waste AS DOUBLE) ELSE 0 END + CASE WHEN fuel_cell <> 0 THEN CAST(fuel_cell AS DOUBLE) ELSE 0 END + CASE WHEN combined_heat_and_power <> 0 THEN CAST(combined_heat_and_power AS DOUBLE) ELSE 0 END + CASE WHEN gasturbine <> 0 THEN CAST(gasturbine AS DOUBLE) ELSE 0 END + CASE WHEN hydro <> 0 THEN CAST(hydro AS DOUBLE) ELSE 0 END + CASE WHEN internal_combustion_engine <> 0 THEN CAST(internal_combustion_engine AS DOUBLE) ELSE 0 END + CASE WHEN steam_turbine <> 0 THEN CAST(steam_turbine AS DOUBLE) ELSE 0 END + CASE WHEN other <> 0 THEN CAST(other AS DOUBLE) ELSE 0 END) - coalesce(CASE WHEN solar_pv <> 0 THEN CAST(solar_pv AS DOUBLE) WHEN energy_storage_system <> 0 THEN CAST(energy_storage_system AS DOUBLE) WHEN wind <> 0 THEN CAST(wind AS DOUBLE) WHEN micro_turbine <> 0 THEN CAST(micro_turbine AS DOUBLE) WHEN synchronous_generator <> 0 THEN CAST(synchronous_generator AS DOUBLE) WHEN induction_generator <> 0 THEN CAST(induction_generator AS DOUBLE) WHEN farm_waste <> 0 THEN CAST(farm_waste AS DOUBLE) WHEN fuel_cell <> 0 THEN CAST(fuel_cell AS DOUBLE) WHEN combined_heat_and_power <> 0 THEN CAST(combined_heat_and_power AS DOUBLE) WHEN gasturbine <> 0 THEN CAST(gasturbine AS DOUBLE) WHEN hydro <> 0 THEN CAST(hydro AS DOUBLE) WHEN internal_combustion_engine <> 0 THEN CAST(internal_combustion_engine AS DOUBLE) WHEN steam_turbine <> 0 THEN CAST(steam_turbine AS DOUBLE) WHEN other <> 0 THEN CAST(other AS DOUBLE) END, 0) AS secondary FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY inst DESC) AS rn FROM (SELECT project_id, solar_pv, energy_storage_system, wind, micro_turbine, synchronous_generator, induction_generator, farm_waste, fuel_cell, combined_heat_and_power, gasturbine, hydro, internal_combustion_engine, steam_turbine, other, 1 AS inst FROM b1i UNION ALL SELECT project_id, solar_pv, energy_storage_system, wind, micro_turbine, synchronous_generator, induction_generator, farm_waste, fuel_cell, combined_heat_and_power, gasturbine, hydro, internal_combustion_engine, steam_turbine, other, 0 FROM b1p)) WHERE rn = 1)) GROUP BY der_type
