-- bronze_utility1_installed: the full result computed from the landing tables.
WITH b1i AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY delivery_period DESC, project_type ASC NULLS LAST, name_plate_rating ASC NULLS LAST, total_charge_cesir ASC NULLS LAST, total_charges_construction ASC NULLS LAST, cesir_est ASC NULLS LAST, system_upgrade_est ASC NULLS LAST, project_circuit_id ASC NULLS LAST, hybrid ASC NULLS LAST, solar_pv ASC NULLS LAST, energy_storage_system ASC NULLS LAST, wind ASC NULLS LAST, micro_turbine ASC NULLS LAST, synchronous_generator ASC NULLS LAST, induction_generator ASC NULLS LAST, farm_waste ASC NULLS LAST, fuel_cell ASC NULLS LAST, combined_heat_and_power ASC NULLS LAST, gasturbine ASC NULLS LAST, hydro ASC NULLS LAST, internal_combustion_engine ASC NULLS LAST, steam_turbine ASC NULLS LAST, other ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT ProjectID AS project_id, ProjectType AS project_type, NamePlateRating AS name_plate_rating, TotalChargesCESIR AS total_charge_cesir, TotalChargesConstruction AS total_charges_construction, CESIR_EST AS cesir_est, SystemUpgrade_EST AS system_upgrade_est, ProjectCircuitID AS project_circuit_id, Hybrid AS hybrid, SolarPV AS solar_pv, EnergyStorageSystem AS energy_storage_system, Wind AS wind, MicroTurbine AS micro_turbine, SynchronousGenerator AS synchronous_generator, InductionGenerator AS induction_generator, FarmWaste AS farm_waste, FuelCell AS fuel_cell, CombinedHeatandPower AS combined_heat_and_power, GasTurbine AS gasturbine, Hydro AS hydro, InternalCombustionEngine AS internal_combustion_engine, SteamTurbine AS steam_turbine, Other AS other, delivery_period, received_at FROM utility_1_install_der)) WHERE rn = 1)
SELECT * FROM b1i
