-- stale_gold_groups: the full result computed from the landing tables.
WITH per AS (SELECT DISTINCT delivery_period AS p FROM utility_1_circuits UNION SELECT DISTINCT delivery_period AS p FROM utility_1_install_der UNION SELECT DISTINCT delivery_period AS p FROM utility_1_planned_der UNION SELECT DISTINCT delivery_period AS p FROM utility_2_circuits UNION SELECT DISTINCT delivery_period AS p FROM utility_2_install_der UNION SELECT DISTINCT delivery_period AS p FROM utility_2_planned_der), i1 AS (SELECT * EXCLUDE (rn) FROM (SELECT per.p, f.*, row_number() OVER (PARTITION BY per.p, f.ProjectID ORDER BY f.delivery_period DESC, f.ProjectType ASC NULLS LAST, f.NamePlateRating ASC NULLS LAST, f.TotalChargesCESIR ASC NULLS LAST, f.TotalChargesConstruction ASC NULLS LAST, f.CESIR_EST ASC NULLS LAST, f.SystemUpgrade_EST ASC NULLS LAST, f.ProjectCircuitID ASC NULLS LAST, f.Hybrid ASC NULLS LAST, f.SolarPV ASC NULLS LAST, f.EnergyStorageSystem ASC NULLS LAST, f.Wind ASC NULLS LAST, f.MicroTurbine ASC NULLS LAST, f.SynchronousGenerator ASC NULLS LAST, f.InductionGenerator ASC NULLS LAST, f.FarmWaste ASC NULLS LAST, f.FuelCell ASC NULLS LAST, f.CombinedHeatandPower ASC NULLS LAST, f.GasTurbine ASC NULLS LAST, f.Hydro ASC NULLS LAST, f.InternalCombustionEngine ASC NULLS LAST, f.SteamTurbine ASC NULLS LAST, f.Other ASC NULLS LAST, f.received_at ASC NULLS LAST) AS rn FROM utility_1_install_der f JOIN per ON f.delivery_period <= per.p) WHERE rn = 1), p1 AS (SELECT * EXCLUDE (rn) FROM (SELECT per.p, f.*, row_number() OVER (PARTITION BY per.p, f.ProjectID ORDER BY f.delivery_period DESC, f.ProjectType ASC NULLS LAST, f.NamePlateRating ASC NULLS LAST, f.InServiceDate ASC NULLS LAST, f.ProjectStatus ASC NULLS LAST, f.CompletionDate ASC NULLS LAST, f.ProjectCircuitID ASC NULLS LAST, f.Hybrid ASC NULLS LAST, f.SolarPV ASC NULLS LAST, f.EnergyStorageSystem ASC NULLS LAST, f.Wind ASC NULLS LAST, f.MicroTurbine ASC NULLS LAST, f.SynchronousGenerator ASC NULLS LAST, f.InductionGenerator ASC NULLS LAST, f.FarmWaste ASC NULLS LAST, f.FuelCell ASC NULLS LAST, f.CombinedHeatandPower ASC NULLS LAST, f.GasTurbine ASC NULLS LAST, f.Hydro ASC NULLS LAST, f.InternalCombustionEngine ASC NULLS LAST, f.SteamTurbine ASC NULLS LAST, f.Other ASC NULLS LAST, f.received_at ASC NULLS LAST) AS rn FROM utility_1_planned_der f JOIN per ON f.delivery_period <= per.p) WHERE rn = 1), i2 AS (SELECT * EXCLUDE (rn) FROM (SELECT per.p, f.*, row_number() OVER (PARTITION BY per.p, f.DER_ID ORDER BY f.delivery_period DESC, f.SERVICE_STREET_ADDRESS ASC NULLS LAST, f.DER_TYPE ASC NULLS LAST, f.DER_NAMEPLATE_RATING ASC NULLS LAST, f.DER_INTERCONNECTION_LOCATION ASC NULLS LAST, f.INTERCONNECTION_COST ASC NULLS LAST, f.received_at ASC NULLS LAST) AS rn FROM utility_2_install_der f JOIN per ON f.delivery_period <= per.p) WHERE rn = 1), p2 AS (SELECT * EXCLUDE (rn) FROM (SELECT per.p, f.*, row_number() OVER (PARTITION BY per.p, f.INTERCONNECTION_QUEUE_REQUEST_ID ORDER BY f.delivery_period DESC, f.DER_TYPE ASC NULLS LAST, f.DER_NAMEPLATE_RATING ASC NULLS LAST, f.INVERTER_NAMEPLATE_RATING ASC NULLS LAST, f.PLANNED_INSTALLATION_DATE ASC NULLS LAST, f.DER_STATUS ASC NULLS LAST, f.DER_STATUS_RATIONALE ASC NULLS LAST, f.TOTAL_MW_FOR_SUBSTATION ASC NULLS LAST, f.INTERCONNECTION_QUEUE_POSITION ASC NULLS LAST, f.DER_INTERCONNECTION_LOCATION ASC NULLS LAST, f.received_at ASC NULLS LAST) AS rn FROM utility_2_planned_der f JOIN per ON f.delivery_period <= per.p) WHERE rn = 1), g AS (SELECT p, 'utility1' AS utility_name, CASE WHEN SolarPV <> 0 THEN 'solar_pv' WHEN EnergyStorageSystem <> 0 THEN 'energy_storage_system' WHEN Wind <> 0 THEN 'wind' WHEN MicroTurbine <> 0 THEN 'micro_turbine' WHEN SynchronousGenerator <> 0 THEN 'synchronous_generator' WHEN InductionGenerator <> 0 THEN 'induction_generator' WHEN FarmWaste <> 0 THEN 'farm_waste' WHEN FuelCell <> 0 THEN 'fuel_cell' WHEN CombinedHeatandPower <> 0 THEN 'combined_heat_and_power' WHEN GasTurbine <> 0 THEN 'gasturbine' WHEN Hydro <> 0 THEN 'hydro' WHEN InternalCombustionEngine <> 0 THEN 'internal_combustion_engine' WHEN SteamTurbine <> 0 THEN 'steam_turbine' WHEN Other <> 0 THEN 'other' ELSE 'unknown' END AS der_type, 'Installed' AS der_status FROM i1 UNION ALL SELECT p1.p, 'utility1', CASE WHEN SolarPV <> 0 THEN 'solar_pv' WHEN EnergyStorageSystem <> 0 THEN 'energy_storage_system' WHEN Wind <> 0 THEN 'wind' WHEN MicroTurbine <> 0 THEN 'micro_turbine' WHEN SynchronousGenerator <> 0 THEN 'synchronous_generator' WHEN InductionGenerator <> 0 THEN 'induction_generator' WHEN FarmWaste <> 0 THEN 'farm_waste' WHEN FuelCell <> 0 THEN 'fuel_cell' WHEN CombinedHeatandPower <> 0 THEN 'combined_heat_and_power' WHEN GasTurbine <> 0 THEN 'gasturbine' WHEN Hydro <> 0 THEN 'hydro' WHEN InternalCombustionEngine <> 0 THEN 'internal_combustion_engine' WHEN SteamTurbine <> 0 THEN 'steam_turbine' WHEN Other <> 0 THEN 'other' ELSE 'unknown' END, coalesce(ProjectStatus, 'Planned') FROM p1 WHERE NOT EXISTS (SELECT 1 FROM i1 WHERE i1.p = p1.p AND i1.ProjectID IS NOT DISTINCT FROM p1.ProjectID) UNION ALL SELECT p, 'utility2', DER_TYPE, 'Installed' FROM i2 UNION ALL SELECT p2.p, 'utility2', DER_TYPE, DER_STATUS FROM p2 WHERE p2.INTERCONNECTION_QUEUE_REQUEST_ID IS NOT NULL OR NOT EXISTS (SELECT 1 FROM i2 WHERE i2.p = p2.p AND i2.DER_ID IS NULL)), last AS (SELECT utility_name, der_type, der_status, max(p) AS last_period FROM g GROUP BY ALL) SELECT * FROM last l WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.p = (SELECT max(p) FROM per) AND g.utility_name = l.utility_name AND g.der_type IS NOT DISTINCT FROM l.der_type AND g.der_status IS NOT DISTINCT FROM l.der_status)
