-- cumulative_installed_capacity: the full result computed from the landing tables.
SELECT 'utility1' AS utility_name, p.delivery_period, count(*) AS resources, sum(s.rating) AS total_kw FROM (SELECT DISTINCT delivery_period FROM utility_1_install_der) p JOIN (SELECT ProjectID AS k, delivery_period AS dp, CASE WHEN regexp_full_match(trim(NamePlateRating), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NamePlateRating) AS DOUBLE) END AS rating FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ProjectID, delivery_period ORDER BY ProjectType ASC NULLS LAST, NamePlateRating ASC NULLS LAST, TotalChargesCESIR ASC NULLS LAST, TotalChargesConstruction ASC NULLS LAST, CESIR_EST ASC NULLS LAST, SystemUpgrade_EST ASC NULLS LAST, ProjectCircuitID ASC NULLS LAST, Hybrid ASC NULLS LAST, SolarPV ASC NULLS LAST, EnergyStorageSystem ASC NULLS LAST, Wind ASC NULLS LAST, MicroTurbine ASC NULLS LAST, SynchronousGenerator ASC NULLS LAST, InductionGenerator ASC NULLS LAST, FarmWaste ASC NULLS LAST, FuelCell ASC NULLS LAST, CombinedHeatandPower ASC NULLS LAST, GasTurbine ASC NULLS LAST, Hydro ASC NULLS LAST, InternalCombustionEngine ASC NULLS LAST, SteamTurbine ASC NULLS LAST, Other ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM utility_1_install_der WHERE ProjectID IS NOT NULL) WHERE rn = 1)) s ON s.dp <= p.delivery_period WHERE NOT EXISTS (SELECT 1 FROM utility_1_install_der x WHERE x.ProjectID = s.k AND x.delivery_period > s.dp AND x.delivery_period <= p.delivery_period) GROUP BY p.delivery_period UNION ALL SELECT 'utility2' AS utility_name, p.delivery_period, count(*) AS resources, sum(s.rating) AS total_kw FROM (SELECT DISTINCT delivery_period FROM utility_2_install_der) p JOIN (SELECT DER_ID AS k, delivery_period AS dp, DER_NAMEPLATE_RATING AS rating FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY DER_ID, delivery_period ORDER BY SERVICE_STREET_ADDRESS ASC NULLS LAST, DER_TYPE ASC NULLS LAST, DER_NAMEPLATE_RATING ASC NULLS LAST, DER_INTERCONNECTION_LOCATION ASC NULLS LAST, INTERCONNECTION_COST ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM utility_2_install_der WHERE DER_ID IS NOT NULL) WHERE rn = 1)) s ON s.dp <= p.delivery_period WHERE NOT EXISTS (SELECT 1 FROM utility_2_install_der x WHERE x.DER_ID = s.k AND x.delivery_period > s.dp AND x.delivery_period <= p.delivery_period) GROUP BY p.delivery_period
