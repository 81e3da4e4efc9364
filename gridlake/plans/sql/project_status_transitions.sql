-- project_status_transitions: the full result computed from the landing tables.
SELECT 'utility1' AS utility_name, from_status, to_status, count(*) AS n FROM (SELECT lag(ProjectStatus) OVER w AS from_status, ProjectStatus AS to_status, lag(delivery_period) OVER w AS prev FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ProjectID, delivery_period ORDER BY ProjectType ASC NULLS LAST, NamePlateRating ASC NULLS LAST, InServiceDate ASC NULLS LAST, ProjectStatus ASC NULLS LAST, CompletionDate ASC NULLS LAST, ProjectCircuitID ASC NULLS LAST, Hybrid ASC NULLS LAST, SolarPV ASC NULLS LAST, EnergyStorageSystem ASC NULLS LAST, Wind ASC NULLS LAST, MicroTurbine ASC NULLS LAST, SynchronousGenerator ASC NULLS LAST, InductionGenerator ASC NULLS LAST, FarmWaste ASC NULLS LAST, FuelCell ASC NULLS LAST, CombinedHeatandPower ASC NULLS LAST, GasTurbine ASC NULLS LAST, Hydro ASC NULLS LAST, InternalCombustionEngine ASC NULLS LAST, SteamTurbine ASC NULLS LAST, Other ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM utility_1_planned_der WHERE ProjectID IS NOT NULL) WHERE rn = 1) WINDOW w AS (PARTITION BY ProjectID ORDER BY delivery_period)) WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status UNION ALL SELECT 'utility2' AS utility_name, from_status, to_status, count(*) AS n FROM (SELECT lag(DER_STATUS) OVER w AS from_status, DER_STATUS AS to_status, lag(delivery_period) OVER w AS prev FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY INTERCONNECTION_QUEUE_REQUEST_ID, delivery_period ORDER BY DER_TYPE ASC NULLS LAST, DER_NAMEPLATE_RATING ASC NULLS LAST, INVERTER_NAMEPLATE_RATING ASC NULLS LAST, PLANNED_INSTALLATION_DATE ASC NULLS LAST, DER_STATUS ASC NULLS LAST, DER_STATUS_RATIONALE ASC NULLS LAST, TOTAL_MW_FOR_SUBSTATION ASC NULLS LAST, INTERCONNECTION_QUEUE_POSITION ASC NULLS LAST, DER_INTERCONNECTION_LOCATION ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM utility_2_planned_der WHERE INTERCONNECTION_QUEUE_REQUEST_ID IS NOT NULL) WHERE rn = 1) WINDOW w AS (PARTITION BY INTERCONNECTION_QUEUE_REQUEST_ID ORDER BY delivery_period)) WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status
