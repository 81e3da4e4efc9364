"""Declared schemas: landing feeds as delivered, and the Silver and Gold tables.

Raw and Bronze keep whatever the feed delivered (after renaming); Silver and
Gold are enforced with ``gridlake.operators.conform.conform_schema``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from gridlake import specs

_FEED_DELIVERY = "delivery_period string, received_at timestamp_ntz"

LANDING_DDL = {
    "utility_list": "id bigint, utility_name string, active_status bigint",
    "utility_1_circuits": (
        "Circuits_Phase3_CIRCUIT bigint, Circuits_Phase3_NUMPHASES bigint, "
        "Circuits_Phase3_OVERUNDER string, Circuits_Phase3_PHASE string, "
        "NYHCPV_csv_NSECTION bigint, NYHCPV_csv_NFEEDER bigint, NYHCPV_csv_NVOLTAGE double, "
        "NYHCPV_csv_NMAXHC double, NYHCPV_csv_NMAPCOLOR string, NYHCPV_csv_FFEEDER bigint, "
        "NYHCPV_csv_FVOLTAGE double, NYHCPV_csv_FMAXHC double, NYHCPV_csv_FMINHC double, "
        "NYHCPV_csv_FHCADATE timestamp_ntz, NYHCPV_csv_FNOTES string, Shape_Length double, "
        + _FEED_DELIVERY
    ),
    "utility_1_install_der": (
        "ProjectID bigint, ProjectType string, NamePlateRating string, TotalChargesCESIR string, "
        "TotalChargesConstruction string, CESIR_EST string, SystemUpgrade_EST string, "
        "ProjectCircuitID string, Hybrid string, SolarPV double, EnergyStorageSystem double, "
        "Wind double, MicroTurbine bigint, SynchronousGenerator bigint, InductionGenerator bigint, "
        "FarmWaste double, FuelCell bigint, CombinedHeatandPower double, GasTurbine bigint, "
        "Hydro bigint, InternalCombustionEngine bigint, SteamTurbine bigint, Other bigint, "
        + _FEED_DELIVERY
    ),
    "utility_1_planned_der": (
        "ProjectType string, NamePlateRating string, InServiceDate date, ProjectStatus string, "
        "ProjectID bigint, CompletionDate date, ProjectCircuitID string, Hybrid string, "
        "SolarPV double, EnergyStorageSystem double, Wind double, MicroTurbine bigint, "
        "SynchronousGenerator bigint, InductionGenerator bigint, FarmWaste double, FuelCell bigint, "
        "CombinedHeatandPower double, GasTurbine bigint, Hydro bigint, "
        "InternalCombustionEngine bigint, SteamTurbine bigint, Other bigint, " + _FEED_DELIVERY
    ),
    "utility_2_circuits": (
        "Master_CDF string, color string, feeder_voltage double, feeder_max_hc double, "
        "feeder_min_hc double, feeder_dg_connected_since_refresh double, hca_refresh_date string, "
        "shape_length double, " + _FEED_DELIVERY
    ),
    "utility_2_install_der": (
        "DER_ID bigint, SERVICE_STREET_ADDRESS string, DER_TYPE string, DER_NAMEPLATE_RATING double, "
        "DER_INTERCONNECTION_LOCATION string, INTERCONNECTION_COST double, " + _FEED_DELIVERY
    ),
    "utility_2_planned_der": (
        "DER_TYPE string, DER_NAMEPLATE_RATING double, INVERTER_NAMEPLATE_RATING string, "
        "PLANNED_INSTALLATION_DATE date, DER_STATUS string, DER_STATUS_RATIONALE string, "
        "TOTAL_MW_FOR_SUBSTATION double, INTERCONNECTION_QUEUE_REQUEST_ID bigint, "
        "INTERCONNECTION_QUEUE_POSITION string, DER_INTERCONNECTION_LOCATION string, "
        + _FEED_DELIVERY
    ),
}


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """A flat schema from a ``name type, ...`` column list of simple types."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[type_name], True))
    return T.StructType(fields)


def landing_schema(feed_name: str) -> T.StructType:
    """The declared schema of a landing feed, by feed name."""
    return ddl_schema(LANDING_DDL[feed_name])


SILVER_CIRCUITS_DDL = (
    "circuit_id string, color string, feeder_voltage double, feeder_max_hc double, "
    "feeder_min_hc double, hca_refresh_date timestamp_ntz, shape_length double, "
    "processed_timestamp string"
)

SILVER_U1_DER_DDL = (
    "project_id bigint, project_type string, name_plate_rating double, "
    "total_charge_cesir double, total_charges_construction double, cesir_est double, "
    "system_upgrade_est double, project_circuit_id string, hybrid string, der_type string, "
    "der_count double, in_service_date date, project_status string, completion_date date, "
    "processed_timestamp string"
)

SILVER_U2_DER_DDL = (
    "der_id bigint, service_street_address string, der_type string, interconnection_cost double, "
    "der_nameplate_rating double, inverter_nameplate_rating string, "
    "planned_installation_date date, der_status string, der_status_rationale string, "
    "total_mw_for_substation double, interconnection_queue_request_id bigint, "
    "interconnection_queue_position string, der_interconnection_location string, "
    "processed_timestamp string"
)

GOLD_NETWORK_DDL = "utility_name string, " + SILVER_CIRCUITS_DDL

GOLD_DER_DDL = (
    "utility_name string, der_type string, der_status string, total_count double, "
    "total_charges double, avg_nameplate_rating double, processed_timestamp string"
)


def to_ddl(schema: T.StructType) -> str:
    """Column list of a schema as DDL text, with quoted names."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


RAW_STAMP_COLUMNS = (specs.YEAR_COL, specs.MONTH_COL, specs.TS_COL)
