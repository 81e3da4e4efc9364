"""Declarative description of each utility's monthly feeds.

Every utility delivers three feeds a month (circuits, installed resources and
planned resources), each in its own layout.  Instead of one copy of the
pipeline per utility, the shared jobs read one ``FeedSpec`` per feed: where the
feed lands, what its raw, bronze and silver tables are called, how its columns
are renamed and which column identifies a row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DEFAULT_TS = "2025-02-28 14:51:28.221227"
"""Processing time used when a caller does not pass one (text, as stored)."""

PERIOD_COL = "delivery_period"
RECEIVED_COL = "received_at"
YEAR_COL = "year_of_data"
MONTH_COL = "month_of_data"
TS_COL = "processed_timestamp"
PARTITION_COLS = (YEAR_COL, MONTH_COL)

# The 14 technology columns of utility 1's project feeds, as (landing name,
# standard name), in the priority order used to pick a project's main
# technology.
TECHNOLOGIES = (
    ("SolarPV", "solar_pv"),
    ("EnergyStorageSystem", "energy_storage_system"),
    ("Wind", "wind"),
    ("MicroTurbine", "micro_turbine"),
    ("SynchronousGenerator", "synchronous_generator"),
    ("InductionGenerator", "induction_generator"),
    ("FarmWaste", "farm_waste"),
    ("FuelCell", "fuel_cell"),
    ("CombinedHeatandPower", "combined_heat_and_power"),
    ("GasTurbine", "gasturbine"),
    ("Hydro", "hydro"),
    ("InternalCombustionEngine", "internal_combustion_engine"),
    ("SteamTurbine", "steam_turbine"),
    ("Other", "other"),
)
TECHNOLOGY_COLUMNS = tuple(std for _, std in TECHNOLOGIES)

U1_CIRCUIT_SOURCE_COLUMNS = (
    "Circuits_Phase3_CIRCUIT",
    "Circuits_Phase3_NUMPHASES",
    "Circuits_Phase3_OVERUNDER",
    "Circuits_Phase3_PHASE",
    "NYHCPV_csv_NSECTION",
    "NYHCPV_csv_NFEEDER",
    "NYHCPV_csv_NVOLTAGE",
    "NYHCPV_csv_NMAXHC",
    "NYHCPV_csv_NMAPCOLOR",
    "NYHCPV_csv_FFEEDER",
    "NYHCPV_csv_FVOLTAGE",
    "NYHCPV_csv_FMAXHC",
    "NYHCPV_csv_FMINHC",
    "NYHCPV_csv_FHCADATE",
    "NYHCPV_csv_FNOTES",
    "Shape_Length",
)

U1_INSTALLED_RENAMES = {
    "ProjectID": "project_id",
    "ProjectType": "project_type",
    "NamePlateRating": "name_plate_rating",
    "TotalChargesCESIR": "total_charge_cesir",
    "TotalChargesConstruction": "total_charges_construction",
    "CESIR_EST": "cesir_est",
    "SystemUpgrade_EST": "system_upgrade_est",
    "ProjectCircuitID": "project_circuit_id",
    "Hybrid": "hybrid",
    **dict(TECHNOLOGIES),
}

U1_PLANNED_RENAMES = {
    "ProjectType": "project_type",
    "NamePlateRating": "name_plate_rating",
    "InServiceDate": "in_service_date",
    "ProjectStatus": "project_status",
    "ProjectID": "project_id",
    "CompletionDate": "completion_date",
    "ProjectCircuitID": "project_circuit_id",
    "Hybrid": "hybrid",
    **dict(TECHNOLOGIES),
}

U2_CIRCUIT_SOURCE_COLUMNS = (
    "Master_CDF",
    "color",
    "feeder_voltage",
    "feeder_max_hc",
    "feeder_min_hc",
    "feeder_dg_connected_since_refresh",
    "hca_refresh_date",
    "shape_length",
)

U2_INSTALLED_SOURCE_COLUMNS = (
    "DER_ID",
    "SERVICE_STREET_ADDRESS",
    "DER_TYPE",
    "DER_NAMEPLATE_RATING",
    "DER_INTERCONNECTION_LOCATION",
    "INTERCONNECTION_COST",
)

U2_PLANNED_SOURCE_COLUMNS = (
    "DER_TYPE",
    "DER_NAMEPLATE_RATING",
    "INVERTER_NAMEPLATE_RATING",
    "PLANNED_INSTALLATION_DATE",
    "DER_STATUS",
    "DER_STATUS_RATIONALE",
    "TOTAL_MW_FOR_SUBSTATION",
    "INTERCONNECTION_QUEUE_REQUEST_ID",
    "INTERCONNECTION_QUEUE_POSITION",
    "DER_INTERCONNECTION_LOCATION",
)


def _lower(names) -> dict[str, str]:
    return {n: n.lower() for n in names}


@dataclass(frozen=True)
class FeedSpec:
    """One monthly feed of one utility.

    ``kind`` is ``circuits``, ``install_der`` or ``planned_der``.  ``key`` is the
    landing column identifying a row (None for keyless feeds) and
    ``bronze_key`` its standard name.  ``bronze_mode`` says how bronze keeps the
    feed: ``period`` keeps every month as its own partition, ``upsert`` keeps
    the current row per key.
    """

    name: str
    utility: str
    kind: str
    renames: dict[str, str]
    key: str | None
    bronze_key: str | None
    bronze_mode: str
    date_prefix_columns: tuple[str, ...] = field(default=())

    @property
    def raw_table(self) -> str:
        return f"raw_{self.utility}_{self.kind}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.utility}_{self.kind}"

    @property
    def source_columns(self) -> tuple[str, ...]:
        return tuple(self.renames)


U1_CIRCUITS = FeedSpec(
    name="utility_1_circuits",
    utility="utility1",
    kind="circuits",
    renames=_lower(U1_CIRCUIT_SOURCE_COLUMNS),
    key="Circuits_Phase3_CIRCUIT",
    bronze_key=None,
    bronze_mode="period",
)
U1_INSTALLED = FeedSpec(
    name="utility_1_install_der",
    utility="utility1",
    kind="install_der",
    renames=U1_INSTALLED_RENAMES,
    key="ProjectID",
    bronze_key="project_id",
    bronze_mode="upsert",
)
U1_PLANNED = FeedSpec(
    name="utility_1_planned_der",
    utility="utility1",
    kind="planned_der",
    renames=U1_PLANNED_RENAMES,
    key="ProjectID",
    bronze_key="project_id",
    bronze_mode="upsert",
)
U2_CIRCUITS = FeedSpec(
    name="utility_2_circuits",
    utility="utility2",
    kind="circuits",
    renames={**_lower(U2_CIRCUIT_SOURCE_COLUMNS), "Master_CDF": "circuit_id"},
    key="Master_CDF",
    bronze_key="circuit_id",
    bronze_mode="upsert",
    date_prefix_columns=("hca_refresh_date",),
)
U2_INSTALLED = FeedSpec(
    name="utility_2_install_der",
    utility="utility2",
    kind="install_der",
    renames=_lower(U2_INSTALLED_SOURCE_COLUMNS),
    key="DER_ID",
    bronze_key="der_id",
    bronze_mode="upsert",
)
U2_PLANNED = FeedSpec(
    name="utility_2_planned_der",
    utility="utility2",
    kind="planned_der",
    renames=_lower(U2_PLANNED_SOURCE_COLUMNS),
    key="INTERCONNECTION_QUEUE_REQUEST_ID",
    bronze_key="interconnection_queue_request_id",
    bronze_mode="upsert",
)

FEEDS = (U1_CIRCUITS, U1_INSTALLED, U1_PLANNED, U2_CIRCUITS, U2_INSTALLED, U2_PLANNED)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
KEYED_FEEDS = (U1_INSTALLED, U1_PLANNED, U2_CIRCUITS, U2_INSTALLED, U2_PLANNED)
RESOURCE_FEEDS = (U1_INSTALLED, U1_PLANNED, U2_INSTALLED, U2_PLANNED)


@dataclass(frozen=True)
class UtilitySpec:
    """A utility: its three feeds, the rules for its silver and gold rows, and the names of its silver tables.

    ``circuit_model`` and ``resource_model`` name entries of ``CIRCUIT_MODELS``
    and ``RESOURCE_MODELS`` in ``gridlake.plans.layers``.
    """

    name: str
    circuits: FeedSpec
    installed: FeedSpec
    planned: FeedSpec
    circuit_model: str
    resource_model: str

    @property
    def feeds(self) -> tuple[FeedSpec, FeedSpec, FeedSpec]:
        return (self.circuits, self.installed, self.planned)

    @property
    def silver_circuits_table(self) -> str:
        return f"silver_{self.name}_circuits"

    @property
    def silver_der_table(self) -> str:
        return f"silver_{self.name}_der"


UTILITY1 = UtilitySpec("utility1", U1_CIRCUITS, U1_INSTALLED, U1_PLANNED, "segments", "projects")
UTILITY2 = UtilitySpec("utility2", U2_CIRCUITS, U2_INSTALLED, U2_PLANNED, "circuits", "resources")
UTILITIES = {u.name: u for u in (UTILITY1, UTILITY2)}

GOLD_NETWORK_TABLE = "gold_network_details"
GOLD_DER_TABLE = "gold_der_details"
PLATINUM_TABLES = {
    GOLD_NETWORK_TABLE: "gold_network_materialized_view",
    GOLD_DER_TABLE: "gold_der_materialized_view",
}
REGISTRY_TABLE = "utility_list"
