"""Hand-worked cases for the scalar rules and the small operators."""

import datetime as dt

from pyspark.sql import functions as F

from gridlake.functions import (
    composite_circuit_id,
    default_status,
    first_nonzero_label,
    first_nonzero_value,
    parse_date_prefix,
    parse_decimal,
    total_charges,
)
from gridlake.operators.dedup import current_state, smallest_per_key
from gridlake.plans import layers
from gridlake.specs import TECHNOLOGY_COLUMNS


def _tech_row(**values):
    return tuple(values.get(c) for c in TECHNOLOGY_COLUMNS)


def test_first_nonzero_label_and_value(spark):
    schema = ", ".join(f"{c} double" for c in TECHNOLOGY_COLUMNS)
    rows = [
        _tech_row(solar_pv=5.0, energy_storage_system=2.0),
        _tech_row(**{c: 0.0 for c in TECHNOLOGY_COLUMNS if c not in ("solar_pv", "wind")}, wind=-1.0),
        _tech_row(**{c: 0.0 for c in TECHNOLOGY_COLUMNS[:7]}),
    ]
    df = spark.createDataFrame(rows, schema)
    out = df.select(first_nonzero_label(TECHNOLOGY_COLUMNS), first_nonzero_value(TECHNOLOGY_COLUMNS)).collect()
    assert [tuple(r) for r in out] == [("solar_pv", 5.0), ("wind", -1.0), ("unknown", None)]


def test_composite_circuit_id(spark):
    df = spark.createDataFrame([(7, 1), (7, None), (None, 1)], "c bigint, s bigint")
    assert [r[0] for r in df.select(composite_circuit_id("c", "s")).collect()] == ["7_1", "7_", None]


def test_parse_date_prefix(spark):
    values = ["2024/02/03 10:00:00+00", "2024/02/30", "2024-02-03", "n/a", "2024/2/3", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date_prefix("v")).collect()]
    assert got == [dt.date(2024, 2, 3), None, None, None, None, None, None]


def test_parse_decimal(spark):
    values = [" 1250 ", "1,250", "$1,200.00", "TBD", "", "-3.5", "1e3", "+2", None, "N/A"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [1250.0, None, None, None, None, -3.5, 1000.0, 2.0, None, None]


def test_default_status_and_total_charges(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0), ("", 1.0, None), ("Approved", None, None)], "s string, a double, b double")
    got = [tuple(r) for r in df.select(default_status("s"), total_charges("a", "b")).collect()]
    assert got == [("Planned", 3.0), ("", 1.0), ("Approved", None)]


def test_smallest_per_key_null_key_is_one_value(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (None, "x"), (None, "y")], "k bigint, v string")
    got = sorted((tuple(r) for r in smallest_per_key(df, ["k"]).collect()), key=str)
    assert got == [(1, "a"), (None, "x")]


def test_current_state_takes_latest_period(spark):
    df = spark.createDataFrame(
        [(1, "z", "2024-09"), (1, "a", "2024-10"), (1, "b", "2024-10"), (2, None, "2024-09"), (2, "q", "2024-09")],
        "k bigint, v string, delivery_period string",
    )
    got = sorted(tuple(r) for r in current_state(df, ["k"]).collect())
    assert got == [(1, "a", "2024-10"), (2, "q", "2024-09")]


def test_segment_means_skip_nulls(spark):
    df = spark.createDataFrame(
        [(1, 7, "red", 10.0, 1.0), (1, 7, "red", 20.0, 2.0), (1, 7, "red", None, 3.0)],
        "circuits_phase3_circuit bigint, nyhcpv_csv_nsection bigint, nyhcpv_csv_nmapcolor string, nyhcpv_csv_fvoltage double, shape_length double",
    ).withColumns({"nyhcpv_csv_fmaxhc": F.lit(None).cast("double"), "nyhcpv_csv_fminhc": F.lit(1.0),
                   "nyhcpv_csv_fhcadate": F.lit(None).cast("timestamp_ntz")})
    row = layers.segment_groups(df).first()
    assert row["feeder_voltage"] == 15.0 and row["shape_length"] == 6.0 and row["feeder_max_hc"] is None


def test_section_tie_rule(spark):
    groups = spark.createDataFrame(
        [(1, 7, "red", 1.0, 2.0, 3.0, dt.datetime(2024, 1, 1), 5.0),
         (1, 7, "blue", 1.0, 2.0, 3.0, dt.datetime(2024, 1, 1), 5.0),
         (1, 7, "green", 1.0, 2.0, 3.0, dt.datetime(2023, 1, 1), 50.0)],
        "circuits_phase3_circuit bigint, nyhcpv_csv_nsection bigint, nyhcpv_csv_nmapcolor string, feeder_voltage double, "
        "feeder_max_hc double, feeder_min_hc double, hca_refresh_date timestamp_ntz, shape_length double",
    )
    rows = layers.section_rows(groups).collect()
    assert len(rows) == 1 and rows[0]["color"] == "blue" and rows[0]["circuit_id"] == "1_7"


def test_late_rows_boundary(spark):
    from gridlake.plans.reports import late_rows

    rows = [
        ("2024-09", dt.datetime(2024, 10, 5)),
        ("2024-09", dt.datetime(2024, 11, 5)),   # at the next month's first receipt: not late
        ("2024-09", dt.datetime(2024, 11, 6)),   # after it: late
        ("2024-10", dt.datetime(2024, 11, 5)),
        ("2024-10", dt.datetime(2024, 11, 5)),
    ]
    df = spark.createDataFrame(rows, "delivery_period string, received_at timestamp_ntz")
    got = [tuple(r) for r in late_rows(df).collect()]
    assert got == [("2024-09", 3, 1, dt.datetime(2024, 11, 6))]
