"""Distinct segments with few columns, on rows made up for the tests."""

from gridlake.plans import layers
from gridlake.schemas import landing_schema
from gridlake.specs import DEFAULT_TS, U1_CIRCUITS

ROW = {"Circuits_Phase3_CIRCUIT": 7, "NYHCPV_csv_NSECTION": 1, "Shape_Length": 2.5, "delivery_period": "2024-12"}


def test_segments_that_differ_in_any_column_count_apart(spark):
    rows = [ROW, ROW, {**ROW, "NYHCPV_csv_FNOTES": "a"}, {**ROW, "Circuits_Phase3_PHASE": "a"}]
    schema = landing_schema(U1_CIRCUITS.name)
    landing = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    raw = layers.raw_history(landing, DEFAULT_TS)
    few = layers.distinct_segments(U1_CIRCUITS, raw)
    assert "nyhcpv_csv_fnotes" not in few.columns and len(few.columns) < len(raw.columns)
    assert [r.shape_length for r in layers.silver_u1_circuits_state(few, DEFAULT_TS).collect()] == [7.5]
    whole = layers.silver_u1_circuits_state(layers.bronze_state(U1_CIRCUITS, raw), DEFAULT_TS)
    assert whole.exceptAll(layers.silver_u1_circuits_state(few, DEFAULT_TS)).isEmpty()
