"""Properties of the upsert and of the one-pass current state, on generated batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlake.operators.dedup import current_state
from gridlake.operators.upsert import merge_by_key

KEYS = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["a", "b", None]), st.sampled_from(["2024-09", "2024-10", "2024-11"])),
                max_size=12)
SCHEMA = "k bigint, v string, delivery_period string"
FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


@FAST
@given(target=ROWS, source=ROWS)
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, target, source):
    t = spark.createDataFrame(_unique(target), SCHEMA)
    s = spark.createDataFrame(_unique(source), SCHEMA)
    once = merge_by_key(t, s, ["k"])
    twice = merge_by_key(once, s, ["k"])
    assert _rows(once) == _rows(twice)
    keys = [r[0] for r in once.collect()]
    assert len(keys) == len(set(keys))


@FAST
@given(rows=ROWS)
def test_current_state_ignores_row_order_and_partitioning(spark, rows):
    a = spark.createDataFrame(rows, SCHEMA).repartition(3)
    b = spark.createDataFrame(list(reversed(rows)), SCHEMA).coalesce(1)
    assert _rows(current_state(a, ["k"])) == _rows(current_state(b, ["k"]))


@FAST
@given(rows=ROWS)
def test_current_state_equals_month_by_month_upserts(spark, rows):
    from gridlake.operators.dedup import smallest_per_key

    df = spark.createDataFrame(rows, SCHEMA)
    state = None
    for p in sorted({r[2] for r in rows}):
        batch = smallest_per_key(df.where(df.delivery_period == p), ["k"])
        state = batch if state is None else merge_by_key(state, batch, ["k"])
    expected = [] if state is None else _rows(state)
    assert _rows(current_state(df, ["k"])) == expected
