"""How far the values of each column shifted from one period to the next.

Rows are first counted by column, period and value, so what is shuffled and
compared grows with the number of different values.  Shares are compared as
products of whole counts, so a result depends on neither the order nor the
partitioning of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.value_counts import VALUE, value_counts

RANGES = 64  # of a column's ordered values, each with its own running sum
TEXT, ORDERED = 1, 2  # kinds of values


def value_counts_beside_previous(df: DataFrame, period: str) -> DataFrame:
    """Per column, period with an earlier one, and value: its rows in that period (``now``) and in the one before.

    ``kind`` is ``TEXT`` or ``ORDERED``, or NULL for a NULL.  As a result of the grouping it can be
    filtered by without counting the rows again for each kind.
    The table of periods has one row for each and is broadcast.
    """
    counts = value_counts(df, [period]).withColumnRenamed(period, "period")
    in_order = Window.orderBy("period")
    periods = df.select(F.col(period).alias("period")).distinct().select(
        "period", F.lag("period").over(in_order).isNotNull().alias("compared"), F.lead("period").over(in_order).alias("next")
    )
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.when(F.col("compared"), F.col("period")).alias("period"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next").alias("period"), none.alias("now"), F.col("n").alias("before")),
    )
    return (
        counts.join(F.broadcast(periods), "period").select("column_name", *VALUE, F.inline(sides))
        .where(F.col("period").isNotNull())
        .groupBy("column_name", "period", *VALUE).agg(
            F.sum("now").alias("now"), F.sum("before").alias("before"),
            F.max(F.when(F.col("text").isNotNull(), TEXT).when(F.coalesce("whole", "number").isNotNull(), ORDERED)).alias("kind"),
        )
    )


def column_drift(df: DataFrame, period: str) -> DataFrame:
    """Null shares and drift of every column of ``df`` per period that has an earlier one.

    Drift runs from 0 (same distribution) to 1 (nothing in common) and is NULL
    where either period has no value.  For text it is half the sum of the
    differences between each value's shares; for numbers, dates and timestamps
    the largest difference between the shares of values up to any value.
    NaN is above all numbers.

    Running sums over ordered values are made within ranges of about equally
    many values, each starting from the sum of the ranges below it, so no task
    orders a whole column.
    """
    counts = value_counts_beside_previous(df, period)
    group = ["column_name", "period"]
    filled = F.col("kind").isNotNull()
    place = F.coalesce("number", F.col("whole").cast("double"))
    totals = counts.groupBy(*group).agg(
        F.sum("now").alias("rows"), F.sum("before").alias("rows_before"),
        F.sum(F.when(filled, F.col("now")).otherwise(0)).alias("filled"),
        F.sum(F.when(filled, F.col("before")).otherwise(0)).alias("filled_before"),
        F.percentile_approx(F.when(~F.isnan(place), place), [i / RANGES for i in range(1, RANGES)], 1000).alias("bounds"),
    )
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("now", "before", "filled", "filled_before")}
    gaps = counts.where(filled).join(F.broadcast(totals), group).select(  # one row per column and period
        *group, *VALUE, "kind", (wide["now"] * wide["filled_before"] - wide["before"] * wide["filled"]).alias("gap"),
        F.size(F.filter("bounds", lambda b: b < place)).alias("range"),
    )
    text = gaps.where(F.col("kind") == TEXT).groupBy(*group).agg((F.sum(F.abs("gap")).cast("double") / 2).alias("gap"))
    ordered = gaps.where(F.col("kind") == ORDERED)
    below = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy(*group, "range").agg(F.sum("gap").alias("whole_range")).select(
        *group, "range", F.coalesce(F.sum("whole_range").over(below), F.lit(0)).alias("start")
    )
    up_to = Window.partitionBy(*group, "range").orderBy("whole", "number").rowsBetween(Window.unboundedPreceding, 0)
    numbers = (
        ordered.select(*group, "range", F.sum("gap").over(up_to).alias("within")).join(ranges, [*group, "range"])
        .groupBy(*group).agg(F.max(F.abs(F.col("start") + F.col("within"))).cast("double").alias("gap"))
    )
    possible = F.col("filled").cast("double") * F.col("filled_before")
    return totals.join(text.unionByName(numbers), group, "left").select(
        "column_name", F.col("period").alias(period),
        ((F.col("rows") - F.col("filled")) / F.col("rows")).alias("null_share"),
        ((F.col("rows_before") - F.col("filled_before")) / F.col("rows_before")).alias("previous_null_share"),
        F.when(possible > 0, F.col("gap") / possible).alias("drift"),
    )
