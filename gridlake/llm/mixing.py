"""Mixes sources of documents to target weights.

Each source gets a share of a word budget in proportion to its weight, but at
most ``max_epochs`` times its own size; what is cut off is shared again among
the others until no source is above its limit.  A target is then met by
repeating every document of the source a whole number of times and adding one
more copy of a seeded part of them.

That part is chosen so that its size comes close to what is missing.  Large
documents (at most ``1 / LARGE`` of them per source, by their definition) are
taken or left in order of size, carrying the error on; the remainder is filled
with the small ones in order of a seeded hash, up to a threshold.  All
decisions are functions of a row's own columns and its source's thresholds, so
no document is moved between machines and repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import read_table, stored, text_parts, utf8_values, words

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_EPOCHS = 2.0
SEED = 17
LARGE = 0.001  # share of its source from which a document is large
BROADCAST_SOURCES = 1_000
DRAW_BITS = 62


def text_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the text (0 for a null one)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 2):
            sizes = pa.array([len(t.split()) for t in utf8_values(batch.column(2))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], ["doc_id", "source", "size"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(count, "doc_id long, source string, size long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source.

    Sources take the ``weights`` in turn, in code-point order with null last.
    ``budget`` is the mix's size as a multiple of all sizes; if even
    ``max_epochs`` of everything is less, every source stops at its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs))),
        "mix-sources",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight
    while True:
        clamped = F.col("limit") <= F.col("weight") * level
        state = sources.agg(
            F.coalesce(F.sum(F.when(clamped, F.col("limit"))), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0)).alias("free"),
        ).first()
        if not state["free"]:
            break
        higher = (total * budget - state["used"]) / state["free"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _draw(seed: int) -> Column:
    """A number that is even over 62 bits and depends on the document's id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - DRAW_BITS)


def _take_large(rows: pd.DataFrame) -> pd.DataFrame:
    """Takes large documents of one source, largest first, as long as they fit the running share."""
    missing, taken = 0.0, []
    rows = rows.sort_values(["size", "draw"], ascending=[False, True])
    for size, draw, share in zip(rows["size"], rows["draw"], rows["share"]):
        missing += size * share
        if missing >= size / 2:
            missing -= size
            taken.append(draw)
    return pd.DataFrame({
        "source": [rows["source"].iloc[0]], "large_taken": [taken], "large_words": [float(rows["size"][rows["draw"].isin(taken)].sum())],
    })


def thresholds(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """What decides the copies of each source's documents; one row per source.

    ``whole`` copies of all; one more of the large documents whose draw is in
    ``large_taken`` and of the small ones whose draw is at most ``last_draw``.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(
        targets.withColumn("whole", F.floor(ratio + 1e-12).cast("long"))
        .withColumn("share", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("large_from", F.greatest(F.col("source_size") * LARGE, F.lit(1.0))),
        "mix-plan",
    )
    rows = _with_source(sizes.where("size > 0"), plan).withColumn("draw", _draw(seed))
    large = (
        rows.where("size >= large_from").select("source", "size", "draw", "share")
        .groupBy("source").applyInPandas(_take_large, "source string, large_taken array<long>, large_words double")
    )
    goals = stored(
        plan.alias("p").join(large.alias("l"), F.expr("p.source <=> l.source"), "left").select(
            "p.*", F.coalesce("large_taken", F.array().cast("array<long>")).alias("large_taken"),
            (F.col("share") * F.col("source_size") - F.coalesce("large_words", F.lit(0.0))).alias("goal"),
        ),
        "mix-goals",
    )
    # Half of the draw's bits that tell all documents apart find the bin in which a source's goal is
    # reached; only the documents of that bin are put in order.
    n_bits = max(4, sizes.count().bit_length() // 2)
    small = _with_source(sizes.where("size > 0"), goals).where("size < large_from").select(
        "source", "size", "goal", _draw(seed).alias("draw")
    ).withColumn("bin", F.shiftright("draw", DRAW_BITS - n_bits))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bin")) - F.col("words")
    bins = small.groupBy("source", "goal", "bin").agg(F.sum("size").alias("words")).withColumn("before", before)
    reached = stored(
        bins.where("before < goal").groupBy("source").agg(
            F.max("bin").alias("bin"), F.max_by("before", "bin").alias("before")
        ),
        "mix-bins",
    )
    in_bin = (
        small.alias("s").join(F.broadcast(reached).alias("r") if _few(reached) else reached.alias("r"),
                              F.expr("s.source <=> r.source AND s.bin = r.bin"))
        .select("s.source", "size", "goal", "draw", "before")
    )
    middle = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size") / 2
    ends = in_bin.withColumn("middle", middle).groupBy("source").agg(
        F.max(F.when(F.col("middle") <= F.col("goal"), F.col("draw"))).alias("in_bin")
    )
    ends = reached.alias("r").join(ends.alias("e"), F.expr("r.source <=> e.source"), "left").select(
        "r.source", F.coalesce("in_bin", F.shiftleft("bin", DRAW_BITS - n_bits) - 1).alias("last_draw")
    )
    return stored(
        goals.alias("g").join(ends.alias("e"), F.expr("g.source <=> e.source"), "left").select(
            "g.source", "source_size", "target", "whole", "large_from", "large_taken",
            F.coalesce("last_draw", F.lit(-1)).alias("last_draw"),
        ),
        "mix-thresholds",
    )


def _few(sources: DataFrame) -> bool:
    """Whether a table of one row per source is small enough for every executor."""
    return sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    other = (F.broadcast(sources) if _few(sources) else sources).alias("o")
    columns = [F.col(f"o.{c}") for c in sources.columns if c != "source"]
    return rows.alias("d").join(other, F.expr("d.source <=> o.source")).select("d.*", *columns)


def copies(size: Column, seed: int = SEED) -> Column:
    """How often a document is taken, from its size and its source's thresholds."""
    draw = _draw(seed)
    more = F.when(size >= F.col("large_from"), F.array_contains("large_taken", draw)).otherwise(draw <= F.col("last_draw"))
    return F.when(size > 0, F.col("whole") + more.cast("long")).otherwise(0)


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """All columns of ``docs``, each document as often as the mix takes it.

    Documents without words are left out; a null source is a source.  The
    result does not depend on how the rows are spread over files or machines.
    """
    sizes = stored(text_sizes(docs), "mix-sizes")
    limits = thresholds(sizes, source_targets(sizes), seed)
    held = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"), F.size(words("text")).alias("size"),
    )
    taken = _with_source(held, limits).withColumn("n", copies(F.col("size"), seed).cast("int"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("n")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every row of ``documents``."""
    sizes = stored(text_sizes(read_table(spark, folder, "documents")), "mix-sizes")
    limits = thresholds(sizes, source_targets(sizes))
    return _with_source(sizes, limits).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("size"))).alias("taken")
    )
