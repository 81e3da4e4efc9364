"""Cuts a corpus into shards of nearly equal bytes, keeping equal texts together.

Texts are ordered by their hash and gathered in ``BINS`` bins, so all copies of
a text lie in one bin.  Bins are the ordered atomic groups of a minimax
contiguous partition: a binary search finds the smallest shard capacity for
which filling shards greedily needs no more than the wanted number.  A second
one finds the largest size that every shard can have at least under that
capacity, so that a large group of equal texts does not leave other shards
empty.  Only the size of each bin, a fixed number of integers, reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import read_table, stored

SHARDS = 24
BINS = 65_536
ROW_OVERHEAD = 8  # bytes that a row takes besides its text
CELLS = 1_024  # parts of a shard whose rows are numbered side by side


def cut_points(sizes: list[int], parts: int) -> list[int]:
    """Ends of ``parts`` contiguous runs of ``sizes``; the last end is ``len(sizes)``.

    The largest sum of a run is as small as it can be, and under that the
    smallest is as large as it can be.  Runs are empty only where there are
    fewer sizes above 0 than runs; these come last.
    """
    used = min(parts, int(np.count_nonzero(sizes)))
    totals = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))

    def fits(capacity: int) -> bool:
        end = 0
        for _ in range(used):
            end = np.searchsorted(totals, totals[end] + capacity, "right") - 1
        return end == len(sizes)

    low, high = max(sizes, default=0), int(totals[-1])
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    first = np.searchsorted(totals, totals - low)  # for each end of a run, where it can start at the earliest

    def reached(least: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Where 0, 1, ... runs of at least this sum can end, and the end of the possible starts for each end."""
        last = np.maximum(first, np.searchsorted(totals, totals - least, "right"))
        ends = [np.arange(len(totals)) == 0]
        for _ in range(used):
            before = np.concatenate(([0], np.cumsum(ends[-1])))
            ends.append(before[last] > before[first])
        return ends, last

    least, most = min(1, used), int(totals[-1]) // max(1, used)
    while least < most:
        middle = (least + most + 1) // 2
        if reached(middle)[0][-1][-1]:
            least = middle
        else:
            most = middle - 1
    ends, last = reached(least)
    cuts = [len(sizes)]
    for left in range(used - 1, 0, -1):
        end = cuts[-1]
        starts = first[end] + np.flatnonzero(ends[left][first[end] : last[end]])
        cuts.append(int(starts[np.argmin(np.abs(totals[starts] - totals[end] * left / (left + 1)))]))
    return cuts[::-1] + [len(sizes)] * (parts - len(cuts))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    A null text counts as an empty one.  Shards differ in bytes by about one
    bin, a 65,536th of the corpus.  A group of equal texts larger than an even
    share has a shard of its size, and the others share the rest about evenly.
    Slots number each shard's rows from 0 without a gap, in an order that
    depends on ids and texts only; rows repeated in full are interchangeable.
    Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(BINS)).cast("int").alias("bin"),
        ),
        "shard-rows",
    )
    sizes = [0] * BINS
    for b, size in rows.groupBy("bin").agg(F.sum("size")).collect():  # one row per bin, at most BINS
        sizes[b] = size
    ends = F.array(*map(F.lit, cut_points(sizes, shards)[:-1]))
    placed = stored(
        rows.select(
            "doc_id", "size", "text_crc32", F.size(F.filter(ends, lambda end: end <= F.col("bin"))).alias("shard"),
            F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "shard-placed",
    )
    cell = Window.partitionBy("shard").orderBy("cell")
    cells = stored(
        placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "cell", (F.sum("n").over(cell) - F.col("n")).alias("first")),
        "shard-cells",
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(in_cell) - 1)
    return numbered.join(F.broadcast(cells), ["shard", "cell"]).select(  # at most SHARDS * CELLS rows
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every row of ``documents``, under the law that sizes are near equal."""
    return shard(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
