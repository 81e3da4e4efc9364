"""Finds documents with equal texts, shuffling only rows that may have an equal.

The first pass over the text hashes fills a Bloom filter whose cells tell "never",
"once" and "more than once" apart.  Tasks fill their own cells, which are then put
together slice by slice.  The second pass looks each hash up: if one of its cells
was met only once, no other row has this text, and the row passes straight through.
The others are grouped by the SHA-256 digest of their text, so a false alarm of the
filter costs a little shuffling and never changes a result.

The filter has ``CELLS_PER_ROW`` cells per row up to ``MAX_CELLS`` (one bit each for
the workers).  In a corpus too large for it more rows take the way through the
shuffle, at about 40 bytes each, never with their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import ascii_lower, mixed, read_table, stored

CELLS_PER_ROW = 16
PROBES = 3
SLICE = 1 << 20  # cells that are put together at a time
MAX_CELLS = 1 << 29  # 64 MB of bits
TASK_ROWS = 1 << 20  # rows whose cells a task gathers before it passes them on


def probed_cells(hashes: pa.Array, cells: int) -> np.ndarray:
    """The ``PROBES`` different cells of each hash; ``cells`` is a power of two."""
    first = mixed(hashes.to_numpy(zero_copy_only=False).view(np.uint64))[:, None]
    step = mixed(first) | np.uint64(1)
    return (first + step * np.arange(PROBES, dtype=np.uint64)) & np.uint64(cells - 1)


def _slices(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Two bits per cell (met at all, met again), for each slice that has some."""
    found, times = np.unique(cells, return_counts=True)
    cuts = np.flatnonzero(np.diff(found // SLICE)) + 1
    for part, again in zip(np.split(found, cuts), np.split(times > 1, cuts)):
        if len(part):
            bits = np.zeros((2, SLICE), bool)
            bits[0, part % SLICE], bits[1, part % SLICE] = True, again
            packed = zlib.compress(np.packbits(bits, axis=1).tobytes(), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[0]) // SLICE], pa.int32()), pa.array([packed], pa.binary())], ["slice", "bits"]
            )


def repeated_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """One bit per cell: whether the hashes (first column) met it more than once."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            waiting.append(probed_cells(batch.column(0), cells).ravel())
            rows += len(batch)
            if rows >= TASK_ROWS:
                yield from _slices(np.concatenate(waiting))
                waiting, rows = [np.zeros(0, np.uint64)], 0
        yield from _slices(np.concatenate(waiting))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(number: int, again: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([again.tobytes()], pa.binary())], ["slice", "bits"]
            )

        current, seen, again = None, None, None
        for batch in batches:
            for number, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if number != current:
                    if current is not None:
                        yield row(current, again)
                    current, seen, again = number, *np.zeros((2, SLICE // 8), np.uint8)
                here, here_again = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(2, -1)
                again |= here_again | (seen & here)
                seen |= here
        if current is not None:
            yield row(current, again)

    schema = "slice int, bits binary"
    parts = hashes.mapInArrow(fill, schema).repartition("slice").sortWithinPartitions("slice")
    bits = np.zeros((cells // SLICE, SLICE // 8), np.uint8)
    for number, again in parts.mapInArrow(put_together, schema).collect():  # MAX_CELLS bits at most
        bits[number] = np.frombuffer(again, np.uint8)
    return bits.ravel()


def may_repeat(hashes: DataFrame, hash_column: Column) -> Column:
    """Whether ``hash_column`` may be met more than once in ``hashes``; false only if it surely is not."""
    wanted = max(SLICE, CELLS_PER_ROW * hashes.count())
    cells = min(MAX_CELLS, 1 << (wanted - 1).bit_length())
    shared = hashes.sparkSession.sparkContext.broadcast(repeated_cells(hashes, cells))

    def look_up(values: pa.Array) -> pa.Array:
        at = probed_cells(values, cells)
        hits = shared.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1
        return pa.array(hits.all(1))

    return F.arrow_udf(look_up, "boolean")(hash_column)


def normal_text() -> Column:
    """The text with A-Z lower-cased; a null one is empty."""
    return ascii_lower(F.coalesce(F.col("text"), F.lit("")))


def equal_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    counts as an empty one.  ``keep_id`` is the largest id of the equal texts.
    Rows that repeat both id and text stay or go together, and each counts in
    ``group_size``.  A null id ranks below all others.  Other columns are not read.
    """
    rows = stored(
        docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(normal_text(), 256)).alias("digest")), "text-digests"
    )
    short = F.xxhash64("digest")
    marked = rows.withColumn("suspect", may_repeat(rows.select(short), short))
    suspects = stored(marked.where("suspect").select("doc_id", "digest"), "suspects")
    groups = stored(
        suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "equal-texts",
    )
    alone = marked.where(~F.col("suspect")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    grouped = suspects.join(groups, "digest", "left").select(
        "doc_id", "digest", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
    return alone.unionAll(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, one row for each different text.

    Of equal texts (as in ``equal_texts``) a row with the largest id stays.
    """
    short = F.xxhash64(normal_text())
    marked = docs.select(F.struct(*docs.columns).alias("row"), may_repeat(docs.select(short), short).alias("suspect"))
    text = ascii_lower(F.coalesce(F.col("row.text"), F.lit("")))
    best = Window.partitionBy("digest").orderBy(F.col("row.doc_id").desc_nulls_last(), "row.text")
    one = (
        marked.where("suspect").select("row", F.sha2(text, 256).alias("digest"))
        .withColumn("place", F.row_number().over(best)).where("place = 1").select("row")
    )
    return marked.where(~F.col("suspect")).select("row").unionAll(one).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``, the row that stays of those with an equal text."""
    found = equal_texts(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
