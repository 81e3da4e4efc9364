"""Shared parts: table access, stored intermediate results and word splitting.

A *word* is a longest run of characters other than space and the control
characters tab to carriage return.  ``bytes.split()`` splits at exactly those
bytes, and they never occur inside a multi-byte UTF-8 character, so whole
texts are split as UTF-8 bytes without decoding them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.sources.lake import storage_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back.

    Later stages then start from files that every executor sees, so a lost
    executor costs only its own tasks, and a result used twice is made once.
    """
    path = f"{storage_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` does the same for pure ASCII, and is much faster.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of a document id written as text; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor, F.lit(0))


def words(text: str) -> Column:
    """The words of a text column as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), WORD_GAP), lambda w: w != "")


def utf8_values(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null is empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_GAPS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
TEXT_END = b"\xff"  # never in UTF-8
GROUP_BYTES = 2_000_000
BLOCK_BITS = 20
HASH_BLOCK = 1 << BLOCK_BITS  # bytes whose running sums are held at once


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    out = np.full(HASH_BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` and where each text ends.

    ``lower`` treats A-Z as a-z.
    Before the first text and after each one stands the hash of an end mark;
    the second array holds the indexes of these marks.  A word's hash is a
    polynomial of its bytes, taken from running sums over all texts.  The sums
    are made block by block and kept only at the edges of words, so a very long
    text or word needs no more than a few times its own size.
    """
    mark = b"\n" + TEXT_END + b"\n"
    joined = mark.join([b"", *texts, b""])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    gaps = _GAPS[data]
    edges = np.flatnonzero(gaps[1:] != gaps[:-1]) + 1
    sums = np.empty(len(edges), np.uint64)
    inverse = pow(_STEP, -1, 2**64)
    unshift = np.empty(len(data) // HASH_BLOCK + 1, np.uint64)
    total = 0
    for i, first in enumerate(range(0, len(data), HASH_BLOCK)):
        block = data[first : first + HASH_BLOCK]
        shift = pow(_STEP, first, 2**64)
        unshift[i] = pow(inverse, first, 2**64)
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[block] * _powers(_STEP)[: len(block)])))
        low, high = np.searchsorted(edges, (first, first + HASH_BLOCK))
        sums[low:high] = running[edges[low:high] - first] * np.uint64(shift) + np.uint64(total)
        total = (total + int(running[-1]) * shift) % 2**64
    starts = edges[::2]
    hashes = (sums[1::2] - sums[::2]) * _powers(inverse)[starts & (HASH_BLOCK - 1)] * unshift[starts >> BLOCK_BITS]
    return mixed(hashes), np.flatnonzero(data[starts] == TEXT_END[0])


def text_parts(batches: Iterator[pa.RecordBatch], at: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, cut where the texts in column ``at`` come to about ``GROUP_BYTES``.

    Python workers outlive their tasks, so memory that is free at the end is given back.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        for first, end in zip(cuts, cuts[1:]):
            yield batch.slice(first, end - first)
    pa.default_memory_pool().release_unused()


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """First column and texts (second column) of rows, in groups of about ``GROUP_BYTES``."""
    for part in text_parts(batches):
        if len(part):
            yield part.column(0), utf8_values(part.column(1))


def hashed_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; a shorter text is one run, an empty one none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        out = mixed(out + hashes[i : i + len(out)] + np.uint64(i + 1))
    return out
