"""Compresses vectors to one code per part, with codebooks made by k-means on whole numbers.

Vectors are cut into parts, and each part takes the number of its closest
codebook entry.  Every round moves the entries to the means of their parts and
assigns the parts again.  Most parts keep their entry, and adaptive bounds show
which: beside each part stand its closest entries in order, a lower bound of the
distance to each of them, and one outer bound for all others.  When entries have
moved, the bounds shrink by as much.  A part whose own entry is closer than every
bound stays there without further work.  For the others, distances are worked out
in whole numbers, to the listed entries or, past the outer bound, to all of them.

How many entries are listed adapts to how far down the lists the last parts had to
look.  Each round writes its rows and the sums of its tasks as one table, so a lost
executor costs only its own tasks, and only the sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import read_table, stored

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LARGEST = 1 << 24  # components stay below it, so that squared distances are exact
STEPS = 16  # bounds are whole sixteenths, rounded down
NO_OTHERS = np.iinfo(np.int32).max  # outer bound where all entries are listed
FIRST_LISTED = 8  # entries listed beside the closest, at first
ENOUGH = 0.9  # share of parts whose search should end within the list
ROWS = 2_048  # vectors that are handled together


@dataclass
class Codebooks:
    """``entries`` by part, number and position; ``moved`` is how far each came since the last round."""

    entries: np.ndarray
    moved: np.ndarray | None = None

    def moved_to(self, entries: np.ndarray) -> Codebooks:
        way = np.sqrt(((entries - self.entries) ** 2).sum(2)) * STEPS
        return Codebooks(entries, np.ceil(way).astype(np.int64))


def _rounded(squares: np.ndarray) -> np.ndarray:
    return np.minimum(np.floor(np.sqrt(squares) * STEPS), NO_OTHERS - 1).astype(np.int64)


def searched(parts: np.ndarray, book: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``listed`` + 1 closest entries of each part, and the bounds of all but the closest and of the rest."""
    squares = ((parts[:, None] - book) ** 2).sum(2)
    order = np.argsort(squares, 1, kind="stable")[:, : listed + 2]
    bounds = _rounded(np.take_along_axis(squares, order, 1)[:, 1:])
    if order.shape[1] < listed + 2:
        bounds = np.column_stack([bounds, np.full(len(parts), NO_OTHERS)])
    return order[:, : listed + 1], bounds


def reassigned(
    parts: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``near`` and ``bounds`` after the entries moved, and how many bounds each part's own entry reached."""
    outer = np.where(bounds[:, -1:] == NO_OTHERS, NO_OTHERS, bounds[:, -1:] - moved.max())
    bounds = np.column_stack([bounds[:, :-1] - moved[near[:, 1:]], outer])
    bounds = np.minimum.accumulate(np.maximum(bounds, 0)[:, ::-1], 1)[:, ::-1]
    own = ((parts - book[near[:, 0]]) ** 2).sum(1)
    reached = (bounds <= _rounded(own)[:, None]).sum(1)
    near = near.copy()
    some = np.flatnonzero((reached > 0) & (reached < bounds.shape[1]))
    if len(some):
        squares = ((parts[some, None] - book[near[some]]) ** 2).sum(2)
        order = np.lexsort((near[some], squares))
        near[some] = np.take_along_axis(near[some], order, 1)
        exact = np.column_stack([_rounded(np.take_along_axis(squares, order, 1)[:, 1:]), bounds[some, -1]])
        bounds[some] = np.minimum.accumulate(exact[:, ::-1], 1)[:, ::-1]
    far = np.flatnonzero(reached == bounds.shape[1])
    if len(far):
        near[far], bounds[far] = searched(parts[far], book, near.shape[1] - 1)
    return near, bounds, reached


def _matrix(column: pa.Array, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The lists of ``rows``, all of one length, as a matrix of whole numbers."""
    starts = (np.cumsum(lengths) - lengths)[rows]
    return column.flatten().to_numpy()[starts[:, None] + np.arange(lengths[rows[0]])].astype(np.int64)


def _lists(matrix: np.ndarray) -> pa.Array:
    flat = pa.array(matrix.reshape(-1), pa.int32())
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].size, flat)


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray | None]]:
    """Slices of a batch whose rows list equally many entries: rows, vectors and lists."""
    lists = pc.fill_null(pc.list_value_length(batch["near"]), 0).to_numpy()
    sizes = pc.list_value_length(batch["vector"]).to_numpy()
    for length in np.unique(lists):
        at = np.flatnonzero(lists == length)
        for first in range(0, len(at), ROWS):
            rows = at[first : first + ROWS]
            state = [_matrix(batch[c], rows, lists) for c in ("near", "bounds")] if length else None
            yield batch.take(pa.array(rows)), _matrix(batch["vector"], rows, sizes), state


def assigned(rows: DataFrame, books: Codebooks, last: bool) -> DataFrame:
    """``rows`` with the closest entries of their parts under ``books``.

    Unless it is the ``last`` round, each task adds a row that has only
    ``sums``: of each entry's parts, position by position, and their number.
    """
    count, entries, width = books.entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, entries, width + 1), np.int64)
        listed = min(FIRST_LISTED, entries - 1)
        schema = None
        for batch in batches:
            for rows, vectors, state in _groups(batch):
                parts = vectors.reshape(len(rows), count, width)
                if state is not None:
                    state = [s.reshape(len(rows), count, -1) for s in state]
                near, bounds, reached = [], [], []
                for p in range(count):
                    if state is None:
                        found = searched(parts[:, p], books.entries[p], listed)
                    else:
                        *found, depth = reassigned(
                            parts[:, p], books.entries[p], books.moved[p], state[0][:, p], state[1][:, p]
                        )
                        reached.append(depth)
                    near.append(found[0])
                    bounds.append(found[1])
                    np.add.at(sums[p], found[0][:, 0], np.column_stack([parts[:, p], np.ones(len(rows), np.int64)]))
                near, bounds = np.stack(near, 1), np.stack(bounds, 1)
                own = books.entries[np.arange(count), near[:, :, 0]]
                if reached:
                    listed = int(min(near.shape[2] - 1, max(1, np.quantile(np.concatenate(reached), ENOUGH))))
                kept = slice(0, 1 if last else listed + 1)
                out = pa.RecordBatch.from_arrays([
                    rows["row"], rows["vector"], _lists(near[:, :, kept]), _lists(bounds[:, :, kept]),
                    pa.array(((parts - own) ** 2).sum((1, 2)), pa.int64()), pa.nulls(len(rows), pa.list_(pa.int64())),
                ], ["row", "vector", "near", "bounds", "error", "sums"])
                schema = out.schema
                yield out
        if schema is not None and not last:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, f.type) for f in schema][:-1] + [pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))],
                schema.names,
            )

    row = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "vector", "near", "bounds").mapInArrow(
        assign, f"row {row}, vector array<int>, near array<int>, bounds array<int>, error long, sums array<long>"
    )


def next_codebooks(books: Codebooks, round_: DataFrame) -> Codebooks:
    """Moves each entry to the mean of its parts, rounded down; an entry without parts stays."""
    sums = round_.where("sums is not null").select(F.posexplode("sums").alias("at", "sum"))
    totals = np.zeros(books.entries[..., 0].size * (books.entries.shape[2] + 1), object)
    for at, total in sums.groupBy("at").agg(F.sum(F.col("sum").cast("decimal(38,0)"))).collect():  # one row per component
        totals[at] = int(total)
    totals = totals.reshape(*books.entries.shape[:2], -1)
    counts = totals[..., -1:]
    means = totals[..., :-1] // np.where(counts == 0, 1, counts)
    return books.moved_to(np.where(counts == 0, books.entries, means).astype(np.int64))


def whole_parts(embedding: Column) -> Column:
    """Each component times ``SCALE``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows of ``vectors``, and the codebooks by part, entry and position.

    The table has ``row`` (all columns of ``vectors``), ``codes`` (an entry number
    per part) and ``error`` (the squared distances to these entries, summed).
    Codebooks start from the vectors with the smallest ``vec_id``, null ids last.
    Equally close entries go by number.  Vectors take no part if they are null,
    hold a null or non-finite component or one of 65,536 or more, or have another
    length than the first one, which must be a multiple of ``parts``.  Without any
    vector both results are empty.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE))
    usable = vectors.where(F.coalesce(fits, F.lit(False)) & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    whole = usable.select(F.struct(*vectors.columns).alias("row"), whole_parts(F.col("embedding")).alias("vector"))
    first = whole.orderBy(F.col("row.vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        none = F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")
        return whole.select("row", *none), np.zeros((parts, 0, 0), np.int64)
    size = len(first[0].vector)
    start = np.array([v.vector for v in first if len(v.vector) == size], np.int64)
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    unlisted = [F.lit(None).cast("array<int>").alias(c) for c in ("near", "bounds")]
    state = whole.where(F.size("vector") == size).select("row", "vector", *unlisted)
    for _ in range(rounds):
        done = stored(assigned(state, books, last=False), "vector-round")
        books = next_codebooks(books, done)
        state = done.where("sums is null")
    final = assigned(state, books, last=True)
    return final.select("row", F.col("near").alias("codes"), "error"), books.entries


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector of ``embeddings``, its error, and the error of all vectors of its label."""
    rows, books = compress(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    codes = stored(
        rows.select("row.vec_id", F.col("row.label").alias("label"), F.array_join(digits, "").alias("code"), "error"), "codes"
    )
    labels = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    text = F.lit(",".join(map(str, books.ravel().tolist())))
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error", F.sha2(text, 256).alias("codebooks_sha256")
    )
