"""A bigram language model whose counts live in a log-frequency Bloom filter.

Counts of words and word pairs are put on a logarithmic scale, and an n-gram of
level j is entered in the filter once for each level from 1 to j.  Asking for
level after level until one is missing gives the level back.  The filter grows
with the n-grams, at a fixed number of bits for each entry.  It is sent to every
executor in groups of slices of bounded size; the levels that all groups find in
a text then score it as a whole.

Counting is spread by hash: each task counts its own texts, and slices of the
hash space are then summed and turned into their part of the filter side by
side.  Words are also counted exactly, for a score by plain word frequencies
that the model can be held against.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import (
    hashed_windows,
    id_remainder,
    mixed,
    read_table,
    stored,
    text_groups,
    text_parts,
    utf8_values,
    word_hashes,
)

LEVEL_BASE = 2.0  # ratio of the counts of neighbouring levels
LEVELS = 62
PROBES = 4
BITS_PER_ENTRY = 12
SENT_AT_ONCE = 2**28  # bytes of the filter, give or take a slice
SHARES = (0.0, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 0.95)  # how far pairs can be trusted
COUNTED_AT_ONCE = 4_000_000
FREQUENT = 2**21  # words at least this rare a share of all tokens are sent to every executor
FOLDS, HELD_OUT = 7, 2
Measure = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]


def _level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _level_counts() -> np.ndarray:
    """The mean of the whole numbers on each level; 0 for level 0."""
    ends = np.ceil(LEVEL_BASE ** np.arange(LEVELS) - 1e-9)
    return np.concatenate(([0.0], (ends[:-1] + np.maximum(ends[1:] - 1, ends[:-1])) / 2))


def _seeds(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of n-grams at a level, from which all positions follow."""
    a = mixed(keys + np.uint64(0x9E3779B97F4A7C15 * level % 2**64))
    return a, (a >> np.uint64(21)) | (a << np.uint64(43)) | np.uint64(1)


def _position(a: np.ndarray, b: np.ndarray, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    return (((a + b * np.uint64(probe)) >> np.uint64(32)) * bits) >> np.uint64(32)


def filter_part(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The Bloom filter bytes for n-grams of one slice of the hash space."""
    levels = _level(counts)
    bits = max(64, BITS_PER_ENTRY * int(levels.sum()) // 8 * 8)
    flags = np.zeros(bits, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        a, b = _seeds(keys[levels >= level], level)
        for probe in range(PROBES):
            flags[_position(a, b, probe, np.uint64(bits))] = True
    return np.packbits(flags)


@dataclass
class FilterGroup:
    """The filter parts of neighbouring slices, one after the other."""

    data: np.ndarray
    starts: np.ndarray  # first byte of each slice's part
    bits: np.ndarray
    first: int  # number of the first slice
    slices: int  # of the whole filter

    def _held(self, a: np.ndarray, b: np.ndarray, probe: int, start: np.ndarray, bits: np.ndarray) -> np.ndarray:
        at = _position(a, b, probe, bits)
        byte = self.data[start + (at >> np.uint64(3)).astype(np.int64)]
        return (byte << (at & np.uint64(7)).astype(np.uint8)) & 128 != 0

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels of the counts of n-grams of these slices, by repeated membership probes."""
        keys, inverse = np.unique(keys, return_inverse=True)
        levels = np.zeros(len(keys), np.int64)
        part = slice_of(keys, self.slices) - self.first
        alive, start, bits, level = np.arange(len(keys)), self.starts[part], self.bits[part].astype(np.uint64), 1
        while len(alive) and level < LEVELS:
            a, b = _seeds(keys[alive], level)
            held = self._held(a, b, 0, start, bits)  # most n-grams that are missing fail here
            alive, start, bits, a, b = (x[held] for x in (alive, start, bits, a, b))
            held = np.logical_and.reduce([self._held(a, b, probe, start, bits) for probe in range(1, PROBES)])
            alive, start, bits = alive[held], start[held], bits[held]
            levels[alive] = level
            level += 1
        return levels[inverse]


@dataclass
class LanguageModel:
    """How the filter is cut, and what smoothing needs."""

    bits: np.ndarray  # size of each slice's part
    groups: np.ndarray  # first slice of each group
    tokens: int
    types: int
    shares: np.ndarray  # by level of the word before: how far its pairs are trusted

    def estimates(self, levels: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token of whole texts: its frequency, its share after the one before, and that one's level.

        ``levels`` are those of ``_grams``.  ``own`` is 1 if the tokens are among
        those counted; each is then judged by the others.
        """
        words, pairs = np.maximum(_level_counts()[levels] - own, 0).reshape(-1, 2).T
        before = np.maximum(np.roll(words, 1), pairs)  # an end mark stands before the first token, as at the end
        level = np.where(before > 0, _level(np.maximum(before, 1)), 0)
        return (words + 1) / (self.tokens + self.types + 1), pairs / np.maximum(before, 1), level

    def log10(self, levels: np.ndarray) -> np.ndarray:
        """Log10 probability of each token after the one before it."""
        alone, after, level = self.estimates(levels)
        share = self.shares[level]
        return np.log10(share * after + (1 - share) * alone)

    def group_of(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.groups, slice_of(keys, len(self.bits)), "right") - 1

    def joined(self, keys: np.ndarray, found: list[list[bytes]]) -> np.ndarray:
        """The levels of ``keys`` from those that each group found, text by text."""
        group = self.group_of(keys)
        levels = np.zeros(len(keys), np.uint8)
        for number, parts in enumerate(zip(*found)):
            levels[group == number] = np.frombuffer(b"".join(parts), np.uint8)
        return levels


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token and of its pair with the one before, in turns; the tokens; where each text starts and ends."""
    tokens, ends = word_hashes(texts)
    return np.stack((tokens[1:], hashed_windows(tokens, 2)), 1).ravel(), tokens[1:], ends


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, (np.zeros(0, np.uint64), np.zeros(0, np.uint32))))
    if not len(keys):
        return keys, counts.astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _count(docs: DataFrame, slices: int) -> DataFrame:
    """Counts of words and pairs by slice of the hash space, packed; several rows per slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            for width, grams in ((1, [h[1:] for h in held]), (2, [hashed_windows(h, 2) for h in held])):
                keys, counts = np.unique(np.concatenate(grams), return_counts=True)
                ends = np.searchsorted(slice_of(keys, slices), np.arange(slices + 1))
                spans = list(zip(ends[:-1], ends[1:]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(slices), pa.int32()), pa.array([width] * slices, pa.int32()),
                    pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
                ], ["slice", "width", "keys", "counts"])

        for _, texts in text_groups(batches):
            held.append(word_hashes(texts)[0])
            size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield from packed()
                held, size = [], 0
        if held:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(count, "slice int, width int, keys binary, counts binary")


def _sum_slices(counted: DataFrame, slices: int) -> DataFrame:
    """For each slice its filter part, its exact word counts (packed) and their totals."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for number, width, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32)
                held.setdefault((number, width), []).append(part)
        for number in sorted({n for n, _ in held}):
            words, pairs = (_summed(held.pop((number, width), [])) for width in (1, 2))
            both = [np.concatenate(x) for x in zip(words, pairs)]
            part = filter_part(*both)
            row = (number, part.tobytes(), words[0].tobytes(), words[1].tobytes(), int(words[1].sum()), len(words[0]))
            types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
            names = ["slice", "filter", "words", "counts", "tokens", "types"]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

    return counted.repartition(max(1, slices // 8), "slice").mapInArrow(
        merge, "slice int, filter binary, words binary, counts binary, tokens long, types long"
    )


def _group(filters: DataFrame, model: LanguageModel, number: int) -> FilterGroup:
    first, end = [*model.groups.tolist(), len(model.bits)][number : number + 2]
    bits = model.bits[first:end]
    ends = np.cumsum(bits // 8)
    starts, data = ends - bits // 8, np.zeros(ends[-1], np.uint8)
    for row in filters.where(F.col("slice").between(first, end - 1)).toLocalIterator():  # about SENT_AT_ONCE
        part = np.frombuffer(row.filter, np.uint8)
        data[starts[row.slice - first] :][: len(part)] = part
    return FilterGroup(data, starts, bits, first, len(model.bits))


def _measured(docs: DataFrame, model: LanguageModel, filters: DataFrame, measure: Measure, schema: str) -> DataFrame:
    """What ``measure`` makes of groups of texts: of their ids, tokens, ends and levels.

    A filter of one group is probed where the texts are measured.  Otherwise
    each group finds its part of the levels in a pass of its own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    context = docs.sparkSession.sparkContext
    if len(model.groups) == 1:
        whole = context.broadcast(_group(filters, model, 0))

        def probe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, texts in text_groups(batches):
                keys, tokens, ends = _grams(texts)
                yield measure(ids, tokens, ends, whole.value.levels(keys))

        return docs.mapInArrow(probe_all, schema)

    def probe(number: int) -> DataFrame:
        shared = context.broadcast(_group(filters, model, number))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_groups(batches):
                keys, _, ends = _grams(texts)
                own = np.flatnonzero(model.group_of(keys) == number)
                levels = shared.value.levels(keys[own]).astype(np.uint8)
                cuts = np.searchsorted(own, 2 * ends)
                found = [levels[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([rows, pa.array(found, pa.binary())], ["row", "levels"])

        found = rows.select("row", "text").mapInArrow(find, "row long, levels binary")
        found = stored(found.withColumn("group", F.lit(number)), "text-levels")
        shared.destroy()  # room for the next group
        return found

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in filter(len, text_parts(batches)):
            keys, tokens, ends = _grams(utf8_values(part.column(1)))
            yield measure(part.column(0), tokens, ends, model.joined(keys, part.column(2).to_pylist()))

    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "probed-texts")
    found = reduce(DataFrame.unionByName, map(probe, range(len(model.groups)))).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("group", "levels")))["levels"].alias("found")
    )
    return rows.join(found, "row").select("doc_id", "text", "found").mapInArrow(join, schema)


def _trust(docs: DataFrame, model: LanguageModel, filters: DataFrame) -> np.ndarray:
    """For each level of the word before, the share that makes the counted texts likeliest.

    Every token is left out of the counts that judge it.
    """

    def compare(ids: pa.Array, tokens: np.ndarray, ends: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        alone, after, level = model.estimates(levels, own=1)
        sums = np.stack([
            np.bincount(level, np.log10(share * after + (1 - share) * alone), LEVELS + 1) for share in SHARES
        ], 1)
        found = np.flatnonzero(sums.any(1))
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(sums[found].tolist(), pa.list_(pa.float64()))], ["level", "sums"]
        )

    columns = [F.sum(F.col("sums")[i]) for i in range(len(SHARES))]
    rows = _measured(docs, model, filters, compare, "level int, sums array<double>").groupBy("level").agg(*columns)
    shares = np.zeros(LEVELS + 1)
    for level, *sums in rows.collect():  # one row per level
        shares[level] = SHARES[int(np.argmax(sums))] if level else 0.0
    return shares


def fit(docs: DataFrame) -> tuple[LanguageModel, DataFrame, DataFrame]:
    """The model of all texts of ``docs``, its filter by slice, and the exact count ``n`` of each word's ``hash``."""
    slices = 8 * max(4, docs.rdd.getNumPartitions())
    parts = stored(_sum_slices(_count(docs, slices), slices), "language-model")
    filters, bits = parts.select("slice", "filter"), np.full(slices, 64)
    for number, size in filters.select("slice", F.octet_length("filter")).collect():  # one row per slice
        bits[number] = 8 * size
    groups = np.flatnonzero(np.diff(np.cumsum(bits // 8) // SENT_AT_ONCE, prepend=-1))
    totals = parts.agg(F.sum("tokens"), F.sum("types")).first()
    model = LanguageModel(bits, groups, totals[0] or 0, totals[1] or 0, np.zeros(LEVELS + 1))
    model.shares = _trust(docs, model, filters)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(x, np.int64)) for x in (words, counts)], ["hash", "n"]
                )

    return model, filters, parts.select("words", "counts").mapInArrow(unpack, "hash long, n long")


def score(docs: DataFrame, model: LanguageModel, filters: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Scores of each row's whole text; a null text is an empty one and has an end mark only.

    ``score`` is the model's log10 probability of the text.  ``base_score`` is
    that of the add-one estimate from exact word counts, and ``n_known`` counts
    tokens found in them.  Words frequent enough, at most ``FREQUENT`` of them,
    are looked up where the text is; the others by a join.
    """
    frequent = word_counts.where(F.col("n") * FREQUENT >= model.tokens).toArrow()
    keys = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], frequent["n"].to_numpy()[order]))

    def measure(ids: pa.Array, words: np.ndarray, ends: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        known, counts = shared.value
        starts, sizes = ends[:-1], np.diff(ends)
        at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
        found = known[at] == words if len(known) else np.zeros(len(words), bool)
        base = np.where(found, np.log10(counts[at] + 1.0), 0.0) if len(known) else np.zeros(len(words))
        left = np.add.reduceat(~found, starts, dtype=np.int64)
        rare = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(left))), pa.int32()), pa.array(words[~found].view(np.int64))
        )
        return pa.RecordBatch.from_arrays([
            ids, pa.array(sizes, pa.int64()), pa.array(sizes - left, pa.int64()),
            pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(model.log10(levels), starts)), rare,
        ], ["doc_id", "n_tokens", "known", "base", "score", "rare"])

    measured = stored(
        _measured(
            docs, model, filters, measure,
            "doc_id long, n_tokens long, known long, base double, score double, rare array<long>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "text-scores",
    )
    rare = (
        measured.select("row", F.explode("rare").alias("hash"))
        .join(word_counts.where(F.col("n") * FREQUENT < model.tokens), "hash")
        .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("sum"))
    )
    spread = F.log10(F.lit(float(model.tokens + model.types + 1)))
    return measured.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("sum", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every text of ``documents`` with a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT
    return score(docs, *fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
