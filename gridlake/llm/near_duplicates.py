"""Groups near-duplicate documents by HyperMinHash signatures and exact checks.

A document is the set of its word shingles.  Each of ``REGISTERS`` buckets keeps
the smallest hash that falls into it, as its number of leading zeros and a few
mantissa bits; an empty bucket borrows from a filled one.  Runs of registers
form bands, and documents that agree in a band are candidates.

Documents with equal sets are one class from the start, so copies are never
paired.  Within a band's bucket, all members are first compared with the one
that shares most buckets with others, which connects most groups.  In buckets
that still hold several components, blocks of members are then compared inside
a task, which returns only the links that connect components.  Large buckets
are thinned out first: two members that consist largely of rare shingles can
only be similar if they share one of these, so they meet by that shingle and not
in blocks.  A pair goes through a similarity estimate corrected for chance
collisions, and a link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import hashed_windows, mixed, read_table, stored, text_groups, word_hashes

WORDS = 5
PERCENT = 80
REGISTERS = 128
MANTISSA_BITS = 10
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
BORROWS = 128
MARGIN = 0.2  # five standard errors of the estimate
BLOCK = 256  # members of a bucket that are compared with as many others in one task
RARE = 3  # sets that a rare shingle is in, at most; ``rare_shingles`` can name no more


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The different shingle hashes of each text, sorted; none for a text without words."""
    hashes, ends = word_hashes(texts)
    for first, last in zip(ends[:-1] + 1, ends[1:]):
        yield np.unique(hashed_windows(hashes[first:last], words))


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bucket, the order in which it asks others for a value while it is empty."""
    asked = np.arange(BORROWS * REGISTERS, dtype=np.uint64) + np.uint64(1)
    return (mixed(asked) % np.uint64(REGISTERS)).astype(np.int64).reshape(BORROWS, REGISTERS)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash signature of a set of hashes that is not empty."""
    bucket_bits = REGISTERS.bit_length() - 1
    spread = np.sort(mixed(shingles))
    bucket = (spread >> np.uint64(64 - bucket_bits)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    least = (spread[first] << np.uint64(bucket_bits)) >> np.uint64(bucket_bits)
    mantissa, exponent = np.frexp(least.astype(np.float64) + 1)
    zeros = 64 - bucket_bits + 1 - exponent
    out = np.zeros(REGISTERS, np.uint16)
    filled = np.zeros(REGISTERS, bool)
    out[bucket[first]] = (zeros << MANTISSA_BITS) + ((mantissa * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    filled[bucket[first]] = True
    if not filled.all():
        lenders = _lenders()
        willing = filled[lenders]
        lender = np.where(willing.any(0), lenders[willing.argmax(0), np.arange(REGISTERS)], bucket[first[0]])
        out = np.where(filled, out, out[lender])
    return out


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash per band and document that stands for the band's registers."""
    runs = signatures[:, : BANDS * BAND_ROWS].reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), runs.shape[:2])
    for i in range(BAND_ROWS):
        out = mixed(out + runs[:, :, i])
    return out


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Set size, set fingerprint (two numbers), registers and band hashes of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches):
            sets = list(shingle_sets(texts, words))
            made = np.array([registers(s) if len(s) else np.zeros(REGISTERS, np.uint16) for s in sets])
            columns = [
                [len(s) for s in sets], [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                [int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) if len(s) else 0 for s in sets],
            ]
            bands = pa.FixedSizeListArray.from_arrays(pa.array(band_hashes(made).view(np.int64).ravel()), BANDS)
            yield pa.RecordBatch.from_arrays([
                ids, *(pa.array(c, pa.int64()) for c in columns),
                pa.array([m.tobytes() for m in made], pa.binary()), bands.cast(pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "print_a", "print_b", "registers", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print_a long, print_b long, registers binary, bands array<long>"
    )


def estimated_similarity(mine: np.ndarray, others: np.ndarray, size: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity by the share of equal registers, less what unrelated sets have in common by chance.

    That chance sinks as the sizes of the sets differ.
    """
    chance = 0.17 / 2**MANTISSA_BITS * 4.0 * size * sizes / (size + sizes) ** 2.0
    return ((mine == others).mean(1) - chance) / (1 - chance)


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _estimated(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose registers leave it possible that they are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = estimated_similarity(
                _registers(batch["ra"]), _registers(batch["rb"]), batch["na"].to_numpy(), batch["nb"].to_numpy()
            )
            yield batch.select(["a", "b"]).filter(pa.array(similar >= percent / 100 - MARGIN))

    a, b = (marks.select(F.col("doc_id").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "ra", "rb", "na", "nb").mapInArrow(compare, "a long, b long")


def _links_within(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect different components among members of one bucket.

    A pair that agrees in several bands is left to the first of them.
    """
    ids, component, block = (rows[c].to_numpy() for c in ("doc_id", "component", "block"))
    band, low, high = (rows[c][0].as_py() for c in ("band", "low", "high"))
    bands = np.array(rows["bands"].to_pylist())
    marks = _registers(rows["registers"].combine_chunks())
    sets = rows["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    shingles, number = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    group = np.unique(component, return_inverse=True)[1]
    links = []
    for i in range(len(ids) - 1):
        other = np.flatnonzero((group[i + 1 :] != group[i]) & ((block[i + 1 :] != block[i]) | (low == high))) + i + 1
        other = other[(bands[other] == bands[i]).argmax(1) == band]
        other = other[estimated_similarity(marks[i], marks[other], sizes[i], sizes[other]) >= percent / 100 - MARGIN]
        if len(other):
            mine = np.zeros(len(shingles), bool)
            mine[number[starts[i] : starts[i] + sizes[i]]] = True
            shared = np.add.reduceat(mine[number], starts, dtype=np.int64)[other]
            for j in other[shared * 100 >= (sizes[i] + sizes[other] - shared) * percent]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    links.append((ids[i], ids[j]))
    return pa.table({x: pa.array([link[k] for link in links], pa.int64()) for k, x in enumerate("ab")})


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for each id in ``links`` (a, b).

    Every id takes the smallest label among its neighbours and then its
    label's label, so the rounds grow with the logarithm of a chain's length.
    """
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "link-ends")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                    .select("id", F.least("id", "m").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("m"))
        best = labels.join(near, "id").select("id", "component", F.least("component", "m").alias("new"))
        jump = labels.select(F.col("id").alias("new"), F.col("component").alias("root"))
        moved = stored(best.join(jump, "new").select("id", F.least("new", "root").alias("new"), "component"), "labels")
        labels = moved.select("id", F.col("new").alias("component"))
        if moved.where(F.col("new") != F.col("component")).isEmpty():
            return labels


def confirmed(pairs: DataFrame, marks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are links, first by their registers, then by their full sets."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        _estimated(pairs, marks, percent).join(a, "a").join(b, "b")
        .select("a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb") - shared).alias("all"))
        .where(F.col("shared") * 100 >= F.col("all") * percent).select("a", "b")
    )


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``holders``, the ids of the sets that a shingle is in, for each shingle in at most ``RARE`` of them.

    Smallest, largest and combined id name up to three holders, so that a
    shingle of every set is still summed up before the shuffle.
    """
    found = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.bit_xor("doc_id").alias("all"),
    ).where(F.col("n") <= RARE)
    third = F.col("all").bitwiseXOR(F.col("a")).bitwiseXOR(F.col("b"))
    return found.select(
        F.when(F.col("n") == 1, F.array("a")).when(F.col("n") == 2, F.array("a", "b")).otherwise(F.array("a", third, "b")).alias("holders")
    )


def rare_pairs(rare: DataFrame, component: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components (``doc_id``, ``component``) that share a rare shingle."""
    pairs = (
        rare.where(F.size("holders") > 1).select("holders", F.explode("holders").alias("a"))
        .select("a", F.explode("holders").alias("b")).where(F.col("a") < F.col("b")).distinct()
    )
    a, b = (component.select(F.col("doc_id").alias(x), F.col("component").alias(f"c{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(F.col("ca") != F.col("cb")).select("a", "b")


def set_apart(sets: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Ids of sets with so many rare shingles that no two of them are linked unless they share one.

    Sets with r and s rare shingles, none shared, and at most m others in
    common have a similarity of at most m / (m + r + s).  That is too little if
    r and s both exceed half of m * (100 - percent) / percent.  An id with
    several sets is never among them.
    """
    held = rare.select(F.explode("holders").alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("rare"))
    size = sets.groupBy("doc_id").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.size("shingles")).alias("size"))
    return size.where("sets = 1").join(held, "doc_id").where(
        F.col("rare") * 2 * percent > (F.col("size") - F.col("rare")) * (100 - percent)
    ).select("doc_id")


def in_blocks(members: DataFrame, apart: DataFrame) -> DataFrame:
    """One row per member of a bucket and pair of blocks (``low``, ``high``) in which it is compared.

    In buckets of more than ``BLOCK`` members, those set apart meet only the
    others; a bucket without others needs no comparison.
    """
    flagged = members.join(apart.withColumn("apart", F.lit(True)), "doc_id", "left").withColumn(
        "apart", F.coalesce("apart", F.lit(False)) & (F.col("size") > BLOCK))
    blocks = stored(flagged.groupBy("band", "hash").agg(
        F.ceil(F.count_if(~F.col("apart")) / BLOCK).cast("int").alias("near"),
        F.ceil(F.count_if("apart") / BLOCK).cast("int").alias("far"),
    ).where("near > 0"), "bucket-blocks")
    spread = F.xxhash64("doc_id")
    block = F.when(F.col("apart"), F.col("near") + F.pmod(spread, F.greatest("far", F.lit(1)))).otherwise(F.pmod(spread, "near"))
    last = F.col("near") - 1 + F.when(F.col("apart"), 0).otherwise(F.col("far"))
    return (
        flagged.join(blocks, ["band", "hash"]).withColumn("block", block.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .select("doc_id", "band", "hash", "component", "block", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    )


def link_classes(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of the classes that are linked with others.

    ``classes`` has one row per different set, with the id of a document that has it.
    """
    spread = classes.select("doc_id", F.posexplode("bands").alias("band", "hash"))
    buckets = stored(
        spread.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1), "buckets"
    )
    members = stored(spread.join(buckets, ["band", "hash"]), "members")
    reach = stored(members.groupBy("doc_id").agg(F.sum("size").alias("reach")), "reach")
    members = stored(members.join(reach, "doc_id").select("doc_id", "band", "hash", "reach"), "members")
    marks = stored(classes.join(reach, "doc_id", "left_semi").select("doc_id", "registers", "n_shingles", "bands"), "marks")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches):
            sets = [s.view(np.int64) for s in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(reach, "doc_id", "left_semi")
    sets = stored(wanted.mapInArrow(full_sets, "doc_id long, shingles array<long>"), "shingle-sets")

    leaders = stored(members.groupBy("band", "hash").agg(
        F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("leader")), "leaders")
    pairs = stored(
        members.join(leaders, ["band", "hash"]).where(F.col("doc_id") != F.col("leader"))
        .select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct(), "pairs",
    )
    links = stored(confirmed(pairs, marks, sets, percent), "links")
    labels = components(links)

    state = stored(members.join(labels, members["doc_id"] == labels["id"], "left").select(
        members["*"], F.coalesce("component", "doc_id").alias("component")), "members")
    mixed_buckets = state.groupBy("band", "hash").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("size")
    ).where((F.col("least") != F.col("most")) & (F.col("size") > 2)).select("band", "hash", "size")
    state = stored(state.join(mixed_buckets, ["band", "hash"]), "mixed-members")

    crowd = stored(state.where(F.col("size") > BLOCK).select("doc_id", "component").distinct(), "crowd")
    crowd_sets = sets.join(crowd, "doc_id", "left_semi")
    rare = stored(rare_shingles(crowd_sets), "rare-shingles")
    met = stored(rare_pairs(rare, crowd), "rare-pairs")
    links = links.unionAll(stored(confirmed(met, marks, sets, percent), "links"))
    apart = stored(set_apart(crowd_sets, rare, percent), "set-apart")
    more = (
        in_blocks(state, apart).join(marks.select("doc_id", "registers", "bands"), "doc_id").join(sets, "doc_id")
        .groupBy("band", "hash", "low", "high").applyInArrow(lambda rows: _links_within(rows, percent), "a long, b long")
    )
    return components(links.unionAll(stored(more, "links")))


def group_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Documents are linked if they share at least ``percent`` of all their
    shingles of ``words`` words, and a group takes its smallest id.  A text
    with fewer words is one shingle; a null text or one without words is
    linked with nothing.  Rows that repeat an id are the same document; a row
    without an id keeps a null group.
    """
    signed = stored(signatures(docs, words), "signatures")
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(
        usable.groupBy("n_shingles", "print_a", "print_b").agg(F.min_by(F.struct("doc_id", "registers", "bands"), "doc_id").alias("first"))
        .select("n_shingles", "print_a", "print_b", "first.*"), "classes",
    )
    labels = link_classes(docs, classes, words, percent)
    prints = ["n_shingles", "print_a", "print_b"]
    named = stored(
        classes.join(labels, classes["doc_id"] == labels["id"], "left")
        .select(*prints, F.coalesce("component", "doc_id").alias("component_id")), "class-components",
    )
    return signed.select("doc_id", *prints).join(named, prints, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_first(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those whose near-duplicate group has a smaller id."""
    dropped = group_near_duplicates(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles or more."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
    return groups.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
