"""A Merkle tree over a table: one root for all rows, and for each row the proof that it is part of it.

Rows are leaves, one tree per group, and the groups' roots are the leaves of the
tree above them.  Every ``RUN`` consecutive nodes have one parent.  Nodes are
numbered first, so that windows over blocks of ``BLOCK`` rows can climb ``LEVELS``
levels without another shuffle: on each level, lag and lead columns at fixed
offsets hold a node's siblings, masked by its slot in the run and the length of
the run, and the row of the first child hashes the parent.  The roots of the
blocks, a ``BLOCK``-th of the rows, are climbed in the same way until one node
is left.  Then each row's steps are joined with those of the block's root.

Digests are SHA-256 in lowercase hexadecimal digits, and are hashed as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import ascii_lower, read_table, stored

RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<left:string,right:string>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value; a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256)


def folded(steps: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings on the way up, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``id``, ``leaf`` and more) with each one's ``place`` in its tree, and the tree's ``nodes``.

    Places follow the ids, nulls first, and then the leaves.  Rows are sorted
    in parts of about equal size; only the parts' row counts are summed up.
    """
    rows = stored(  # sorting by ranges reads its input twice, so texts are hashed and written first
        stored(leaves, "leaf-digests").repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf")
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)),
        "leaves",
    )
    earlier = Window.partitionBy("tree").orderBy("part")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("nodes"),
    )
    return rows.join(stored(parts, "leaf-parts"), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift"
    )


def climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``block`` of each, its ``steps`` up to the block's root, and that root as ``top``."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.col("place")
    out = nodes.withColumn("block", F.floor(place / BLOCK)).withColumn("node", F.col("leaf"))
    steps = []
    for level in range(LEVELS):
        width = RUN**level  # leaves below a node; the first of them carries the node
        count = F.ceil(F.col("nodes") / width)
        slot = F.floor(place / width) % RUN
        run = F.least(F.lit(RUN), count - F.floor(place / width) + slot)
        carries = (place % width == 0) & (count > 1)
        left = [F.when(slot >= i, F.lag("node", i * width).over(block)) for i in range(RUN - 1, 0, -1)]
        right = [F.when(slot + i < run, F.lead("node", i * width).over(block)) for i in range(1, RUN)]
        out = out.withColumns({
            "left": F.when(carries, F.concat_ws("", *left)), "right": F.when(carries, F.concat_ws("", *right)),
        })
        parent = F.when(count > 1, F.sha2(F.concat("node", "right"), 256)).otherwise(F.col("node"))
        step = F.when(carries, F.struct("left", "right"))
        out = out.withColumns({
            "node": F.when(place % (width * RUN) == 0, parent),
            f"step{level}": F.last(step, ignorenulls=True).over(so_far) if level else step,
        })
        steps.append(f"step{level}")
    return out.withColumns({
        "top": F.first("node").over(so_far), "steps": F.filter(F.array(*steps), lambda s: s.isNotNull()),
    }).drop("node", "left", "right", *steps)


def rungs(leaves: DataFrame) -> list[DataFrame]:
    """The numbered leaves, the roots of their blocks, the roots of blocks of these, up to one node per tree."""
    out = [leaves]
    while not out[-1].where("nodes > 1").isEmpty():
        tops = climbed(out[-1]).where(F.col("place") % BLOCK == 0)
        out.append(stored(tops.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), F.col("top").alias("leaf")
        ), "block-roots"))
    return out


def with_steps(ladder: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of ``ladder`` with all ``steps`` up; ``above`` has the steps of each tree's root, and ``keep``."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(ladder[:-1]):
        upper = above.select("tree", F.col("place").alias("block"), F.col("steps").alias("upper"), "keep")
        above = climbed(nodes).join(upper, ["tree", "block"]).withColumn("steps", F.concat("steps", "upper")).drop(
            "block", "top", "upper"
        )
    if len(ladder) == 1:
        above = ladder[0].join(above.select("tree", "steps", "keep"), "tree")
    return above


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``, the siblings on the way from leaf to root.

    ``leaves`` has ``tree`` (the group as text; null comes first), ``id``,
    ``leaf`` and any further columns with other names.  A tree of one leaf has that leaf as its root.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit(""))  # keeps the order and is never null
    ladder = rungs(numbered(leaves.withColumn("tree", key)))
    roots = ladder[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "leaf")
    upper_ladder = rungs(numbered(roots))
    top = upper_ladder[-1].select(
        "tree", F.array().cast(f"array<{STEP}>").alias("steps"), F.col("leaf").alias("keep")
    )
    trees = stored(with_steps(upper_ladder, top).select(
        F.col("id").alias("tree"), "steps", F.struct(F.col("leaf").alias("subroot"), F.col("keep").alias("root")).alias("keep")
    ), "tree-roots")
    group = F.when(F.col("tree") != "", F.substr(F.col("tree"), F.lit(2)))
    return with_steps(ladder, trees).withColumn("tree", group).select(*leaves.columns, "keep.subroot", "keep.root", "steps")


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``leaf``, ``subroot``, ``root`` and ``steps`` for each row, one tree per language.

    Any column may be null.  Rows are ordered by id, a null one first, and rows
    with the same id by their digest.  Columns besides ``FIELDS`` are not covered.
    """
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("lang").alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("leaf")
    )
    return prove(leaves).withColumnsRenamed({"id": "doc_id", "tree": "lang"})


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, checked against a copy in which every third row or so has been changed.

    The copy is made up: where the id's checksum is a multiple of 3, its text is in lower case.
    """
    docs = read_table(spark, folder, "documents")
    lower = [ascii_lower(F.col(c)) if c == "text" else F.col(c) for c in FIELDS]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("lang").alias("tree"), leaf_digest(*map(F.col, FIELDS)).alias("leaf"),
        F.when(changed, leaf_digest(*lower)).alias("found"),
    )
    proofs = prove(leaves).withColumn("folded_root", folded(F.col("steps"), F.coalesce("found", "leaf")))
    return proofs.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
