"""Drops long lines that many documents share, keeping each in one document.

Lines are normalised, hashed and counted by distinct document.  A line found in
too many documents stays only in the one with the largest id.  Documents get
back together line by line in their old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import ascii_lower, read_table, stored

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\v\f\r"
NO_ID = -(2**63)  # stands for a null document id, below every other


def lines(text: str = "text") -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """96 bits that stand for a line's key; null where the key is too short to count.

    The key is the line without white space at its ends and with A-Z
    lower-cased.  Each step is bound by ``transform``, so it is done once.
    """
    trimmed = F.transform(F.array(line), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    keys = F.transform(F.filter(trimmed, lambda x: F.length(x) >= MIN_CHARACTERS), ascii_lower)
    hashes = F.transform(keys, lambda k: F.struct(F.xxhash64(k).alias("a"), F.hash(k).alias("b")))
    return F.when(F.length(line) >= MIN_CHARACTERS, F.get(hashes, F.lit(0)))


def text_key() -> list[Column]:
    """Names a row by its id and text; rows alike in both lose the same lines."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("print")]


def shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``id``, ``print`` and ``dropped``, the positions of the lines that each text loses.

    Each document counts once for a line, however often it repeats it; ids are
    spread before they are counted, so a line of a third of all documents is no
    larger task than others.
    """
    hashed = docs.select(*text_key(), F.transform(lines(), line_hash).alias("lines"))  # so that no line's row holds the text
    held = stored(
        hashed.select("id", "print", F.posexplode("lines").alias("position", "line")).where(F.col("line").isNotNull()),
        "line-hashes",
    )
    common = stored(
        held.select("id", "line").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_documents).select("line", "keeper"),
        "common-lines",
    )
    lost = held.join(common, "line").where(F.col("id") != F.col("keeper"))
    return stored(lost.groupBy("id", "print").agg(F.collect_set("position").alias("dropped")), "dropped-lines")


def remaining_lines(text: str) -> Column:
    """The lines of a text whose positions are not in ``dropped``, in time proportional to their number.

    The outer ``transform`` binds the lines, so the text is split once.
    """
    def at_kept_positions(split: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(split) - 1)
        return F.transform(F.array_except(every, F.col("dropped")), lambda i: F.get(split, i))

    return F.get(F.transform(F.array(lines(text)), at_kept_positions), F.lit(0))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_lines``, ``n_dropped`` and ``kept``, the text that stays.

    Rows that repeat an id are parts of one document.  Rows without an id are
    together one document that ranks below all others.  A text that loses
    nothing stays as it is; a null text becomes an empty one.
    """
    dropped = shared_lines(docs, min_documents)
    rows = docs.select(F.struct(*docs.columns).alias("row"), *text_key())
    joined = rows.join(dropped.hint("merge"), ["id", "print"], "left")  # what is dropped grows with the corpus
    kept = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(remaining_lines("row.text"), "\n")
    )
    return joined.select("row", F.size(lines("row.text")).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))


def without_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with all its rows and columns, but without the lines dropped from ``text``."""
    done = drop_shared_lines(docs, min_documents)
    text = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row")["text"])
    return done.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every row of ``documents`` and the digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"),
    )
