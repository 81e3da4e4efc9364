"""Scores the quality of texts with boosted trees over document statistics.

The trees learn from a bounded sample of labelled documents.  Only statistics
of the text are inputs; a document's id, language, source and other labels
never are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import boosted_trees
from gridlake.llm.common import id_remainder, read_table, text_parts, utf8_values

FOLDS = 5  # labels of fold 0 are held out
MAX_LABELLED = 20_000  # documents that the model is fitted on at most
KEEP_FROM = 0.3

_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#*$%&<>@~^_=+/\\{}[]`", b"\n",
    bytes(range(128, 256)),
)


def statistics(text: bytes) -> list[float]:
    """Shares of character classes, repetition of words, pairs and lines, and lengths."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n, n_words, n_lines = max(1, len(text)), max(1, len(words)), max(1, len(lines))
    return [
        *((len(text) - len(text.translate(None, some))) / n for some in _CLASSES),
        log1p(len(words)),
        len(text) / n_words,
        len(set(words)) / n_words,
        len(set(zip(words, islice(words, 1, None)))) / n_words,
        sum(map(eq, words, islice(words, 1, None))) / n_words,
        max(Counter(words).values(), default=0) / n_words,
        len(set(lines)) / n_lines,
        log1p(len(text) / n_lines),
    ]


def _statistics_table(texts: list[bytes]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), -1)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> boosted_trees.BoostedTrees:
    """Fits the labels of documents outside fold 0.

    At most ``max_labelled`` labels are used, those with the smallest hash of
    their id.  Null labels and labels of unknown documents are left out.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .where(id_remainder(F.col("doc_id"), FOLDS) != 0)
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    )
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            table = pa.array(_statistics_table(utf8_values(batch.column(1))).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), table], ["doc_id", "quality", "stats"])

    rows = sorted(labelled.select("doc_id", "text", "quality").mapInArrow(measure, "doc_id long, quality int, stats array<double>").collect())
    width = len(statistics(b""))
    return boosted_trees.fit(
        np.array([r.stats for r in rows], float).reshape(-1, width), np.array([r.quality for r in rows], float)
    )


def score(docs: DataFrame, model: boosted_trees.BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` of each row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            scores = shared.value.probabilities(_statistics_table(utf8_values(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double")


def keep_good(docs: DataFrame, model: boosted_trees.BoostedTrees, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_from``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, at):
            scores = shared.value.probabilities(_statistics_table(utf8_values(batch.column(at))))
            yield batch.filter(pa.array(scores >= keep_from))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every row of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, folder, "documents")
    return score(docs, fit(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", (id_remainder(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
