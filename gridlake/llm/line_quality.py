"""Quality rules for whole texts, with content and boilerplate lines told apart.

Plain counts rule out texts that are too short or repeat themselves.  For the
others a linear-chain conditional random field labels every line, and a text is
kept if enough of its words lie in content lines.

The field learns from a bounded sample of labelled documents.  Labels are for
documents, not lines: all lines of a good document are content, and those of a
bad one start as boilerplate and are labelled again by the first field, since a
bad document may hold good lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import line_field
from gridlake.llm.common import hashed_windows, read_table, text_groups, word_hashes

LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated windows
CONTENT_SHARE = 0.5  # of a kept text's words
MAX_LABELLED = 1_000  # documents that the field is fitted on at most
SYMBOLS = b"#*$%&|<>"

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SMALL = _CAPITALS.lower()
_MARKS = b"#*$%&|<>!@~^_=+/\\{}[]`"
_DIGITS = b"0123456789"
_STEPS = (0.0, 0.02, 0.06, 0.15, 0.4)  # a share's feature is the number of steps below it
_SHARES = 5
N_FEATURES = 1 + _SHARES * (len(_STEPS) + 1) + 5 + 2


def line_features(line: bytes, repeated: bool) -> list[int]:
    """Active features: steps of five shares and of the length, an end mark, and repetition."""
    words = line.split()
    n = max(1, len(line))
    letters = max(1, n - len(line.translate(None, _CAPITALS + _SMALL)))
    shares = (
        (n - len(line.translate(None, _MARKS))) / n,
        (letters - (n - len(line.translate(None, _SMALL)))) / letters,
        (n - len(line.translate(None, _DIGITS))) / n,
        sum(map(eq, words, words[1:])) / max(1, len(words)),
        1 - len(set(words)) / max(1, len(words)),
    )
    out = [0]
    for i, share in enumerate(shares):
        out.append(1 + i * (len(_STEPS) + 1) + sum([share > s for s in _STEPS]))
    first = 1 + _SHARES * (len(_STEPS) + 1)
    out.append(first + min(4, len(words).bit_length()))
    if line.rstrip()[-1:] in (b".", b"?", b"!", b":"):
        out.append(first + 5)
    if repeated:
        out.append(first + 6)
    return out


def text_lines(text: bytes) -> tuple[list[int], list[list[int]], int]:
    """Words and features of each line with a word, and how many such lines equal an earlier one."""
    seen: set[bytes] = set()
    sizes, features, again = [], [], 0
    for line in text.split(b"\n"):
        if size := len(line.split()):
            repeated = line in seen
            seen.add(line)
            again += repeated
            sizes.append(size)
            features.append(line_features(line, repeated))
    return sizes, features, again


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of three words found more than once in the text."""
    if len(words) < 4:
        return 0
    _, which, counts = np.unique(hashed_windows(words, 3), return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(words), bool)
    for offset in range(3):
        inside[offset : offset + len(again)] |= again
    return int(np.count_nonzero(inside))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> line_field.LineField:
    """Fits the field on at most ``max_labelled`` documents, half of them bad if there are enough.

    Those with the smallest hash of their id are used; null labels and labels
    of unknown documents are left out.
    """
    chosen = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    samples = [
        chosen.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2) for q in (0, 1)
    ]
    sample = F.broadcast(samples[0].unionAll(samples[1]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_lines(t or b"")[1] for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(texts, pa.list_(pa.list_(pa.int32())))], ["doc_id", "quality", "lines"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample, "doc_id").select("doc_id", "text", "quality")
    rows = sorted(rows.mapInArrow(describe, "doc_id long, quality int, lines array<array<int>>").collect())
    texts = [r.lines for r in rows]
    wanted = [[1 - r.quality] * len(r.lines) for r in rows]
    field = line_field.fit(texts, wanted, N_FEATURES)
    wanted = [w if r.quality else field.decode(r.lines) for r, w in zip(rows, wanted)]
    return line_field.fit(texts, wanted, N_FEATURES)


def judge(docs: DataFrame, field: line_field.LineField) -> DataFrame:
    """Counts, the plain rules' verdict, the share of words in content lines and ``kept`` for each row.

    A null text has no words and is not kept.  Repeated rows are judged each;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    gaps_and_inner_bytes = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches):
            hashes, ends = word_hashes(texts, lower=False)
            counts, content = [], []
            for text, first, last in zip(texts, ends[:-1] + 1, ends[1:]):
                sizes, features, again = text_lines(text)
                labels = shared.value.decode(features)
                content.append(sum(s for s, label in zip(sizes, labels) if not label) / max(1, sum(sizes)))
                counts.append((
                    last - first, len(text.translate(None, gaps_and_inner_bytes)),
                    len(text) - len(text.translate(None, SYMBOLS)), again, repeated_words(hashes[first:last]),
                ))
            columns = [pa.array(np.array(c, np.int64)) for c in zip(*counts)]
            yield pa.RecordBatch.from_arrays([ids, *columns, pa.array(content, pa.float64())], ["doc_id", *names, "content_share"])

    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, f"doc_id long, {', '.join(f'{n} long' for n in names)}, content_share double"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.select(
        "doc_id", *names, failed.alias("base_failed"), (~failed & (F.col("content_share") >= CONTENT_SHARE)).alias("kept"),
        "content_share",
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every text of ``documents`` with a field learnt from ``labels``."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, fit(docs, read_table(spark, folder, "labels")))
