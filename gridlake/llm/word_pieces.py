"""Counts of greedy longest-match word pieces, in time linear in the text.

A trie of the vocabulary is given failure links and, for each node, the number
of pieces that greedy matching has settled when it leaves that node.  Each byte
of a word then moves down the trie or follows links, and the count grows by the
popped pieces; no piece is ever built and no byte is matched twice.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import read_table, text_parts, utf8_values

VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_START = b" "


class PieceCounter(dict):
    """Pieces per word (bytes), remembered for up to ``limit`` words at a time.

    Pieces that start a word carry ``WORD_START`` in the vocabulary.  A word
    that the vocabulary can't spell counts as one unknown piece.
    """

    def __init__(self, vocabulary: list[bytes], limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self.children: dict[int, int] = {}  # node * 256 + byte -> node; the root is 0
        parents, last_bytes, ends = [0], [0], {0: False}
        for piece in vocabulary:
            node = 0
            for byte in piece:
                step = node * 256 + byte
                if step not in self.children:
                    self.children[step] = len(parents)
                    ends[len(parents)] = False
                    parents.append(node)
                    last_bytes.append(byte)
                node = self.children[step]
            ends[node] = bool(node)
        self.links = [-1] * len(parents)  # -1: no way on
        self.popped = [0] * len(parents)
        for node in self._by_depth(parents):
            if ends[node]:
                self.links[node], self.popped[node] = 0, 1
                continue
            at, count = self.links[parents[node]], self.popped[parents[node]]
            while at >= 0 and at * 256 + last_bytes[node] not in self.children:
                at, count = self.links[at], count + self.popped[at]
            if at >= 0:
                self.links[node], self.popped[node] = self.children[at * 256 + last_bytes[node]], count

    @staticmethod
    def _by_depth(parents: list[int]) -> list[int]:
        depths = [0] * len(parents)
        for node in range(1, len(parents)):  # a parent is always made before its children
            depths[node] = depths[parents[node]] + 1
        return sorted(range(1, len(parents)), key=depths.__getitem__)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = self.match(WORD_START + word)
        return count

    def match(self, text: bytes) -> int:
        children, links, popped = self.children, self.links, self.popped
        node = count = 0
        for byte in text:
            while (below := children.get(node * 256 + byte)) is None:
                count += popped[node]
                node = links[node]
                if node < 0:
                    return 1
            node = below
        while node:
            count += popped[node]
            node = links[node]
            if node < 0:
                return 1
        return count


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> PieceCounter:
    return PieceCounter([base64.b64decode(line.split()[0]) for line in vocabulary.splitlines()])


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file's content; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_counts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of each row's whole text.

    A null or empty text has neither.  Repeated rows are counted each; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counter(shared.value)
        for batch in text_parts(batches):
            words = (text.split() for text in utf8_values(batch.column(1)))
            counts = [(len(w), sum(map(pieces.__getitem__, w))) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "n_pieces"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece counts of every text of ``documents``."""
    return piece_counts(read_table(spark, folder, "documents"), read_vocabulary())
