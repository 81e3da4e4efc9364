"""Byte-level BPE encoding and decoding of whole texts.

The ``tokenizers`` library works on characters, so each byte is written as one
printable character before its BPE model merges them.  This module encodes
Arrow batches of texts with that model, maps token starts from bytes to
characters, and decodes ids through a table of their tokens' bytes.  A character whose
bytes fall into several tokens is whole again once all bytes are joined.

The library's model is asked only once for each distinct run of text: a run of
non-space characters with the space before it, or a run of white space, always
begins and ends a match of the split pattern, so its tokens do not depend on
its neighbours.  Ids are kept and joined as packed 32-bit integers, which Arrow
takes as they are.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from gridlake.llm.common import read_table, text_parts, utf8_values

VOCABULARY = "byte_bpe_50k.tiktoken"
ENCODED = "doc_id long, ids array<int>, starts array<int>"

# Characters with Unicode's White_Space property, as the split pattern's \s has them.
SPACE = r"\t-\r \x85\xa0  -     　"
RUN = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Remembered(dict):
    """Results of ``make`` for short texts seen before.

    Their characters and the bytes of results, and ``OVERHEAD`` for each, come to ``limit`` at most.
    """

    LONGEST = 48  # characters; longer texts seldom come again
    OVERHEAD = 8

    def __init__(self, make: Callable[[str], bytes], limit: int):
        super().__init__()
        self.make = make
        self.limit = limit
        self.held = 0

    def __missing__(self, text: str) -> bytes:
        made = self.make(text)
        if len(text) <= self.LONGEST:
            self.held += len(text) + len(made) + self.OVERHEAD
            if self.held > self.limit:
                self.clear()
                self.held = len(text) + len(made) + self.OVERHEAD
            self[text] = made
        return made


def all_merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that joins to a token, in the order of the joined token's rank."""
    return [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in vocabulary.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def token_table(vocabulary: bytes) -> list[bytes]:
    """The bytes of each token id."""
    ranks = read_ranks(vocabulary)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


class ByteBpe:
    """Encodes and decodes with one vocabulary, given as the content of its rank file.

    Each line of that file has a token in Base64 and its rank, which is its id.
    """

    def __init__(self, vocabulary: bytes, remembered: int = 6_000_000):
        ranks = read_ranks(vocabulary)
        self.characters = dict(enumerate(byte_characters()))
        names = {token: self._spelled(token) for token in ranks}
        self.model = BPE(
            {names[token]: rank for token, rank in ranks.items()},
            [(names[a], names[b]) for a, b in all_merges(ranks)],
        )
        self.splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        self.token_bytes = token_table(vocabulary)
        self.token_lengths = np.array([len(b) for b in self.token_bytes])
        self.pieces = Remembered(self._encode_piece, remembered // 4)
        self.runs = Remembered(self._encode_run, remembered)

    def _spelled(self, token: bytes) -> str:
        return token.decode("latin-1").translate(self.characters)

    def _encode_piece(self, spelled: str) -> bytes:
        return array("i", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def _encode_run(self, run: str) -> bytes:
        letters = run.lstrip(" ")
        if letters.isalpha():  # one match
            return self._encode_piece(self._spelled(run.encode()))
        if letters[:-1].isalpha() and letters[-1] in ".,;:!?":  # two matches
            return self.pieces[self._spelled(run[:-1].encode())] + self.pieces[letters[-1]]
        matches = self.splitter.pre_tokenize_str(run)
        return b"".join([self.pieces[spelled] for spelled, _ in matches])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens are ordinary text."""
        return np.frombuffer(b"".join(map(self.runs.__getitem__, RUN.findall(text))), np.int32)

    def starts(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Index of the character in which each token starts."""
        if not len(ids):
            return np.zeros(0, np.int32)
        first_bytes = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        character = np.cumsum(first_bytes, dtype=np.int32) - 1
        ends = np.cumsum(self.token_lengths[ids])
        return character[np.concatenate(([0], ends[:-1]))]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no whole character become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _coder(vocabulary: bytes) -> ByteBpe:
    return ByteBpe(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file's content; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    """One list of 32-bit integers for each array."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *values]))


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    coder = _coder(vocabulary)
    for part in text_parts(batches):
        texts = utf8_values(part.column(1))
        ids = [coder.encode(t.decode()) for t in texts]
        starts = [coder.starts(t, i) for t, i in zip(texts, ids)]
        yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids), _lists(starts)], ["doc_id", "ids", "starts"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    tokens = token_table(vocabulary)
    for batch in batches:
        ids = batch.column("ids")
        every = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)).tolist()
        texts = [b"".join(map(tokens.__getitem__, every[a:b].tolist())) for a, b in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "text"])


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts`` (the character each token starts in) for each row.

    A null text is encoded as an empty one and has no ids.  Repeated rows are
    encoded each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: _encoded(batches, shared.value), ENCODED)


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Rows of ``encode_texts`` with their ``text`` (binary UTF-8); null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([*encoded.schema, StructField("text", BinaryType())])
    return encoded.mapInArrow(lambda batches: _decoded(batches, shared.value), schema)


def encode_and_decode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """The rows of ``decode_ids`` over those of ``encode_texts``.

    One Python worker does both for a part of the rows, which takes half the
    workers, and memory, of one step after the other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(
        lambda batches: _decoded(_encoded(batches, shared.value), shared.value), f"{ENCODED}, text binary"
    )


def encoding_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Counts and SHA-256 digests of each text's ids and of the bytes decoded from them; a null text counts as empty."""
    ids = encode_texts(docs, vocabulary).select("doc_id", "ids")
    return decode_ids(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every text of ``documents``."""
    return encoding_digests(read_table(spark, folder, "documents"), read_vocabulary())
