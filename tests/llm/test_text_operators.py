"""Operators that work on one text at a time, against plain versions of what they compute."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import tiktoken
from odd_rows import ODD_ROWS
from pyspark.sql import functions as F

from gridlake.llm import (
    bloom_language_model,
    boosted_trees,
    byte_bpe,
    common,
    line_field,
    line_quality,
    quality_classifier,
    word_pieces,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_word_has_one_hash_wherever_it_stands():
    size = common.HASH_BLOCK
    for shift in range(-6, 7):  # the word "straddle" lies across the edge between two blocks, or close to it
        hashes, ends = common.word_hashes([b"Straddle x", b"a " * ((size - 20 + shift) // 2) + b" straddle", b"y" * 3 * size + b" x"])
        first, second, third, last = ends
        assert hashes[first + 1] == hashes[third - 1] and hashes[first + 2] == hashes[last - 1]
        assert (third - second, last - third) == ((size - 20 + shift) // 2 + 2, 3)


def test_word_pieces_match_greedy_search(spark, documents):
    lines = word_pieces.read_vocabulary()
    vocabulary = {base64.b64decode(line.split()[0]) for line in lines.splitlines()}

    def greedy(word):
        n = 0
        while word:
            word = word[max(i for i in range(1, len(word) + 1) if word[:i] in vocabulary):]
            n += 1
        return n

    expected = [(i, len(w), sum(greedy(b" " + x.encode()) for x in w)) for i, t, _ in ODD_ROWS for w in [WORD.findall(t or "")]]
    assert sorted_rows(word_pieces.piece_counts(documents(ODD_ROWS), lines)) == sorted(expected, key=str)
    assert word_pieces.piece_counts(documents([]), lines).count() == 0


def test_a_word_that_the_vocabulary_cannot_spell_is_one_piece():
    pieces = word_pieces.PieceCounter([b" a", b" ab", b"b", b"bc", b"c"])
    assert [pieces[w] for w in (b"abc", b"abbc", b"ax", b"b")] == [2, 2, 1, 1]


def test_bpe_equals_the_reference_library_and_round_trips(spark, documents):
    content = byte_bpe.read_vocabulary()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    made = random.Random(3)
    signs = [chr(c) for c in range(1, 0x3100)] + list("'s't're\n  \t ") * 200
    rows = ODD_ROWS + [(100 + i, "".join(made.choices(signs, k=12)), "r") for i in range(500)]
    encoded = byte_bpe.encode_texts(documents(rows), content)
    assert sorted_rows(encoded.select("doc_id", "ids")) == sorted(((i, plain.encode_ordinary(t or "")) for i, t, _ in rows), key=str)
    decoded = byte_bpe.decode_ids(encoded, content)
    assert sorted_rows(decoded.selectExpr("doc_id", "cast(text as string)")) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    digest = {r.doc_id: r for r in byte_bpe.encoding_digests(documents(rows), content).collect()}
    assert digest[1].ids_sha256 == digest[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_bpe_digests_are_those_of_the_decoded_rows(spark, documents, monkeypatch):
    content = byte_bpe.read_vocabulary()
    decode = byte_bpe.decode_ids
    monkeypatch.setattr(byte_bpe, "decode_ids", lambda *args: decode(*args).withColumn("text", F.lit(b"other")))
    rows = byte_bpe.encoding_digests(documents(ODD_ROWS), content).collect()
    assert {r.decoded_sha256 for r in rows} == {hashlib.sha256(b"other").hexdigest()}


def test_bpe_encodes_and_decodes_in_one_worker(documents, capsys):
    content = byte_bpe.read_vocabulary()
    both = byte_bpe.encode_and_decode(documents(ODD_ROWS), content)
    assert sorted_rows(both) == sorted_rows(byte_bpe.decode_ids(byte_bpe.encode_texts(documents(ODD_ROWS), content), content))
    both.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_bpe_starts_point_at_characters():
    coder = byte_bpe.ByteBpe(byte_bpe.read_vocabulary())
    text = "na\xefve 漢字 end"
    ids = coder.encode(text)
    starts = coder.starts(text.encode(), ids)
    assert starts[0] == 0 and text[starts[-1]:] == " end" and len(starts) == len(ids)
    assert len(set(starts)) < len(ids)  # a character is split between tokens
    assert coder.decode(ids) == text


def test_bpe_keeps_ids_packed():
    coder = byte_bpe.ByteBpe(byte_bpe.read_vocabulary())
    ids = coder.encode("two words")
    assert ids.dtype == np.int32 and ids.tobytes() == b"".join(coder.runs[run] for run in ("two", " words"))
    assert coder.encode("").tolist() == []


def test_line_field_decodes_the_best_labels():
    made = random.Random(5)
    for _ in range(50):
        field = line_field.LineField([made.gauss(0, 2) for _ in range(4)], [[made.gauss(0, 1), made.gauss(0, 1)] for _ in "ab"])
        lines = [[made.randrange(4)] for _ in range(6)]

        def value(labels):
            steps = sum(field.steps[a][b] for a, b in zip(labels, labels[1:]))
            return steps + sum(field.weights[f[0]] for f, label in zip(lines, labels) if label)

        every = [[n >> i & 1 for i in range(6)] for n in range(64)]
        assert math.isclose(value(field.decode(lines)), max(map(value, every)), abs_tol=1e-9)


def test_quality_rules_count_and_keep(spark, documents):
    good = "This line has words that say something new each time.\n"
    bad = "buy### now$$$ and### save*** more%%% than&&& ever### before$$$\n"
    texts = [(i, "".join(line.replace("new", f"new{i}{k} {k}a{i}") for k in range(12)), "s") for i, line in enumerate([good, bad] * 20)]
    docs = documents(texts + [(900, None, "s"), (901, "a b c a b c x", "s"), (902, "A b c a b c", "s")])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(30)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in line_quality.judge(docs, line_quality.fit(docs, labels)).collect()}
    assert (rows[900].n_words, rows[900].kept, rows[901].n_repeat_words, rows[902].n_repeat_words) == (0, False, 6, 0)
    assert all(not rows[i].kept for i in range(1, 40, 2)) and rows[0].n_dup_lines == 0
    assert line_quality.judge(documents([]), line_quality.fit(documents([]), labels)).count() == 0


def test_boosted_trees_learn_a_rule_and_accept_no_rows():
    made = np.random.default_rng(1)
    rows = made.random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = boosted_trees.fit(rows[:1500], labels[:1500])
    assert ((model.probabilities(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.97
    assert boosted_trees.fit(rows[:0], labels[:0]).probabilities(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_classifier.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.93 * len(scored)


def test_quality_classifier_keeps_columns_and_accepts_odd_rows(spark, documents):
    docs = documents(ODD_ROWS)
    model = quality_classifier.fit(docs, spark.createDataFrame([(6, 1), (None, 0), (99, 0)], "doc_id long, quality int"))
    assert quality_classifier.score(docs, model).count() == len(ODD_ROWS)
    assert quality_classifier.keep_good(docs, model).schema == docs.schema


def test_language_model_base_score_is_exact_and_held_out_score_beats_it(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    words = {r.doc_id: (r.text or "").encode().lower().split() + [b"\n"] for r in rows}
    held_out = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in words.items() if i not in held_out for w in ws)
    spread = math.log10(sum(counts.values()) + len(counts) + 1)
    scored = bloom_language_model.document_scores(spark, folder).collect()
    assert len(scored) == len(rows)
    for r in scored:
        assert math.isclose(r.base_score, sum(math.log10(counts[w] + 1) - spread for w in words[r.doc_id]), rel_tol=1e-9)
        assert r.n_known == sum(counts[w] > 0 for w in words[r.doc_id]) and r.held_out == (r.doc_id in held_out)
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_accepts_odd_rows(spark, documents):
    docs = documents(ODD_ROWS)
    assert bloom_language_model.score(docs, *bloom_language_model.fit(docs)).count() == len(ODD_ROWS)
    assert bloom_language_model.score(docs, *bloom_language_model.fit(documents([]))).count() == len(ODD_ROWS)


def test_language_model_knows_word_pairs_found_once(spark, documents):
    texts = ["the cat sat on the mat"] * 50 + ["a cat mat a"]
    fitted = bloom_language_model.fit(documents([(i, t, "a") for i, t in enumerate(texts)]))
    probes = documents([(1, "new cat mat new", "a"), (2, "new mat cat new", "a")])
    scores = {r.doc_id: r.score for r in bloom_language_model.score(probes, *fitted).collect()}
    assert scores[1] > scores[2] + 1e-6


def test_language_model_scores_alike_when_its_filter_is_sent_in_groups(spark, documents, monkeypatch):
    made = random.Random(3)
    texts = [" ".join(f"w{int(made.paretovariate(0.7))}" for _ in range(200)) for _ in range(60)]
    docs = documents(ODD_ROWS + [(100 + i, t, "a") for i, t in enumerate(texts)])
    whole = sorted_rows(bloom_language_model.score(docs, *bloom_language_model.fit(docs)))
    monkeypatch.setattr(bloom_language_model, "SENT_AT_ONCE", 1_500)
    fitted = bloom_language_model.fit(docs)
    assert len(fitted[0].groups) > 2
    for one, other in zip(whole, sorted_rows(bloom_language_model.score(docs, *fitted)), strict=True):
        assert one[:-2] == other[:-2] and np.allclose(one[-2:], other[-2:], rtol=1e-9)


def test_language_model_filter_grows_with_its_entries():
    keys = np.random.default_rng(5).integers(0, 2**63, 200_000).astype(np.uint64)
    sizes = [len(bloom_language_model.filter_part(keys[:n], np.ones(n, np.int64))) for n in (2_000, 200_000)]
    assert sizes[1] == 100 * sizes[0]


def test_remembered_runs_stay_within_their_limit():
    coder = byte_bpe.ByteBpe(byte_bpe.read_vocabulary(), remembered=20_000)
    made = random.Random(9)
    for _ in range(300):  # made-up Chinese paragraphs without white space, and short words
        paragraph = "".join(chr(made.randrange(0x4E00, 0x9FFF)) for _ in range(300))
        text = f"{paragraph} {made.randrange(10**6)}"
        assert coder.decode(coder.encode(text)) == text
    for memory in (coder.runs, coder.pieces):
        assert sum(len(k) + len(v) for k, v in memory.items()) <= memory.limit
        assert max(map(len, memory)) <= memory.LONGEST
