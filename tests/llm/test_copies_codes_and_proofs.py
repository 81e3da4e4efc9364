"""Equal texts, vector codes and Merkle proofs, against plain versions on small rows made for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from odd_rows import ODD_ROWS

from gridlake.llm import exact_duplicates, merkle_manifest, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def copies():
    made = random.Random(1)
    rows = [(100 + i, f"{'TEXT' if i % 2 else 'text'} Ä{made.randrange(250)}", "a") for i in range(500)]
    return rows + [(1000 + i, "one text of many rows", "b") for i in range(300)] + ODD_ROWS


def test_equal_texts_equal_brute_force(spark, documents):
    rows = copies()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    expected = []
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        expected += [(i, best, len(ids), i == best, digest(text)) for i in ids]
    found = exact_duplicates.equal_texts(documents(rows)).collect()
    assert sorted(((*r[:4], r.digest.hex()) for r in found), key=str) == sorted(expected, key=str)
    assert exact_duplicates.equal_texts(documents([])).count() == 0


def test_one_row_of_each_text_stays(spark, documents):
    docs = documents(copies())
    kept = exact_duplicates.without_copies(docs)
    assert kept.columns == docs.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {(t or "").translate(LOWER) for _, t, _ in copies()}
    assert exact_duplicates.without_copies(documents([])).count() == 0


def test_hashes_met_once_mostly_pass_and_repeated_ones_never_do(spark):
    hashes = spark.range(40_000).selectExpr("xxhash64(if(id < 20000, id, id % 5000)) AS h", "id").repartition(7)
    marked = hashes.withColumn("suspect", exact_duplicates.may_repeat(hashes.select("h"), hashes["h"]))
    assert marked.where("(id < 5000 OR id >= 20000) AND NOT suspect").count() == 0
    assert marked.where("id BETWEEN 5000 AND 19999 AND suspect").count() < 500


def plain_codes(vectors, parts, entries, rounds):
    """Codes and codebooks with every distance worked out."""
    whole = np.floor(np.array([v for _, v in sorted(vectors)]) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        squares = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes = squares.argmin(2)
        if last:
            return codes, squares.min(2).sum(1), books
        for p in range(parts):
            for e in range(len(books[p])):
                mine = whole[codes[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("rows, entries, rounds", [(900, 64, 2), (900, 16, 5), (40, 64, 2), (1, 4, 1)])
def test_codes_equal_those_of_full_searches(spark, rows, entries, rounds):
    made = np.random.default_rng(rows)
    vectors = [(i, (made.integers(-9, 10, 24) / 16).tolist()) for i in range(rows)]
    odd = [(5_000, None, 1), (5_001, [None] * 24, 1), (5_002, [float("inf")] * 24, 1), (5_003, [], 1), (5_004, [1.0] * 6, 1)]
    table = spark.createDataFrame([(*v, 3) for v in vectors] + odd, "vec_id long, embedding array<float>, near int")
    found, books = vector_codes.compress(table.repartition(3), 6, entries, rounds)
    codes, errors, expected = plain_codes(vectors, 6, entries, rounds)
    assert sorted((r["row"].vec_id, r.codes, r.error) for r in found.collect()) == [
        (i, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))
    ]
    assert (books == expected).all()


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.compress(table)[0].count() == 0


def plain_tree(leaves):
    """Root, and for each leaf the runs that it passes with its place in each."""
    nodes, ways = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for place, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(([h for h, _ in run], place))
            above.append((digest("".join(h for h, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], ways


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    made = random.Random(5)
    rows = [(i, made.choice(["A b", "ä", None]), made.choice(["x", None]), 7) for i in made.sample(range(10**6), 2_000)]
    rows = [(i, t, "en" if n < 1_300 else "fr" if n < 1_302 else None, s, c) for n, (i, t, s, c) in enumerate(rows)]
    rows.append((5, "alone", "zu", "x", None))
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")

    def leaf(i, text, lang, source, chars):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, chars, text)))

    trees = []
    for lang in (None, "en", "fr", "zu"):
        members = sorted(r for r in rows if r[2] == lang)
        trees.append((members, *plain_tree([leaf(*r) for r in members])))
    root, upper = plain_tree([t[1] for t in trees])
    expected = {}
    for (members, subroot, ways), above in zip(trees, upper):
        for row, way in zip(members, ways):
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1]
            node = leaf(row[0], row[1].lower() if changed else row[1], *row[2:])
            for run, place in way + above:
                node = digest("".join([*run[:place], node, *run[place + 1 :]]))
            proof = digest("".join(h for run, place in way + above for n, h in enumerate(run) if n != place))
            expected[row[0]] = (leaf(*row), subroot, root, proof, node, node == root)
    found = {r[0]: tuple(r[1:]) for r in merkle_manifest.document_proofs(spark, str(tmp_path)).collect()}
    assert found == expected


def test_manifest_accepts_odd_and_no_rows(spark, documents):
    found = merkle_manifest.manifest(documents(ODD_ROWS))
    assert found.count() == len(ODD_ROWS)
    assert found.where(merkle_manifest.folded(found["steps"], found["leaf"]) != found["root"]).count() == 0
    assert merkle_manifest.manifest(documents([])).count() == 0
