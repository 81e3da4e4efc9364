"""Operators that compare or gather documents, against brute force on small rows made for the tests."""

import hashlib
import os
import random
from collections import Counter
from string import ascii_uppercase

import numpy as np
from odd_rows import ODD_ROWS

import corpus_pipeline
from gridlake.llm import line_dedup, mixing, near_duplicates, sharding, top_k


def test_mix_meets_targets_and_repeats_whole_documents(spark, documents):
    made = random.Random(2)
    rows = [(i, "w " * made.randrange(1, 400), f"s{made.randrange(4)}" if i % 3 else None) for i in range(600)]
    docs = documents(rows)
    sizes = mixing.text_sizes(docs).cache()
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    whole = sum(r.source_size for r in targets.values())
    assert abs(sum(r.target for r in targets.values()) - 1.5 * whole) < 1e-6 * whole
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in targets.values())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken, copies = Counter(), Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
        copies[r.doc_id] += 1
    assert max(copies.values()) <= 2
    assert all(abs(taken[s] - r.target) <= 0.01 * r.target for s, r in targets.items())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_mix_accepts_odd_and_no_rows(spark, documents):
    assert mixing.mix(documents(ODD_ROWS)).count() > 0
    assert mixing.mix(documents([])).count() == 0


def test_cut_points_are_the_best_contiguous_partition():
    made = random.Random(4)
    for _ in range(100):
        sizes = [made.randrange(9) for _ in range(7)]
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(8) for b in range(a, 8))
        a, b, end = sharding.cut_points(sizes, 3)
        assert end == 7 and max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) == best


def test_a_large_group_leaves_no_part_empty():
    for before in (0, 77, 200):
        sizes = [1] * before + [100] + [1] * (200 - before)
        ends = sharding.cut_points(sizes, 24)
        sums = [sum(sizes[a:b]) for a, b in zip([0, *ends], ends)]
        assert len(sums) == 24 and sum(sums) == 300 and max(sums) == 100 and min(sums) >= 8
    assert sharding.cut_points([0, 5, 0, 1], 4)[1:] == [4, 4, 4]


def test_shards_number_rows_without_gaps_and_keep_copies_together(spark, documents):
    rows = ODD_ROWS + [(100 + i, f"text {i % 90}", "a") for i in range(300)]
    placed = sharding.shard(documents(rows), 5).collect()
    assert len(placed) == len(rows)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert max(Counter(c for c, _ in {(r.text_crc32, r.shard) for r in placed}).values()) == 1
    assert sharding.shard(documents([]), 5).count() == 0


def test_shared_lines_stay_in_the_largest_id_only(spark, documents):
    line = "A line of more than forty characters that is shared."
    rows = [(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\nend", "a") for i in range(5)] + ODD_ROWS
    kept = {r["row"].doc_id: r for r in line_dedup.drop_shared_lines(documents(rows)).collect()}
    assert [kept[i].n_dropped for i in (0, 3)] == [1, 1] and kept[0].kept == "own 0\nend"
    assert kept[4].n_dropped == 0 and (kept[7].n_lines, kept[7].n_dropped) == (1, 0)
    assert line_dedup.without_shared_lines(documents(rows)).columns == documents(rows).columns
    assert line_dedup.drop_shared_lines(documents(rows[:4])).where("n_dropped > 0").count() == 0
    assert line_dedup.drop_shared_lines(documents([])).count() == 0


def plain_line_dedup(rows):
    """Expected (id, lines, dropped lines, digest) of each (id, text)."""
    blank = " \t\n\v\f\r"
    lower = str.maketrans(ascii_uppercase, ascii_uppercase.lower())
    keys = [[line.strip(blank).translate(lower) for line in (text or "").split("\n")] for _, text in rows]
    holders = {}
    for (i, _), found in zip(rows, keys):
        for key in found:
            if len(key) >= 40:
                holders.setdefault(key, set()).add(i)
    out = []
    for (i, text), found in zip(rows, keys):
        kept = [line for line, key in zip((text or "").split("\n"), found)
                if len(holders.get(key, ())) < 5 or i == max(holders[key])]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out.append((i, len(found), len(found) - len(kept), digest))
    return sorted(out)


def test_line_dedup_of_all_documents_equals_brute_force(spark, data_dir):
    for size in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, size)
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = sorted(map(tuple, line_dedup.deduplicated_lines(spark, folder).collect()))
        assert found == plain_line_dedup([tuple(r) for r in docs])


def test_texts_of_very_many_shared_lines_lose_them_all(spark, documents):
    shared = [f"line {i} that every one of the long texts has, in the same place" for i in range(50_000)]
    rows = [(i, "\n".join([f"start {i}", *shared, "", f"end {i}"]), "a") for i in range(5)]
    rows.append((0, "\n".join(["other part of the first", shared[7], shared[7]]), "a"))
    kept = line_dedup.drop_shared_lines(documents(rows)).select("row.doc_id", "n_dropped", "kept").collect()
    assert sorted((r.doc_id, r.n_dropped) for r in kept) == [(0, 2), (0, 50_000), (1, 50_000), (2, 50_000), (3, 50_000), (4, 0)]
    assert {r.kept for r in kept if r.doc_id < 4} == {f"start {i}\n\nend {i}" for i in range(4)} | {"other part of the first"}


def test_near_duplicate_groups_equal_brute_force(spark, documents):
    made = random.Random(6)
    rows, base = list(ODD_ROWS), [f"w{made.randrange(10**6)}" for _ in range(60)]
    for i in range(400):  # a large group of near copies, some of them too far apart to be linked directly
        words = list(base)
        for _ in range(made.randrange(5)):
            words[made.randrange(len(words))] = f"x{made.randrange(10**6)}"
        rows.append((100 + i, " ".join(words), "a"))
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(documents(rows), 3, 85).collect()}
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split(" ") if i != 5 else [text]
        words = [w for w in words if w.strip()]
        if i is not None and words:
            sets[i] = frozenset(zip(words, words[1:], words[2:])) or frozenset([tuple(words)])
    group = {i: i for i, _, _ in rows if i is not None}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: g for i, g in found.items() if i is not None} == group
    assert found[None] is None
    assert near_duplicates.group_near_duplicates(documents([])).count() == 0


def test_top_k_equals_brute_force(spark):
    made = np.random.default_rng(7)
    vectors = [(i, (made.integers(-3, 4, 6) / 8).tolist()) for i in range(400)]
    odd = [(450, None), (500, [None] * 6), (550, [float("nan")] * 6), (None, [1.0] * 6), (600, []), (7, vectors[7][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in [*vectors, odd[-1]]]
    expected = []
    for i, v in whole:
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for j, w in whole if j != i)[:5]
            expected += [(i, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k.top_k(table).collect())) == sorted(expected)
    assert top_k.top_k(table.where("vec_id < 0")).count() == 0


def test_pipeline_stages_accept_odd_and_no_rows(spark, documents, tmp_path):
    for rows in (ODD_ROWS, []):
        folder = str(tmp_path / str(len(rows)))
        docs = documents(rows)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(6, 1), (None, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        assert corpus_pipeline.run(spark, folder).count() >= 0
