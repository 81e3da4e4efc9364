"""Large families of similar texts, made for the tests, whose members are mostly too different to be linked."""

import random

import pytest

from gridlake.llm import near_duplicates


def family(size, changed, vocabulary, seed=3):
    """Copies of one text of 120 words in each of which ``changed`` words are others."""
    made = random.Random(seed)
    base = [f"w{i}" for i in range(120)]
    for i in range(size):
        words = list(base)
        for at in made.sample(range(120), changed if i % 10 else 2 * changed // 3):
            words[at] = f"x{made.randrange(vocabulary)}"
        yield i, " ".join(words), "a"


def brute_force(rows, percent):
    sets = {i: set(zip(w, w[1:], w[2:])) for i, w in ((i, text.split()) for i, text, _ in rows)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.fixture
def copies(monkeypatch):
    """Counts the rows that are sent to blocks, with blocks small enough for the families here."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    placed, sent = near_duplicates.in_blocks, []

    def counted(members, apart):
        rows = placed(members, apart)
        sent.append(rows.count())
        return rows

    monkeypatch.setattr(near_duplicates, "in_blocks", counted)
    return sent


@pytest.mark.parametrize(("changed", "vocabulary"), [(3, 10**6), (3, 4), (5, 40)])
def test_groups_of_a_large_family_equal_brute_force(spark, documents, copies, changed, vocabulary):
    rows = list(family(250, changed, vocabulary))
    found = near_duplicates.group_near_duplicates(documents(rows), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force(rows, 85)
    assert copies[0] > 0


def test_compared_copies_grow_with_the_family(spark, documents, copies):
    for size in (300, 1200):
        near_duplicates.group_near_duplicates(documents(list(family(size, 6, 10**6))), 3, 85).count()
    assert copies[1] <= 5 * max(copies[0], size)
