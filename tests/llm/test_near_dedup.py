import random

import numpy as np
import pytest

from tillsight.llm.components import components
from tillsight.llm.near_dedup import (_most_similar, _WordHashes, joining_pairs, near_duplicates,
                                      probability_jaccard, shingle_bags, signatures)


def plain_similarity(a, b):
    a, b = (dict(zip(*(x.tolist() for x in s), strict=True)) for s in (a, b))
    return sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in a.keys() | b.keys())
               for d in a.keys() & b.keys())


def test_estimate_and_exact_similarity():
    rng = np.random.default_rng(0)
    a = (np.arange(80, dtype=np.uint64), rng.integers(1, 5, 80))
    b = (np.arange(20, 120, dtype=np.uint64), rng.integers(1, 5, 100))
    exact = probability_jaccard(a, b)
    assert abs(exact - plain_similarity(a, b)) < 1e-12
    doc = np.repeat([0, 1], [80, 100])
    own = signatures(doc, np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), 2, 4000)
    assert abs((own[0] == own[1]).mean() - exact) < 0.04


def test_shingles():
    doc, _, count = shingle_bags(["a b c d e f", "", "A b", "x x x x x x x"], _WordHashes())
    assert np.bincount(doc, minlength=4).tolist() == [2, 0, 1, 1] and count.tolist() == [1, 1, 1, 3]


def test_components(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}


def test_groups_equal_brute_force(spark):
    rng = random.Random(6)
    def text(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        base = text(150)
        for edits in (0, 0, 1, 2, 3, 6, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(text(100)) for _ in range(30)] + [None, "", "  ", "two words", "Two  words", "w " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs.selectExpr("*", "1 AS node")).collect()}
    hashes = _WordHashes()
    bags = [shingle_bags([t or ""], hashes)[1:] for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if probability_jaccard(bags[i], bags[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i] for i in range(len(texts))] == group
    assert near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("links", [
    [],
    [(5, 5)],
    [(1, 2), (2, 1), (1, 2)],
    [(9, 1), (9, 2), (9, 3)],
    [(i, i + 1) for i in range(40)],
    [(1, 7), (7, 3), (3, 9), (4, 8), (8, 6), (10, 11), (11, 10)],
])
def test_components_are_named_by_their_smallest_node(spark, links):
    names = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in names:
        for a, b in links:
            if a != b:
                names[a] = names[b] = min(names[a], names[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted(names.items())


def test_members_that_the_hub_does_not_resemble_find_each_other():
    """Every text of a bucket against every other, in one tile and in two."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(70):
        copy = list(base) + ["again and again and again and again"] * rng.randint(0, 2)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(120)] = f"new{rng.randrange(30)}"
        texts.append(" ".join(copy))
    texts = list(dict.fromkeys(texts)) + ["", "other words"]
    doc, shingle, count = shingle_bags(texts, _WordHashes())
    bags = [(shingle[doc == i], count[doc == i]) for i in range(len(texts))]
    exact = np.array([[probability_jaccard(a, b) for b in bags] for a in bags])
    every = np.arange(len(texts))
    others = every[:, None] != every
    assert (_most_similar(doc, shingle, count, every, every, len(texts)) >= exact - 1e-5)[others].all()
    want = list(every)
    for i, j in zip(*np.nonzero(exact >= 0.8), strict=True):
        want = [min(want[i], want[j]) if g in (want[i], want[j]) else g for g in want]
    assert 5 < len(set(want)) < len(texts) - 5
    half = len(texts) // 2
    for tiles in ([(every, every)], [(every[:half], every[:half]), (every[:half], every[half:]), (every[half:], every[half:])]):
        found = [p for a, b in tiles for p in joining_pairs(texts, every.copy(), a, b, 0.8)]
        assert all(exact[i, j] >= 0.8 for i, j in found)
        got = list(every)
        for i, j in found:
            got = [min(got[i], got[j]) if g in (got[i], got[j]) else g for g in got]
        assert got == want
