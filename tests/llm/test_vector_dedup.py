import numpy as np

from tillsight.llm import vector_dedup
from tillsight.llm.vector_dedup import near_duplicate_vectors


def brute_force(rows, least):
    unit = {}
    for i, v, label in rows:
        x = None if v is None or None in v else np.array(v, float)
        if label is not None and x is not None and len(x) and np.isfinite(x).all() and (x != 0).any():
            unit[i] = (label, x / np.linalg.norm(x))
    links = {i: {j for j in unit if j != i and unit[i][0] == unit[j][0] and len(unit[i][1]) == len(unit[j][1])
                 and unit[i][1] @ unit[j][1] >= least} for i in unit}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        yield i, (len(links.get(i, ())), min(seen), min(seen) == i)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    rng = np.random.default_rng(3)
    rows = []
    for c in range(25):
        centre = rng.standard_normal(16)
        for _ in range([1, 2, 5, 200][c % 4] if c < 8 else 1 + c % 3):
            rows.append((len(rows), (centre + 0.12 * rng.standard_normal(16)).tolist(), c % 3))
    rows += [(len(rows) + i, v, label) for i, (v, label) in enumerate([
        (None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None, 1.0], 1), ([1.0] * 16, None),
        ([1.0] * 16, None), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([2.0, 4.0], 2), ([float("inf"), 1.0], 1)])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_duplicate_vectors(table.selectExpr("*", "1 AS unit")).collect()}
    assert got == dict(brute_force([tuple(r) for r in table.collect()], 0.98))
    assert near_duplicate_vectors(table.limit(0)).collect() == []


def test_pairs_beside_a_large_group_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    rng = np.random.default_rng(5)
    middle = 4 * np.eye(32)[0]
    vectors = [middle + 0.01 * rng.standard_normal(32) for _ in range(400)]
    for _ in range(200):
        one = middle + 0.5 * rng.standard_normal(32)
        vectors += [one, one + 0.02 * rng.standard_normal(32)]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert got == dict(brute_force(rows, 0.98))
