"""Connected components against a search on one machine."""

import random

from tillsight.llm.components import components


def smallest_reachable(edges):
    """node -> smallest connected node, by relabelling one edge after another."""
    label = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((label[a], label[b]))
        label = {node: low if at == high else at for node, at in label.items()}
    return label


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(5)
    path = [(n, n + 1) for n in range(40)]
    star = [(199, n) for n in range(100, 160)]
    links = [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    edges = [*path, *star, *links, (500, 501), (501, 500), (500, 501)]
    rng.shuffle(edges)
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(8)).collect()
    expected = {node: low for node, low in smallest_reachable(edges).items()
                if any(a != b and node in (a, b) for a, b in edges)}
    assert len(found) == len(expected)
    assert {row.node: row.component for row in found} == expected


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
