import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm.hard_negatives import SortedLists, mine_hard_negatives


def brute_force(rows, is_anchor, wanted=5):
    whole = [(i, y, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, y in rows
             if y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in whole:
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, y) for i, y, w in whole if len(w) == len(v))
        for p, i, _ in [s for s in scores if s[2] == label and s[1] != a][:wanted]:
            hard = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:wanted]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("tiles", [(1024, 4096), (7, 50)])
def test_equals_brute_force(spark, tiles):
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], rng.randrange(4)) for i in range(400)]
    rows += [(400 + i, rows[3][1], rng.randrange(4)) for i in range(90)]  # one very common vector
    rows += [(1000, None, 1), (1010, [1.0] * 6, None), (1020, [], 1), (1030, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
             (1040, [math.nan] * 6, 1), (1050, [math.inf] * 6, 1), (1060, [0.0] * 6, 2), (1070, [0.5] * 3, 2),
             (1071, [0.5] * 3, 2), (1072, [0.45] * 3, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("anchor", F.lit(0))
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_tile=tiles[0], row_tile=tiles[1]).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got)) == want and len(want) > 500


def test_tiles_meet_in_every_partition(spark):
    """Pairs of tiles spread over many partitions are all compared."""
    rng = random.Random(12)
    rows = [(i, [rng.gauss(0.5, 1) for _ in range(4)], rng.randrange(3)) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_tile=10, row_tile=20).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0)


def test_stops_before_reading_whole_lists():
    """The two rows near the anchor lead every list, so the others are never scored."""
    vectors = np.r_[[[90, 90], [80, 80]], np.random.default_rng(1).integers(-9, 9, (1000, 2))]
    lists = SortedLists(np.arange(1002), np.zeros(1002), vectors)
    seen = next(lists.accesses(np.array([5, 5])))
    assert len(seen[0]) < 20 and seen[1] < 5 * 18
    assert lists.best(np.array([5, 5]), np.ones(1002, bool), [(None, None)], 2) == [[(900, 0), (800, 1)]]


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(table, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1)], table.schema)
    assert mine_hard_negatives(one, F.lit(True)).collect() == []
