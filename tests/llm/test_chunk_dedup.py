import hashlib
import random

import numpy as np

from tillsight.llm.chunk_dedup import remove_repeated_chunks
from tillsight.llm.gear import GEAR, cut_points, gear_hash


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


def test_hash_depends_on_the_last_32_values_only():
    values = np.random.default_rng(0).integers(0, 256, 500)
    for i in (0, 1, 5, 31, 32, 499):
        want = sum(int(GEAR[v]) << k for k, v in enumerate(values[max(0, i - 31):i + 1][::-1].tolist()))
        assert int(gear_hash(values)[i]) == want % 2**32
    ends = cut_points(np.zeros(1000, np.uint8), 5, 16, 96)
    assert ends[-1] == 1000 and max(np.diff([0, *ends])) <= 96


def test_shared_passages_go_but_for_the_first(spark):
    rng = random.Random(2)
    passage = words(rng, 80)
    texts = [words(rng, 60) + " " + passage + " " + words(rng, rng.randint(1, 90)) for _ in range(40)]
    texts += [words(rng, 300) for _ in range(10)] + [None, "", "a" * 300_000, words(rng, 10)]
    texts += [texts[45]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in remove_repeated_chunks(docs.selectExpr("*", "1 AS row_id")).collect()}
    assert len(got) == len(texts)
    assert got[0].n_removed == 0 and got[0].n_repeated > 0.6 * len(passage)
    for i in range(1, 40):
        assert 0.6 * len(passage) < got[i].n_removed <= len(passage) + 2
        assert got[i].kept_sha256 == hashlib.sha256(got[i].kept.encode()).hexdigest()
    assert all(got[i].n_removed == 0 for i in range(40, 52)) and got[53].n_removed == 0
    assert got[54].kept == "" and got[52].n_removed > 299_000
    assert remove_repeated_chunks(docs.limit(0)).collect() == []
