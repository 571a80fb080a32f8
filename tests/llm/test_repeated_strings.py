import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tillsight.llm.repeated_strings import remove_repeated_strings, string_ranks, window_runs
from tillsight.session import scratch_root


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_equals_brute_force(spark):
    rng = random.Random(8)
    def text(n, letters="abcdefgh é"):
        return "".join(rng.choices(letters, k=n))
    shared = [text(n) for n in (49, 50, 51, 60, 130, 400)]
    texts = []
    for _ in range(60):
        parts = [text(rng.randint(0, 90)) for _ in range(4)]
        for i in range(3):
            s = rng.choice(shared)
            a = rng.randint(0, len(s) // 2)
            parts.insert(2 * i + 1, s[a:rng.randint(a, len(s))] if rng.random() < 0.6 else s)
        texts.append("".join(parts))
    texts += [None, "", "a" * 700, "ab" * 300, text(3000, "ab"), texts[0], texts[1], text(49), text(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeated_strings(docs.selectExpr("*", "1 AS row_id"), 50).collect()}
    want = dict(enumerate(brute_force(texts, 50)))
    assert got == want
    assert remove_repeated_strings(docs.limit(0)).collect() == []


@pytest.mark.parametrize("length", [1, 2, 7, 16, 40, 64])
def test_equal_strings_have_equal_ranks(length):
    data = bytes(random.Random(length).choices(b"ab", k=4000))
    ranks = [tuple(r) for r in string_ranks(np.frombuffer(data, np.uint8), length).T.tolist()]
    strings = [data[i:i + length] for i in range(len(data) - length + 1)]
    assert len(ranks) == len(strings)
    assert len(set(ranks)) == len(set(strings)) == len(set(zip(ranks, strings, strict=True)))


@pytest.mark.parametrize("length", [7, 73, 137, 200])
def test_ranks_can_be_made_for_some_positions_only(length):
    data = np.frombuffer(random.Random(length).randbytes(3000), np.uint8)
    at = np.array([0, 5, 5, 1234, 3000 - length])
    assert (string_ranks(data, length, at) == string_ranks(data, length)[:, at]).all()


def test_texts_searched_together_have_the_runs_they_have_alone():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abc ", k=n)) for n in (0, 199, 200, 201, 5, 900, 0, 1500, 30)]
    ends = np.cumsum([len(t) for t in texts])
    alone = [np.stack(window_runs(t, np.array([len(t)]), 200)) + end - len(t) for t, end in zip(texts, ends, strict=True)]
    together = np.stack(window_runs(b"".join(texts), ends, 200))
    assert together.tolist() == np.concatenate(alone, axis=1).tolist()
    assert (np.diff(together[:2], axis=0)).sum() == sum(max(len(t) - 199, 0) for t in texts)


def test_nothing_stays_in_scratch_but_what_the_result_reads(spark):
    folder = Path(scratch_root(spark))
    before = set(folder.iterdir())
    docs = spark.createDataFrame([(i, "ab c" * 100) for i in range(5)], "doc_id long, text string")
    left = remove_repeated_strings(docs)
    assert {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before} == {"string-texts", "repeated-windows"}
    assert {r.n_removed for r in left.collect()} == {400}
