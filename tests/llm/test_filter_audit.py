import random
import re
from itertools import permutations

import numpy as np
import pytest

from tillsight.llm.filter_audit import audit_filters, failed_filters, removal_steps


def fails(name, doc, docs):
    """The five rules, one document at a time."""
    text = doc["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if name == "A":
        return len(words) < 200
    if name == "B":
        return 100 * len(set(words)) < 50 * len(words)
    if name == "C":
        return 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
    if name == "D":
        return re.search(r"[#$%&*|]", text) is not None
    return any((d["text"] or "") == text and d["doc_id"] < doc["doc_id"] for d in docs)


def brute_force(docs, labels):
    """Every order applied filter by filter, as a pipeline would."""
    out = {}
    failed = {d["doc_id"]: {f for f in "ABCDE" if fails(f, d, docs)} for d in docs}
    for part in {d["lang"] or "" for d in docs}:
        own = [d["doc_id"] for d in docs if (d["lang"] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                left -= gone
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in failed[i] for i in own) - len(gone),
                    sum(failed[i] == {f} for i in own), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def _documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for i in range(90):
        text = " ".join(rng.choices(words[:rng.choice([40, 400])], k=rng.choice([0, 5, 199, 200, 260])))
        text += rng.choice(["", "", " A#", " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGHIJKLMNOPQRSTUVWXYZ", "\x85\xa0é"])
        docs.append((i, text, rng.choice(["en", "de", None, ""])))
    docs += [(100 + i, docs[i % 7][1], "en") for i in range(20)]
    return [*docs, (200, None, "fr"), (201, "", "fr"), (202, " \t\n", "fr")]


def test_equals_every_order_applied_in_turn(spark):
    rows = _documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i, _, _ in rows if i % 3}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS failed", "2 AS n")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None), (999, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(failed_filters(docs, known)).collect()}
    assert got == brute_force([dict(zip(("doc_id", "text", "lang"), r)) for r in rows], labels)


def test_steps_of_three_filters():
    orders = np.array([[2, 0, 1], [0, 1, 2]])  # third, first, second; and in turn
    masks = np.array([[1, 1, 0], [0, 0, 1], [0, 0, 0]], bool)
    assert removal_steps(masks, orders).tolist() == [[1, 0], [0, 2], [3, 3]]


def test_odd_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(failed_filters(docs, labels)).collect() == []
    same = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (4, "a", "x"), (4, "a", "x"), (5, "a", "x")],
                                 docs.schema)
    assert sorted(r.failed for r in failed_filters(same, labels).collect()) == [1, 1, 1, 1, 17]
    with pytest.raises(ValueError):
        audit_filters(failed_filters(docs, labels), "ABCDEFG")
