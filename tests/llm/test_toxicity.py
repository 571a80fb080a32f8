"""The words that stand for insults in these tests are made up."""

import random

import numpy as np

from tillsight.llm.toxicity import (SpanTagger, _layout, _messages, fit_on_labels, score_documents, train_tagger,
                                    without_toxic)


def texts(rng, n):
    for i in range(n):
        words = ["".join(rng.choices("abcde", k=rng.randint(1, 6))) for _ in range(rng.randint(5, 200))]
        toxic = i % 3 == 0
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), "zorg" + rng.choice(["", "en", "ab", "x"]))
        yield " ".join(words), toxic


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    odds, move = rng.random(5) * 3, rng.random((2, 2)) + 0.1
    forward, backward = _messages(odds.reshape(5, 1), move)
    total, toxic = 0.0, np.zeros(5)
    for tags in np.ndindex(*[2] * 5):
        weight = np.prod([odds[t] if y else 1 for t, y in enumerate(tags)])
        weight *= np.prod([move[a, b] for a, b in zip(tags, tags[1:], strict=False)])
        total += weight
        toxic += weight * np.array(tags)
    joint = (forward * backward).ravel()
    assert np.allclose(joint / (1 + joint), toxic / total)
    cells, steps, n = _layout(np.array([3, 0, 300]))
    assert len(set(cells.tolist())) == 303 and cells.max() < steps * n and n == 4


def test_held_out_documents(spark):
    rows = [(i, t, y) for i, (t, y) in enumerate(texts(random.Random(2), 900))]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x"),
                                 (9002, "12 .", "x"), (9003, "a " * 100_000 + "zorgen", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(5, None), (None, 1)], "doc_id long, toxic int")
    tagger = fit_on_labels(docs, labels)
    got = {r.doc_id: r for r in score_documents(docs, tagger).collect()}
    held = [(got[i].predicted == 1, y, t, got[i].spans) for i, t, y in rows if got[i].held_out]
    assert len(held) > 150 and sum(p == y for p, y, *_ in held) >= 0.98 * len(held)
    for predicted, _, text, spans in held:
        if predicted and spans:
            assert any(text[int(a):int(b)].startswith("zorg") for a, b in (s.split(":") for s in spans.split(",")))
    assert [got[i].score for i in (9000, 9001, 9002)] == [0, 0, 0] and got[9003].predicted == 1
    kept = {r.doc_id for r in without_toxic(docs, tagger).collect()}
    assert kept == {i for i, r in got.items() if r.predicted == 0}
    assert score_documents(docs.limit(0), tagger).collect() == []


def test_one_class_marks_nothing():
    assert max(train_tagger(["a b"], [True]).marginals(["a"])) < 1e-9
    assert train_tagger([], []).marginals([]) == []


def test_a_long_text_is_one_chain():
    rng = np.random.default_rng(4)
    tagger = SpanTagger({"a$": 1.5, "b$": -0.5}, -0.3, np.array([[1, 0.05], [1, 30.0]]))
    words = ["ab"[i] for i in rng.integers(0, 2, 1000)]
    own = np.exp([1.2 if w == "a" else -0.8 for w in words])
    forward, backward = [np.array([1, own[0]])], [np.ones(2)]
    for o in own[1:]:
        step = forward[-1] @ tagger.move * [1, o]
        forward.append(step / step.sum())
    for o in own[:0:-1]:
        step = tagger.move @ (backward[-1] * [1, o])
        backward.append(step / step.sum())
    both = np.array(forward) * backward[::-1]
    assert np.allclose(tagger.marginals(words), both[:, 1] / both.sum(1))
