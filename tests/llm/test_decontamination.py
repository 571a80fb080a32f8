import random
import re

import pytest

from tillsight.llm.decontamination import find_benchmark_text, remove_benchmark_text

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(docs, items, window=10):
    """Every window of every item, looked for at every place of every document."""
    out = {}
    for doc, text in docs:
        words, hit, found = _WORDS.findall(_lower(text)), set(), set()
        for item, question in items:
            own = _WORDS.findall(_lower(question))
            n = min(window, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} if item is not None else set()
        out[doc] = (len(words), len(hit), sorted(found), bool(hit))
    return out


def _random_tables(seed):
    rng = random.Random(seed)
    words = ["a", "B", "b", "é", "É", "7", "x-y", "c,", " ", "K", "end.", "漢字"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(30)]
    items += [(1, items[0][1]), (50, items[5][1]), (None, "only here and nowhere else"), (51, None), (52, "")]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(60)]
    docs += [(100 + i, f"{rng.choice(docs)[1]} {text or ''}! {rng.choice(docs)[1]}") for i, (_, text) in enumerate(items)]
    return [*docs, (900, None), (901, ""), (902, "Only HERE and nowhere, else"), (903, "z " * 50_000)], items


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_equals_brute_force(spark, block_bytes):
    docs, items = _random_tables(3)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS hits", "2 AS row")
    found = find_benchmark_text(table, spark.createDataFrame(items, "item_id long, text string"),
                                block_bytes=block_bytes).collect()
    want = brute_force(docs, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == want
    assert sum(w[3] for w in want.values()) > 30 and len(found) == len(docs)


def test_removes_passages_or_documents(spark):
    question = "What is the third letter of the word that follows this one"
    docs = spark.createDataFrame(
        [(1, f"Before. {question.upper()}? After it.", "x"), (2, "What is the third letter of the alphabet", "y"),
         (3, None, "z"), (3, None, "z")], "doc_id long, text string, `row` string")
    items = spark.createDataFrame([(question,)], "text string")
    cut = sorted(map(tuple, remove_benchmark_text(docs, items).collect()))
    assert cut == [(1, "Before. ? After it.", "x"), (2, "What is the third letter of the alphabet", "y"),
                   (3, None, "z"), (3, None, "z")]
    left = remove_benchmark_text(docs, items, whole_documents=True)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(docs, items).collect() == []
    row = find_benchmark_text(spark.createDataFrame([(1, "a b")], docs.schema), items).first()
    assert tuple(row) == (1, 2, 0, [], [], False)
