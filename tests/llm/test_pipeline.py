"""The stages of the corpus pipeline on a small corpus with a known outcome. Insults,
addresses and numbers are made up for the test."""

import os

import pytest

import corpus_pipeline
from tillsight.llm.common import stored
from tillsight.session import scratch_path

CLEAN = " ".join(f"word{i}" for i in range(120))
TEXTS = {
    1: CLEAN, 2: CLEAN.replace(" ", "  ", 1), 3: CLEAN.replace("word60", "other"), 4: "write to jo@example.org today",
    5: "you zorgen of a fool", 6: None, 7: "", 8: "something else entirely",
}


def test_every_stage(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    labelled = [(100 + i, f"{a} {b} is {'zorgen ' * y}{b}{a}ly number{i}", y)
                for i, (a, b) in enumerate((a, b) for a in "abcdefghij" for b in "klmnopqrst")
                for y in [(ord(a) + ord(b)) % 2]]
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame([(i, y) for i, _, y in labelled], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = [(i, t, "x", None if t is None else len(t), i, -i, "h", "s") for i, t in
            [*TEXTS.items(), *((i, t) for i, t, _ in labelled)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, _row long, _n long, "
                                       "_h1 string, _spans string")
    stages, kept = dict(corpus_pipeline.STAGES), []
    for name in ("toxicity", "exact dedup", "near dedup", "personal data"):
        after = stored(stages[name](spark, docs, folder), "stage")
        assert after.columns == docs.columns
        found = {r.doc_id: r for r in after.collect()}
        kept.append({i for i in found if i < 100})
        assert all((r._row, r._n, r._h1, r._spans) == (i, -i, "h", "s") for i, r in found.items())
        docs = after
    assert kept[0] == {1, 2, 3, 4, 6, 7, 8} and not any(y for i, _, y in labelled if i in found)
    assert kept[1] == {2, 3, 4, 6, 8} and kept[2] == kept[3] == {2, 4, 6, 8}
    assert found[4].text == "write to <email> today" and found[4].n_chars == 22 and found[6].text is None
    assert found[8].text == TEXTS[8]
    pieces = stages["packing"](spark, docs, folder).collect()
    assert {r.doc_id for r in pieces} == set(found)
