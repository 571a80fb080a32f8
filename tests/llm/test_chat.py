"""Conversations in these tests are made up for them."""

import hashlib
import random

from tillsight.llm.chat import (IncrementalRenderer, escape, format_conversations, marked_turns,
                                read_back, read_turns, unescape)

PARTS = ["\\", "###", "### ", "</turn>", "</turn>\n", ": ", "assistant", "a", "\n", "é", "#", "<", ":"]


def test_control_strings_survive():
    rng = random.Random(3)
    for _ in range(3000):
        turns = [("".join(rng.choices(PARTS, k=rng.randint(0, 3))), "".join(rng.choices(PARTS, k=rng.randint(0, 9))))
                 for _ in range(rng.randint(0, 4))]
        assert read_turns(marked_turns(turns)) == turns
        assert all(unescape(escape(t)) == t for _, t in turns)


def test_spans_of_a_template_with_a_preamble():
    def template(turns):
        return "<s>" + "".join(f"[{r}|{t}]" for r, t in turns)

    renderer, whole = IncrementalRenderer(template, window=2), "<s>"
    for i in range(9):
        text = "]x" * i
        new, start, end, rewrites = renderer.add("user", text)
        assert new[start:end] == text and not rewrites
        whole += new
    assert whole == template([("user", "]x" * i) for i in range(9)])


def test_rewritten_history_is_reported():
    def last_thought_only(turns):
        return "".join(t if i == len(turns) - 1 else t.split("|")[-1] for i, (_, t) in enumerate(turns))

    renderer = IncrementalRenderer(last_thought_only)
    assert [renderer.add("assistant", t)[3] for t in ("a", "thought|b", "c")] == [False, False, True]


def test_templates_see_the_whole_conversation(spark):
    def strict(turns):
        assert all(r == ("user", "assistant")[i % 2] for i, (r, _) in enumerate(turns[1:]))
        return "".join(f"[{t}|{turns[0][1]}]" for _, t in turns[1:])

    def forgetful(turns):
        return "".join("-" if i < len(turns) - 30 else t for i, (_, t) in enumerate(turns))

    said = [("system", "be kind"), *((("user", "assistant")[i % 2], f"t{i}") for i in range(40))]
    turns = spark.createDataFrame([(1, i, *t) for i, t in enumerate(said)], "conv_id long, turn int, role string, text string")
    rows = format_conversations(turns, strict).orderBy("position").collect()
    assert "".join(r.formatted for r in rows) == strict(said) and not any(r.rewrites for r in rows)
    renderer = IncrementalRenderer(forgetful)
    assert [renderer.add(*t)[3] for t in said] == [False] * 30 + [True] * 11


def test_read_back_equals_the_turns(spark):
    rows = [(1, 2, "assistant", "b: </turn>"), (1, 1, "user", None), (1, 2, "assistant", "b: </turn>"),
            (2, None, None, "x" * 100_000), (None, 1, "assistant", "n"), (3, 1, "system", "")]
    rows += [(4, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(turns.selectExpr("*", "1 AS position"))).collect()}
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn or 0, role or "", text or ""))
    assert set(got) == set(by_conv)
    for conv, said in by_conv.items():
        said.sort()
        loss = "".join(t for _, r, t in said if r == "assistant")
        r = got[conv]
        assert r.n_turns == len(said) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for _, a, t in said).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert read_back(format_conversations(turns.limit(0))).collect() == []
