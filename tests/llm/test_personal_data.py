"""The identifiers in these tests are made up for them."""

import random
import re
import time

from tillsight.llm.personal_data import (KINDS, _identifiers, base_spans, find_personal_data, luhn_valid,
                                         mask_personal_data)

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub(r"\D", "", m[0], flags=re.ASCII)
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                  "card": 12 <= len(digits) <= 19 and luhn_valid(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_formats_equal_the_plain_patterns():
    rng = random.Random(4)
    alphabet = ["a", "_", ".", "@", "-", "+", " ", "1", "25", "0", "(", ")", "é", "%", "4242424242424242", "x@y.z"]
    for _ in range(20000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 30)))
        assert base_spans(text) == plain_spans(text), text
    assert base_spans("a" * 100_000 + "@b.c") == [(0, 0, 100_004)]
    assert luhn_valid("4242424242424242") and not luhn_valid("4242424242424241")


def test_context_finds_unseen_identifiers(spark):
    phones = [f"please call me +1 555 {i:03d} {7 * i:04d} today" for i in range(100, 160)]
    texts = [*phones, "please call me 5551234 today", "the parcel number 5551234 arrived", None, "",
             "order 77001 of 3000 parts", "please call me +1 555 100 0700 today"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert got[0].spans == "phone:15:30" and got[0].n_phone == 1
    assert got[60].spans == "phone:15:22" and got[60].n_phone == 0
    assert [got[i].spans for i in (61, 62, 63, 64)] == [""] * 4
    clean = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert clean[0] == clean[60] == clean[65] == "please call me <phone> today"
    assert clean[62] is None and clean[61] == texts[61] and len(clean) == len(texts)
    assert find_personal_data(docs.limit(0)).collect() == [] == mask_personal_data(docs.limit(0)).collect()


def test_context_finds_whole_identifiers(spark):
    texts = [f"please call me +1 555 {i:03d} {7 * i:04d} today" for i in range(100, 160)]
    texts += [f"now write to user{i}@example.org today" for i in range(60)]
    numbers = ["555 123 4567", "(555) 123-4567", "12-34-56", "555.123 4567", "AB12 CD34", "7" * 70]
    texts += [f"please call me {n} today" for n in numbers]
    texts += [f"now write to {a} today" for a in ("jane at example dot org", "jane dot doe (at) example [dot] org")]
    texts += ["please call me 5551234 10.0.0.1", "please call me 5551234. 20 people came"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()][120:]
    assert clean == ["please call me <phone> today"] * 6 + ["now write to <email> today"] * 2 + [
        "please call me <phone> <ip>", "please call me <phone>. 20 people came"]


def test_scanning_time_grows_with_the_text():
    for text in ("1" * 1_000_000, "a dot " * 100_000, ("a" * 50_000 + " ") * 10 + "b" * 200_000 + "@", "1.1." * 200_000):
        start = time.perf_counter()
        spans = base_spans(text)
        list(_identifiers(text, spans))
        assert time.perf_counter() - start < 20


def test_address_matches_start_like_the_plain_pattern():
    rng, plain = random.Random(3), re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("12.@a- ", weights=[4, 4, 6, 2, 3, 1, 1], k=60))
        spans = base_spans(text)
        assert [(s, e) for s, k, e in spans if k == 1] == [
            m.span() for m in plain.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s, e) for s, k, e in spans if k == 0] == [m.span() for m in mail.finditer(text)]
