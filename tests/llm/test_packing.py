import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillsight.llm.common import tokenizer_file
from tillsight.llm.packing import WordEncoder, pack_documents, plan_sequences, unpack, with_checksums

PARTS = ["a", "B", " ", "\n", "\x85", "\xa0", "\x1c", "é", "e\u0301", "İ", "Σ", "'s", "23", ",", ".", "漢", "<|endoftext|>"]


@pytest.fixture(scope="module")
def file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return tokenizer_file("word_bpe_49k.json")


def test_same_ids_as_the_library(file):
    rng, library, own = random.Random(7), Tokenizer.from_file(file), WordEncoder(file, cached_words=500)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 60)))
        assert own(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("many", [1, 50])
def test_plan_holds_every_piece_and_is_nearly_full(many):
    rng = random.Random(many)
    histogram = Counter(min(64, int(rng.expovariate(0.05)) + 1) for _ in range(2000))
    histogram = {n: k * many for n, k in histogram.items()}
    plan, placed = plan_sequences(histogram, 64, 60), Counter()
    for lengths, n in plan:
        assert sum(lengths) <= 64
        for length in lengths:
            placed[length] += n
    assert placed == histogram
    bound = -(-sum(n * k for n, k in histogram.items()) // 64)
    assert sum(n for _, n in plan) <= bound * 1.01 + 1
    assert plan_sequences({}, 64) == []


def test_plan_is_nearly_full_without_short_pieces():
    rng = random.Random(1)
    histogram, placed = Counter(rng.randint(300, 1500) for _ in range(100_000)), Counter()
    plan = plan_sequences(histogram)
    for lengths, n in plan:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += n
    assert placed == histogram
    assert sum(n for _, n in plan) <= sum(n * k for n, k in histogram.items()) / 2048 * 1.003


def test_sequences_hold_the_documents(spark, file):
    rng = random.Random(1)
    texts = [" ".join(["cat", "dog", "bird"][rng.randrange(3)] for _ in range(rng.randint(0, 90))) for _ in range(150)]
    texts += [None, "", "", "cat " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    packed = pack_documents(docs.selectExpr("*", "1 AS length"), file, 128)
    rows = packed.collect()
    sequences, pieces = dict(unpack(packed)), defaultdict(list)
    for r in rows:
        assert sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids)
        pieces[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
    assert sum(r.length for r in rows) * 4 == sum(map(len, sequences.values()))
    assert max(map(len, sequences.values())) <= 4 * 128
    encode = WordEncoder(file)
    for i, text in enumerate(texts):
        assert b"".join(p for *_, p in sorted(pieces[i])) == encode(text or "") + b"\0" * 4
        assert [s for _, s, _ in sorted(pieces[i])] == [128 * k for k in range(len(pieces[i]))]
    assert {r.ids_crc32 for r in with_checksums(packed).collect()} == {zlib.crc32(bytes(r.ids)) for r in rows}
    assert pack_documents(docs.limit(0), file, 128).collect() == []
