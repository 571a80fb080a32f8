import os
import random

import pytest
from tokenizers import Tokenizer

from tillsight.llm import bpe
from tillsight.llm.bpe import ChunkedBpe, decode_texts, encode_texts
from tillsight.llm.common import tokenizer_file

PARTS = ["a", "b", " ", "  ", "\n", "\t", "<|endoftext|>", "é", "'s", "23", "!", "\0", "\x1c", "漢", "👍", "'", ",", "."]


@pytest.fixture(scope="module")
def file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return tokenizer_file("byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 300))) for _ in range(1500)]
    shared = " ".join("word%d" % rng.randint(0, 999) for _ in range(900))
    return [*texts, "", shared, "x" + shared, shared[:3000] + "! " + shared[3000:], "a" * 9000, " " * 9000,
            "\n" * 5000 + " x", "x " * 9000]


def test_same_ids_and_text_as_the_library(file):
    library, own = Tokenizer.from_file(file), ChunkedBpe(file, cache_bytes=200_000)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == (",".join(map(str, ids)), len(ids))
        assert own.decode(own.encode(text)[0]) == library.decode(ids, skip_special_tokens=False) == text


def test_words_joined_by_marks_and_line_breaks(file):
    library, own = Tokenizer.from_file(file), ChunkedBpe(file, cache_bytes=50_000)
    rng = random.Random(6)
    parts = ["we", "Été", "я", "İ", "漢", "\u0301", "'", "'ll", "7", "²", ".", "-", "/", "$$$", "<", "\n", "\r\n", "\t", " "]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 40)))
        assert own.encode(text)[0] == ",".join(map(str, library.encode(text, add_special_tokens=False).ids))


def test_frequent_words_are_encoded_once(file, monkeypatch):
    asked, ask = [], bpe.plain_word_ids
    monkeypatch.setattr(bpe, "plain_word_ids", lambda model, word: asked.append(word) or ask(model, word))
    own, rng = ChunkedBpe(file, cache_bytes=200_000), random.Random(7)
    for _ in range(50):
        rare = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(100)]
        own.encode("".join(f" often {w}.\nOften" for w in rare))
    assert asked.count(" often") == asked.count("Often") == 1


def test_over_a_table(spark, file):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Hello, hello"), (3, "Hello, hello"), (None, "x")],
                                 "doc_id long, text string").selectExpr("*", "'a' AS ids")
    rows = decode_texts(encode_texts(docs, file), file).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == [
        ("1", 0), ("2", 0), ("3", 3), ("3", 3), ("None", 1)]
    assert decode_texts(encode_texts(docs.limit(0), file), file).collect() == []
