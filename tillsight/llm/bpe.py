"""Byte-level BPE with reuse of content-defined chunks.

Encoding invented or rare words is slow, and corpora repeat themselves at every
level: whole documents, passages, words. Each text is cut into chunks at places
that a rolling hash picks from the content, so that repeated passages give the
same chunks. A chunk is encoded from its first to its last safe place: in front
of a space that a visible character follows, where the tokenizer always starts a
new piece. A chunk met twice is remembered with its ids. What is left on both
sides of a cut is re-encoded as one text, growing over further chunks until it
reaches safe places on both ends. There the ids agree with those of the whole text.

Special tokens in a text take precedence over everything else, so texts are
split at them first. Encoding and decoding both run on Spark tasks, each with a
cache of bounded size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tillsight.llm.common import text_slices, whole_text
from tillsight.llm.gear import cut_points

CHUNK_BITS, LEAST_CHUNK, MOST_CHUNK = 9, 64, 4096
#: Memory for remembered words and chunks, and what an entry takes besides its texts.
CACHE_BYTES, _ENTRY_BYTES = 128 << 20, 130
_SAFE, _UNSAFE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
#: Places within a word where tokenizers that split letters from punctuation always start
#: a new piece: between a letter and a mark or line break, and between a lone line break
#: and a letter. Left out: apostrophes, which may begin a suffix; the letter that grows a
#: combining mark in lower case; scripts whose letters differ between Unicode versions.
_SEAM = re.compile(r"(?=[!-&(-/:-@\n])(?<=[^\W\d_])(?<![\u0130\u0500-\U0010ffff])|(?<=[!-~]\n)(?=[^\W\d_])")


def _bytes_of_symbols() -> dict[str, int]:
    """The byte behind each printable symbol of a byte-level vocabulary:
    visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


_SYMBOL_OF_BYTE = {b: s for s, b in _bytes_of_symbols().items()}


def plain_word_ids(model: BPE, word: str) -> list[int] | None:
    """Ids of a word of Western letters, with or without a space before it: one
    piece for every byte-level tokenizer, so its model alone is asked. None for
    anything else."""
    letters = word[1:] if word[:1] == " " else word
    if letters.isalpha() and (letters.isascii() or max(letters) < "\u0100"):
        symbols = (word.replace(" ", _SYMBOL_OF_BYTE[32]) if word.isascii()
                   else word.encode().decode("latin-1").translate(_SYMBOL_OF_BYTE))
        return [t.id for t in model.tokenize(symbols)]
    return None


def split_marks(word: str) -> tuple[str, ...]:
    """A word and the commas or full stops behind it. Tokenizers that split
    letters from punctuation always start a new piece there, unless the last
    letter grows a combining mark in lower case."""
    core = word.rstrip(",.")
    return (core, word[len(core):]) if core != word and core[-1:].lower()[-1:].isalpha() else (word,)


class _Words(dict[str, str]):
    """The ids of words, each made when it is first asked for."""

    def __init__(self, make: Callable[[str], str]):
        super().__init__()
        self._make = make

    def __missing__(self, word: str) -> str:
        ids = self[word] = self._make(word)
        return ids


class ChunkedBpe:
    """Encodes and decodes whole texts exactly as the tokenizer file says.

    Inside, ids are decimals with a comma before each. What is remembered has two
    generations: when the newer one fills half of the memory, the older one goes,
    so that frequent words stay."""

    def __init__(self, file: str, cache_bytes: int = CACHE_BYTES):
        self.file, self.cache_bytes = file, cache_bytes
        self._words, self._chunks = _Words(self._word), {}
        self._forget()

    def __reduce__(self):
        return _shared_bpe, (self.file, self.cache_bytes)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        t = Tokenizer.from_file(self.file)
        t.no_truncation()
        t.no_padding()
        return t

    @cached_property
    def _model(self) -> BPE:
        return self.tokenizer.model

    @cached_property
    def _special(self) -> dict[str, int]:
        return {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}

    @cached_property
    def _pieces(self) -> dict[str, bytes]:
        """The bytes of each id, by its decimals."""
        symbols = _bytes_of_symbols()
        return {str(i): token.encode() if token in self._special else bytes(symbols[c] for c in token)
                for token, i in self.tokenizer.get_vocab().items()}

    def _forget(self) -> None:
        """Drop what was not used since the last call."""
        self._older_words, self._words = self._words, _Words(self._word)
        self._older_chunks: dict[str, tuple[str, str, str]] = self._chunks
        self._chunks: dict[str, tuple[str, str, str]] = {}
        self._seen: set[int] = set()
        self._size = 0

    def _word(self, word: str) -> str:
        """Ids of a word that the newer generation lacks."""
        if (ids := self._older_words.get(word)) is None:
            found = plain_word_ids(self._model, word)
            if found is None and len(parts := _SEAM.split(word)) > 1:
                ids = "".join([self._words[p] for p in parts])
            else:
                if found is None:
                    found = self.tokenizer.encode(word, add_special_tokens=False).ids
                ids = "".join([f",{i}" for i in found])
        self._size += getsizeof(word) + getsizeof(ids) + _ENTRY_BYTES
        return ids

    def _plain(self, text: str) -> str:
        """Ids of a text between two safe places; each word of it is encoded once."""
        words = _SAFE.split(text) if _UNSAFE.search(text) else text.split(" ")
        words[1:] = [" " + w for w in words[1:]]
        return "".join(map(self._words.__getitem__, words))

    def _chunk(self, chunk: str) -> tuple[str, str, str] | None:
        """(ids, text before, text after) of the part of a chunk between its first
        and last safe place; None if it has less than two."""
        if (found := self._chunks.get(chunk)) is not None:
            return found
        if (found := self._older_chunks.get(chunk)) is None:
            first = _SAFE.search(chunk)
            last = chunk.rfind(" ")
            while last > 0 and (last + 1 == len(chunk) or chunk[last + 1].isspace()):
                last = chunk.rfind(" ", 0, last)
            if first is None or first.start() >= last:
                return None
            found = self._plain(chunk[first.start():last]), chunk[:first.start()], chunk[last:]
            if (mark := hash(chunk)) not in self._seen:
                self._seen.add(mark)
                self._size += _ENTRY_BYTES
                return found
        self._chunks[chunk] = found
        self._size += getsizeof(chunk) + sum(map(getsizeof, found)) + _ENTRY_BYTES
        return found

    def _ordinary(self, text: str) -> Iterator[str]:
        ends = cut_points(np.frombuffer(text.encode("utf-32-le"), np.uint32) & 255,
                          CHUNK_BITS, LEAST_CHUNK, MOST_CHUNK)
        join, start = "", 0
        for end in ends:
            if self._size > self.cache_bytes // 2:  # also within a text of any length
                self._forget()
            chunk = text[start:end]
            start = end
            if (inner := self._chunk(chunk)) is None:
                join += chunk
                continue
            ids, before, after = inner
            yield self._plain(join + before)
            yield ids
            join = after
        yield self._plain(join)

    def encode(self, text: str) -> tuple[str, int]:
        """The ids of a text as decimals joined by commas, and their number."""
        special = self._special
        parts = (re.split("(" + "|".join(map(re.escape, special)) + ")", text)
                 if any(s in text for s in special) else [text])
        ids = "".join([x for p in parts for x in
                       ([f",{special[p]}"] if p in special else self._ordinary(p) if p else [])])
        return ids[1:], ids.count(",")

    def decode(self, ids: str) -> str:
        """The text of joined decimal ids."""
        return b"".join(map(self._pieces.__getitem__, ids.split(",") if ids else [])).decode(errors="replace")


@lru_cache(maxsize=2)
def _shared_bpe(file: str, cache_bytes: int) -> ChunkedBpe:
    """One encoder for all tasks that a worker process runs."""
    return ChunkedBpe(file, cache_bytes)


def encode_texts(docs: DataFrame, file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens and ids, the token ids as
    decimals joined by commas. Null and empty texts have no ids."""
    bpe = ChunkedBpe(file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            found = [bpe.encode(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x[1] for x in found], pa.int64()),
                 pa.array([x[0] for x in found], pa.string())], ["doc_id", "n_tokens", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
            .mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids string"))


def decode_texts(encoded: DataFrame, file: str) -> DataFrame:
    """Add the digests of the ids and of the text they decode to: doc_id,
    n_tokens, ids_sha256, decoded_sha256. Takes what ``encode_texts`` returns."""
    bpe = ChunkedBpe(file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "ids")):
            ids = batch["ids"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_tokens"],
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        decode, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
