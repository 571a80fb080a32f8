"""Removing test questions from training text.

Every run of ten consecutive words of a benchmark item is a window; an item with
fewer words is one window. A word of a document is hit if it lies in an occurrence
of any window. Words are runs of letters and digits, with A to Z in lower case, and
every character beyond ASCII counts as a letter.

The windows become a sorted array of hashes that is broadcast to the tasks. A task
gives each word the number it has among the benchmark's words, so that windows with
an unknown word drop out at once, looks up the hashes of the others and compares the
words behind every match. No text is shuffled. The broadcast is bounded: a benchmark
with more text than ``BLOCK_BYTES`` is split into blocks, and each takes one pass over
the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsight.llm.common import slices, stored, whole_text

WINDOW = 10
BLOCK_BYTES = 32 << 20  # benchmark text whose windows are broadcast at once

#: Separators become spaces and capital letters small ones, byte by byte.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text."""
    return text.encode().translate(_NORMAL).split()


def _hashes(ids: np.ndarray, length: int, factor: int) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of every run of ``length`` word numbers."""
    n = max(0, len(ids) - length + 1)
    words, out = ids.astype(np.uint64) + np.uint64(2), np.zeros(n, np.uint64)
    for j in range(length):
        out = out * np.uint64(factor) + words[j:j + n]
    return out ^ (out >> np.uint64(32))


def _runs(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return ids[starts[:, None] + np.arange(length)]


@dataclass
class _Windows:
    """The different windows of one length: sorted hashes, where each window
    starts in the benchmark's words, and which set of items holds it."""
    length: int
    hashes: np.ndarray
    starts: np.ndarray
    item_set: np.ndarray


class WindowIndex:
    """All windows of some benchmark items, given as (item id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        number, ids, at = self.vocabulary, [], []
        self.names = [name for name, _ in items]
        for _, text in items:
            own = [number.setdefault(w, len(number)) for w in words_of(text or "")]
            at.append((len(ids), len(own)))
            ids.extend([*own, -1])
        self.ids = np.array(ids, np.int64)
        self.item_sets: list[tuple[int, ...]] = []
        self.factor = 0x9E3779B97F4A7C15
        while not self._build(at, window):
            self.factor += 2  # two windows shared a hash; another factor parts them

    def _build(self, at: list[tuple[int, int]], window: int) -> bool:
        known: dict[tuple[int, ...], int] = {}
        self.windows: list[_Windows] = []
        for length in sorted({min(n, window) for _, n in at if n}):
            owners = [(i, s, n - length + 1) for i, (s, n) in enumerate(at) if min(n, window) == length]
            item = np.repeat([i for i, _, _ in owners], [n for _, _, n in owners])
            start = np.concatenate([np.arange(s, s + n) for _, s, n in owners])
            found = _hashes(self.ids, length, self.factor)[start]
            order = np.lexsort((item, found))
            item, start, found = item[order], start[order], found[order]
            first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            leader = np.repeat(start[first], np.diff(np.r_[first, len(found)]))
            if (_runs(self.ids, start, length) != _runs(self.ids, leader, length)).any():
                return False
            sets = [known.setdefault(tuple(dict.fromkeys(part.tolist())), len(known))
                    for part in np.split(item, first[1:])]
            self.windows.append(_Windows(length, found[first], start[first], np.array(sets)))
        self.item_sets = list(known)
        return True

    def find(self, docs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, set[str | None]]]:
        """For each document, given as words: which of its words are hit, and the
        ids of the items whose windows occur."""
        get = self.vocabulary.get
        ends = np.cumsum([len(d) + 1 for d in docs])
        numbers = chain.from_iterable(chain(map(get, d, repeat(-1)), (-1,)) for d in docs)
        ids = np.fromiter(numbers, np.int64, ends[-1] if docs else 0)
        unknown = np.r_[0, np.cumsum(ids < 0)]
        change, seen = np.zeros(len(ids) + 1, np.int64), []
        for w in self.windows:
            at = np.flatnonzero(unknown[w.length:] == unknown[:-w.length]) if len(ids) >= w.length else ids[:0]
            found = _hashes(ids, w.length, self.factor)[at]
            place = np.minimum(np.searchsorted(w.hashes, found), len(w.hashes) - 1)
            match = w.hashes[place] == found
            at, place = at[match], place[match]
            same = (_runs(ids, at, w.length) == _runs(self.ids, w.starts[place], w.length)).all(1)
            at, place = at[same], place[same]
            np.add.at(change, at, 1)
            np.add.at(change, at + w.length, -1)
            seen.append(np.stack([np.searchsorted(ends, at, "right"), w.item_set[place]]))
        hit = np.cumsum(change)[:-1] > 0
        pairs = np.unique(np.concatenate(seen, 1), axis=1) if seen else np.zeros((2, 0), int)
        cuts = np.searchsorted(pairs[0], np.arange(len(docs) + 1))
        for i, end in enumerate(ends):
            sets = pairs[1, cuts[i]:cuts[i + 1]].tolist()
            yield hit[end - 1 - len(docs[i]):end - 1], {self.names[j] for s in sets for j in self.item_sets[s]}


def _edges(hit: np.ndarray) -> list[int]:
    """First word and word after the last of every run of hit words, in order."""
    if not hit.any():
        return []
    return np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).tolist()


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in blocks of about ``block_bytes`` of text. Items with one text and
    id count once."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), whole_text(text_col).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    for b in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b) if blocks > 1 else items
        yield [(r["id"], r["text"]) for r in block.collect()]


_HITS = "struct<n_words: long, n_hit: long, edges: array<int>, items: array<string>>"
_HITS_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("edges", pa.list_(pa.int32())),
                         ("items", pa.list_(pa.string()))])


def _hits(index: Broadcast, text: Column, before: Column) -> Column:
    """What a benchmark index finds in a text, together with the ``before`` of other
    indexes."""

    @F.arrow_udf(_HITS)
    def find(texts: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for s in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            words = [words_of(t or "") for t in texts[s].to_pylist()]
            for own, (hit, names), old in zip(words, index.value.find(words), known[s].to_pylist(), strict=True):
                if old:
                    names |= set(old["items"])
                    for start, end in zip(old["edges"][::2], old["edges"][1::2], strict=True):
                        hit[start:end] = True
                out.append({"n_words": len(own), "n_hit": int(hit.sum()), "edges": _edges(hit),
                            "items": sorted(names - {None})})
        return pa.array(out, _HITS_ARROW)

    return find(text, before)


def _marked(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
            window: int, block_bytes: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``hits``."""
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.lit(None).cast(_HITS).alias("hits"))
    for b, items in enumerate(_blocks(benchmark, item_col, item_text_col, block_bytes)):
        if b:  # one block's windows in memory at a time
            marked = stored(marked, "benchmark-hits")
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(items, window))
        text = F.col("row")[text_col].cast("string")
        marked = marked.select("row", _hits(index, text, F.col("hits")).alias("hits"))
    return marked


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: doc_id, n_words, n_hit (words hit), items (ids of the
    items with occurring windows, as sorted strings), edges (first word and word after
    the last of each run of hit words) and contaminated.

    Null and empty texts have no words and are clean. Items without words are never
    found. An item id on several rows counts once; an item without an id is hit like
    any other but is not listed. Other columns of both tables play no part.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (_marked(rows, benchmark, "text", item_col, item_text_col, window, block_bytes)
            .select("row.doc_id", "hits.n_words", "hits.n_hit", "hits.items", "hits.edges",
                    (F.col("hits.n_hit") > 0).alias("contaminated")))


def _without(text: str, edges: list[int]) -> str:
    """A text without some runs of its words; what stands around them stays."""
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw.translate(_NORMAL))]
    kept, at = [], 0
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        kept.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, edges: pa.Array) -> pa.Array:
    return pa.array([t if t is None or not e else _without(t, e)
                     for t, e in zip(texts.to_pylist(), edges.to_pylist(), strict=True)], pa.string())


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False,
                          text_col: str = "text", item_text_col: str = "text", window: int = WINDOW,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the passages that hold benchmark windows, or without every
    document that has one if ``whole_documents``. Clean rows, null texts and all other
    columns stay as they are."""
    items = benchmark.select(F.lit(None).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    marked = _marked(docs, items, text_col, "id", "text", window, block_bytes)
    if whole_documents:
        return marked.filter("hits.n_hit = 0").select("row.*")
    return marked.select(*[
        (_cut(F.col("row")[c], F.col("hits.edges")) if c == text_col else F.col("row")[c]).alias(c)
        for c in docs.columns])
