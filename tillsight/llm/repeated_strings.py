"""Exact removal of repeated byte strings by doubling the strings that are ranked.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. As in the construction of a suffix array, short strings are ranked first,
ranks of longer ones are made of pairs of ranks at a growing offset, and whatever
is unique drops out after each round. Only equality counts here, so a rank is a
128-bit number that equal strings share, and needs no sorting. Half of it is enough
to tell what drops out; all of it decides in the last round.

Ranking every position of a corpus would take many times its size. So neighbouring
windows of ``length`` bytes go together, by way of an anchor: the position in a
window with the smallest rolling hash. Equal windows have equal anchors at equal
places.

1. Windows with one anchor form a run. Runs that occur twice are repeated
   throughout, and one copy goes on to represent them. Runs whose anchor's first
   ``ANCHOR`` bytes are unique drop out.
2. The windows that are left are ranked in cells, by the bytes that all windows of a
   cell share. Cells are sorted out like runs. Each round, they get smaller and the
   shared strings longer, until a cell is one window.

Ranks are counted in each task before the shuffle, so no group of equal strings
ever has to fit into one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import settled, stored, text_slices, whole_text
from tillsight.llm.gear import gear_hash

LENGTH = 200
ANCHOR = 32  # the rolling hash covers as many bytes
WHOLE = ("whole_1", "whole_2")  # a 128-bit hash in two columns
_SEEDS = np.random.default_rng(20_270_110).integers(0, 2**64, (2, 1), dtype=np.uint64)
_FACTORS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
_BLOCK_BYTES = 1 << 18  # searched or ranked at once: small, as ranks take many times the memory of their strings


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks."""
    pairs = first * _FACTORS
    pairs += second
    pairs ^= pairs >> np.uint64(32)
    pairs *= _FACTORS[::-1]
    pairs ^= pairs >> np.uint64(29)
    return pairs


def string_ranks(data: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """128-bit ranks of the strings of ``length`` bytes that start ``at`` these positions,
    or at all, as two rows of 64 bits. Ranks of up to eight bytes are made of their value,
    those of longer strings of pairs of shorter ones, whose length doubles each time; the
    last pair overlaps."""
    width = min(8, 1 << length.bit_length() - 1)
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(np.uint64)

    def ranks(at: np.ndarray, length: int) -> np.ndarray:
        if length == width:
            return _paired(words[at], _SEEDS)
        half = 1 << (length - 1).bit_length() - 1
        return _paired(ranks(at, half), ranks(at + (length - half), half))

    return ranks(np.arange(len(data) - length + 1) if at is None else at, length)


def _halves(hashes: bytes) -> dict[str, np.ndarray]:
    """The columns ``WHOLE`` of 16-byte hashes."""
    return dict(zip(WHOLE, np.frombuffer(hashes, np.int64).reshape(-1, 2).T.copy(), strict=True))


def window_runs(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor, in texts that follow each other and stop at
    ``ends``: first start, end of the starts, and the anchor's position."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    order = gear_hash(np.frombuffer(data, np.uint8))[ANCHOR - 1:].astype(np.uint64) << np.uint64(32)
    order |= np.arange(len(order), dtype=np.uint64)
    width, span = 1, length - ANCHOR + 1
    while 2 * width <= span:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    if span > width:
        order = np.minimum(order[:width - span], order[span - width:])
    anchor = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in ends.tolist():  # no window reaches into the next text
        anchor[max(end - length + 1, 0):end] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    end = np.append(first[1:], len(anchor))
    inside = anchor[first] >= 0
    return first[inside], end[inside], anchor[first[inside]]


def _runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, most=_BLOCK_BYTES)):
            texts = part["text"].cast(pa.binary())
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            data, ends = b"".join(texts.to_pylist()), np.cumsum(sizes)
            first, end, anchor = window_runs(data, ends, length)
            if not len(first):
                continue
            wholes = [xxhash.xxh3_128_digest(data[a:b]) for a, b in
                      zip(first.tolist(), (end + length - 1).tolist(), strict=True)]
            row = np.searchsorted(ends, first, side="right")
            begin = (ends - sizes)[row]
            yield pa.RecordBatch.from_pydict({
                "row_id": part["row_id"].take(pa.array(row)), "low": (first - begin).astype(np.int32),
                "high": (end - 1 - begin).astype(np.int32), "anchor": (anchor - begin).astype(np.int32),
                "rank": string_ranks(np.frombuffer(data, np.uint8), ANCHOR, anchor)[0].view(np.int64),
                **_halves(b"".join(wholes))})
    return find


def _contents(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            out = [(row, r["low"], r["anchor"], data[r["low"]:r["high"] + length])
                   for row, text, runs in zip(*(part[c].to_pylist() for c in ("row_id", "text", "runs")), strict=True)
                   for data in [text.encode()] for r in runs]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], t) for i, t in
                 enumerate((pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["row_id", "first", "anchor", "content"])
    return cut


def _cell_ranks(length: int, size: int, parts: int):
    """Ranks of the bytes that the ``size`` windows of a cell share, for the ``parts``
    cells that each larger one falls into. Cells lie at fixed distances from the
    anchor, so equal windows are in equal cells."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, "content", _BLOCK_BYTES)):
            sizes = pc.binary_length(part["content"]).to_numpy().astype(np.int64)
            run = np.repeat(pc.list_parent_indices(part["cells"]).to_numpy(), parts)
            cell = (pc.list_flatten(part["cells"]).to_numpy()[:, None] * parts + np.arange(parts)).ravel()
            start = cell * size + (part["anchor"].to_numpy() - part["first"].to_numpy())[run]
            there = (start > -size) & (start <= sizes[run] - length)
            run, cell, start = run[there], cell[there], start[there]
            data, begin = b"".join(part["content"].to_pylist()), (np.cumsum(sizes) - sizes)[run]
            ranks = string_ranks(np.frombuffer(data, np.uint8), length - size + 1, begin + start + size - 1)
            low, high = np.maximum(start, 0), np.minimum(start + size - 1, sizes[run] - length)
            wholes = ranks.T.tobytes() if size == 1 else b"".join(
                xxhash.xxh3_128_digest(data[a:b]) for a, b in
                zip((begin + low).tolist(), (begin + high + length).tolist(), strict=True))
            first = part["first"].to_numpy()[run]
            yield pa.RecordBatch.from_pydict({
                "row_id": part["row_id"].take(pa.array(run)), "low": (first + low).astype(np.int32),
                "high": (first + high).astype(np.int32), "first": first, "cell": cell.astype(np.int32),
                "rank": ranks[0].view(np.int64), **_halves(wholes)})
    return rank


def _spans(runs: pa.ListArray, length: int) -> list[list[tuple[int, int]]]:
    """The bytes that the windows of each row cover, as separate spans in order."""
    row, packed = pc.list_parent_indices(runs).to_numpy().astype(np.int64), pc.list_flatten(runs).to_numpy()
    packed = packed[np.lexsort((packed, row))]
    start = (row << 32) + (packed >> 32)
    reach = np.maximum.accumulate((row << 32) + (packed & 0xFFFFFFFF) + length)
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[:len(row)])
    last = np.append(first[1:], len(row))[:len(first)] - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(runs))]
    for r, a, b in zip(row[first].tolist(), (packed[first] >> 32).tolist(), (reach[last] & 0xFFFFFFFF).tolist(), strict=True):
        spans[r].append((a, b))
    return spans


def _remove(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            columns: list[list] = [[], [], [], [], [], []]
            for data, spans in zip(part["text"].cast(pa.binary()).to_pylist(), _spans(part["runs"], length), strict=True):
                kept = b"".join(data[a:b] for a, b in zip([0, *(s[1] for s in spans)],
                                                          [*(s[0] for s in spans), len(data)], strict=True))
                for c, v in zip(columns, (len(data), sum(b - a for a, b in spans), len(spans),
                                          hashlib.sha256(kept).hexdigest(), ",".join(f"{a}:{b}" for a, b in spans),
                                          kept.decode(errors="ignore")), strict=True):
                    c.append(v)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"])
    return cut


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*key)


def _copies(pieces: DataFrame, repeated: DataFrame) -> DataFrame:
    """(row_id, low, high) of the pieces whose whole is among the ``repeated``."""
    return (pieces.select("row_id", "low", "high", *WHOLE)
            .join(repeated.hint("shuffle_hash"), list(WHOLE), "left_semi").select("row_id", "low", "high"))


def _sorted_out(pieces: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """What a round finds out about runs or cells: (row_id, low, high) of those that
    occur twice as a whole, and with their ``place`` those to look into: one of each
    kind that has its rank in common with another kind."""
    pieces = stored(pieces, "pieces")
    # all values of a kind come from one row, and need no sorting as the least row would
    one = [F.first(c).alias(c) for c in ("row_id", "low", "high", *place, "rank")]
    kinds = stored(pieces.groupBy(*WHOLE).agg(F.count(F.lit(1)).alias("n"), *one), "kinds")
    full = _copies(pieces, kinds.filter("n > 1").select(*WHOLE))
    kinds = kinds.drop("n", *WHOLE)
    mixed = kinds.join(_repeated(kinds, "rank").hint("shuffle_hash"), "rank", "left_semi").drop("rank")
    return full.unionByName(mixed, allowMissingColumns=True)


def _repeated_cells(cells: DataFrame) -> DataFrame:
    """The last round: cells of one window either occur twice as a whole or are unique."""
    cells = stored(cells.select("row_id", "low", "high", *WHOLE), "windows")
    return _copies(cells, _repeated(cells, *WHOLE))


def _repeated_windows(rows: DataFrame, length: int) -> DataFrame:
    """Where windows start that occur anywhere else: row_id and runs, each the first start
    in the upper 32 bits and the last in the lower."""
    runs = rows.select("row_id", "text").mapInArrow(
        _runs(length), "row_id long, low int, high int, anchor int, rank long, whole_1 long, whole_2 long")
    runs = settled(lambda: _sorted_out(runs, ("anchor",)), "runs")
    full = runs.filter("anchor IS NULL").select("row_id", "low", "high")
    mixed = (runs.filter("anchor IS NOT NULL").groupBy("row_id")
             .agg(F.collect_list(F.struct("low", "high", "anchor")).alias("runs")))
    contents = stored(rows.select("row_id", "text").join(mixed.hint("shuffle_hash"), "row_id")
                      .mapInArrow(_contents(length), "row_id long, first int, anchor int, content binary"), "run-contents")
    # a window starts less than ``length`` bytes before its anchor, or at it
    above = 1 << (length - 1).bit_length()
    left = contents.withColumn("cells", F.array(F.lit(-1), F.lit(0)))
    for size in (above // 2, above // 4, above // 16, 1):
        cells = left.mapInArrow(_cell_ranks(length, size, above // size), "row_id long, low int, high int, first int, "
                                                                          "cell int, rank long, whole_1 long, whole_2 long")
        if size == 1:
            full = full.unionByName(settled(lambda: _repeated_cells(cells), "cells"))
            break
        cells = settled(lambda: _sorted_out(cells, ("first", "cell")), "cells")
        full = full.unionByName(cells.filter("cell IS NULL").select("row_id", "low", "high"))
        mixed = cells.filter("cell IS NOT NULL").groupBy("row_id", "first").agg(F.collect_list("cell").alias("cells"))
        left = contents.join(mixed.hint("shuffle_hash"), ["row_id", "first"])
        above = size
    packed = F.shiftleft(F.col("low").cast("long"), 32).bitwiseOR(F.col("high").cast("long"))
    return full.groupBy("row_id").agg(F.collect_list(packed).alias("runs"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256,
    spans (start:end in bytes) and kept (the text left, without characters that
    a cut split).

    Texts are UTF-8 bytes; null counts as empty. Matches stay within a text, and
    every copy goes, the first one included. Rows that repeat a text of
    ``length`` bytes or more lose all of it.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                              whole_text(text_col).alias("text")), "string-texts")
    spans = settled(lambda: _repeated_windows(rows, length), "repeated-windows")
    return (rows.join(spans.hint("shuffle_hash"), "row_id", "left").select("doc_id", "text", "runs")
            .mapInArrow(_remove(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, "
                                         "kept_sha256 string, spans string, kept string"))
