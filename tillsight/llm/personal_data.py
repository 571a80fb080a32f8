"""Personal data by fixed formats and by bootstrapped context patterns.

Four formats are always found: e-mail addresses, IPv4 addresses, card numbers
and phone numbers. They also serve as seeds. The words around the seeds are
lexical patterns; each pattern is scored by how many of the distinct
identifiers it surrounds are known, each unknown identifier by the patterns it
appears in, and both scores are refined in turn over the whole corpus. Where a
pattern ends up trustworthy, the unknown identifiers in it are reported as well,
under the kind of the seeds that taught it. Unknown identifiers are words with
digits, groups of them ("555 123 4567") and addresses spelled out ("jane at
example dot org"); other words without digits are never reported.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsight.llm.common import stored, whole_text

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_VALUES = 5        # distinct identifiers that a pattern must surround
MIN_CONFIDENCE = 0.8  # share of them that must be known

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
# A match can only start where a run of digits does, so no run is read more than once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\w+|[^\w\s]")
_WITH_DIGIT = r"(?:[A-Za-z_@.+/-]|[^\W0-9])*+[0-9][\w@.+/-]*+"
_IDENTIFIER = re.compile(r"(?<![\w@.+/-])(?:[(\[](?=[0-9]++[)\]][\x20-]?[0-9]))?+" + _WITH_DIGIT
                         + r"(?:(?<![./])[\x20()\[\]-]{1,3}+" + _WITH_DIGIT + ")*+")
_AT, _DOT = (rf"(?:\x20?[(\[]{w}[)\]]\x20?|\x20{w}\x20)" for w in ("at", "dot"))
# Nor does a spelled-out address start behind a "dot", within another one.
_SPELLED = re.compile(rf"(?<![\w.+-])(?<!\x20dot\x20)(?<![(\[]dot[)\]])(?<![(\[]dot[)\]]\x20)[\w.+-]++(?:{_DOT}[\w.+-]++)*+{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE)
_CONTEXT_CHARS = 48

Span = tuple[int, int, int]  # start, place in KINDS, end


def _emails(text: str) -> Iterator[Span]:
    free = 0
    at = text.find("@")
    while at >= 0:
        # look back in steps that grow, as far as the address reaches
        reach = 64
        while True:
            low = max(free, at - reach)
            start = low + len(text[low:at].rstrip(_LOCAL))
            if start > low or low == free:
                break
            reach *= 4
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, 0, free
        at = text.find("@", max(at + 1, free))


def luhn_valid(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def base_spans(text: str) -> list[Span]:
    """Spans of the four formats, by start and then kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(d := _digits(m)) <= 19 and luhn_valid(d):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m)) <= 15]
    return sorted(spans)


def _identifiers(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """What may be an identifier outside the known spans: addresses spelled out,
    and words with digits, together with the words with digits next to them."""
    taken = [(start, end) for start, _, end in known]
    for form in (_SPELLED, _IDENTIFIER) if "dot" in text.lower() else (_IDENTIFIER,):
        found, at = [], 0
        for start, end in [*sorted(taken), (len(text), len(text))]:
            if at < start:
                # what runs into a known span is a part of it
                found += [(m.start(), m.start() + len(m[0].rstrip("./-"))) for m in form.finditer(text, at, start)
                          if m.end() < start or start == len(text)]
            at = max(at, end)
        yield from found
        taken += found


def _value(found: str) -> str:
    """Tells identifiers apart; long ones by a digest."""
    return found if len(found) <= 64 else hashlib.sha256(found.encode()).hexdigest()


def _patterns(text: str, start: int, end: int) -> list[str]:
    left = _WORD.findall(text[max(0, start - _CONTEXT_CHARS):start].lower())[-2:]
    right = _WORD.findall(text[end:end + _CONTEXT_CHARS].lower())[:1]
    return ([" ".join(left) + " _"] if len(left) == 2 else []) + \
        ([f"{left[-1]} _ {right[0]}"] if left and right else [])


def _written(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[k]}:{s}:{e}" for s, k, e in spans])


_MARKS = "array<struct<start:int,end:int,kind:int,value:string,patterns:array<string>>>"
_MARKS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()),
                                   ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, written, marks = [[], [], [], []], [], [], []
        for text in batch["text"].to_pylist():
            spans = base_spans(text)
            for k, column in enumerate(counts):
                column.append(sum(s[1] == k for s in spans))
            written.append(_written(spans))
            digests.append(hashlib.sha256(written[-1].encode()).hexdigest())
            found = [*((s, e, k) for s, k, e in spans), *((s, e, None) for s, e in _identifiers(text, spans))]
            marks.append([{"start": s, "end": e, "kind": k, "value": _value(text[s:e]), "patterns": _patterns(text, s, e)}
                          for s, e, k in found])
        yield pa.RecordBatch.from_arrays(
            [batch["row_id"], batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts),
             pa.array(digests, pa.string()), pa.array(written, pa.string()), pa.array(marks, _MARKS_ARROW)],
            ["row_id", "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "marks"])


def trusted_patterns(marks: DataFrame, rounds: int = ROUNDS, min_values: int = MIN_VALUES,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Patterns that surround mostly identifiers of one kind: pattern, kind.

    ``marks`` has a row for each identifier found: value, kind (null: unknown)
    and patterns. Seeds have confidence 1 in their kind. Each round scores a
    pattern by the mean confidence of the distinct values it surrounds, and each
    unknown value by the best pattern around it.
    """
    edges = stored(marks.select(F.explode("patterns").alias("pattern"), "value", "kind")
                   .groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-edges")
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_values)
    known = edges.filter("kind IS NOT NULL").select("pattern", "value", "kind", F.lit(1.0).alias("confidence"))
    unknown = edges.filter("kind IS NULL").select("pattern", "value")
    scored, beliefs = None, known
    for i in range(rounds):
        scored = (beliefs.groupBy("pattern", "kind").agg(F.sum("confidence").alias("c"))
                  .join(sizes, "pattern").select("pattern", "kind", (F.col("c") / F.col("n")).alias("score"))
                  .filter("score > 0.5"))
        scored = stored(scored, "pattern-scores")
        if i + 1 < rounds:
            values = (unknown.join(scored, "pattern").groupBy("value", "kind")
                      .agg(F.max("score").alias("confidence")))
            beliefs = known.unionByName(unknown.join(values, "value"))
    return scored.filter(F.col("score") >= min_confidence).select("pattern", "kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_email, n_ip, n_card, n_phone and
    base_sha256 for the four formats, and spans with everything found.

    Spans are written kind:start:end in code points, by start and then kind,
    joined by commas. Null and empty texts hold nothing. Repeated rows are
    reported as often as they occur, but a value counts once as evidence.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                              whole_text(text_col).alias("text"))
                  .mapInArrow(_scan, f"row_id long, doc_id {id_type}, n_email long, n_ip long, n_card long, "
                                     f"n_phone long, base_sha256 string, base string, marks {_MARKS}"),
                  "personal-data")
    marks = rows.select("row_id", F.explode("marks").alias("m")).select("row_id", "m.*")
    trusted = trusted_patterns(marks)
    found = (marks.filter("kind IS NULL")
             .select("row_id", "start", "end", F.explode("patterns").alias("pattern"))
             .join(trusted, "pattern").groupBy("row_id", "start", "end").agg(F.min("kind").alias("kind"))
             .groupBy("row_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    names = F.array(*[F.lit(k) for k in KINDS])
    seeds = F.transform(F.filter("marks", lambda m: m["kind"].isNotNull()),
                        lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    every = F.array_sort(F.concat(seeds, F.col("more")))
    spans = F.array_join(F.transform(every, lambda m: F.concat_ws(
        ":", F.get(names, m["kind"]), m["start"].cast("string"), m["end"].cast("string"))), ",")
    return (rows.join(found, "row_id", "left")
            .select("doc_id", *[f"n_{k}" for k in KINDS], "base_sha256",
                    F.coalesce(F.when(F.col("more").isNotNull(), spans), "base").alias("spans")))


@F.pandas_udf(StringType())
def masked(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with each span replaced by its kind in angle brackets. Where spans
    overlap, the first one names the place."""
    def one(t: str, written: str | None) -> str:
        if not written:
            return t
        out, at = [], 0
        for kind, start, end in (s.split(":") for s in written.split(",")):
            if int(start) >= at:
                out += [t[at:int(start)], f"<{kind}>"]
            at = max(at, int(end))
        return "".join([*out, t[at:]])

    return pd.Series([one(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts masked; null texts and all other
    columns stay. Equal texts are searched and masked alike."""
    text = whole_text(text_col)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b")).alias("key"))
    found = (find_personal_data(keyed.select("key", F.col("row")[text_col].alias("text")), "key", "text")
             .filter("spans != ''").select(F.col("doc_id").alias("key"), "spans").dropDuplicates(["key"]))
    own = F.col("row")[text_col]
    clean = F.when(F.col("spans").isNull(), own).otherwise(masked(F.coalesce(own.cast("string"), F.lit("")), F.col("spans")))
    return (keyed.join(found.hint("shuffle_hash"), "key", "left")
            .select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]))
