"""Chat formatting with black-box templates.

A template is any function from a list of turns to one string. To know which
part of the output belongs to which turn, the successive prefixes of a
conversation are rendered and each output is compared with the one before: what
was appended is the new turn. A template that changes what it wrote earlier
shows itself, because the earlier output is then no longer a prefix.

Turns stream through a task in order. A template sees all turns up to the
present one, because any of them may matter to it. Only where a template treats
each turn by itself is a window of the latest turns enough; then a conversation of
any length needs little memory and time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import whole_text

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_CONTROL = re.compile(r"[\\#<:]")
_TOKEN = re.compile(r"\\(.)|(### )|(</turn>\n)|(: )|([^\\#<:]+|.)", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every character that a control string begins with."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: ``### role: text</turn>`` for each turn."""
    return "".join([f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns])


def read_turns(formatted: str) -> list[Turn]:
    """Read marked turns back from a formatted text."""
    turns, role, current = [], None, []
    for escaped, start, end, colon, plain in _TOKEN.findall(formatted):
        if start:
            role, current = None, []
        elif end:
            turns.append((role or "", "".join(current)))
        elif colon and role is None:
            role, current = "".join(current), []
        else:
            current.append(escaped or plain or colon)
    return turns


def _shared_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[:mid] == b[:mid] else (low, mid - 1)
    return low


class IncrementalRenderer:
    """Renders a conversation turn by turn.

    ``add`` returns what the template appended for the turn, where the turn's
    text lies in that, and whether the template rewrote earlier output (then
    what it wrote after the last place that stayed as it was). The template sees
    all earlier turns. For a template that treats each turn by itself, ``window``
    may say how many of them are enough; the library's own template needs few.
    """

    def __init__(self, template: Template, window: int | None = None):
        self.template = template
        self.window = 8 if window is None and template is marked_turns else window
        self.turns: list[Turn] = []
        self.output = template([])

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        if self.window is not None and len(self.turns) >= 2 * self.window:
            self.turns = self.turns[-self.window:]
            self.output = self.template(self.turns)
        before, base = self.output, self.turns
        self.turns = [*base, (role, text)]
        self.output = self.template(self.turns)
        at = len(before) if self.output.startswith(before) else _shared_start(before, self.output)
        # two probes that differ in their text alone show what surrounds a text
        a, b = (self.template([*base, (role, probe)]) for probe in "xy")
        head = _shared_start(a, b)
        return self.output[at:], head - at, len(self.output) - at - (len(a) - head - 1), at < len(before)


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         trained_roles: tuple[str, ...] = ("assistant",),
                         window: int | None = None) -> DataFrame:
    """One row per turn, in order within its partition: conv_id, position,
    formatted, mask_start, mask_end, rewrites.

    The rows of a conversation, joined in order, are its formatted text; the
    mask marks the code points to train on (empty for other roles). Turns are
    ordered by turn, role and text, null turns first; repeated rows are repeated
    turns. A null text or role is empty, and rows with a null conv_id form one
    conversation. ``rewrites`` is true where the template changed its earlier
    output, so its masks do not hold for the conversation as a whole. Give a
    ``window`` only for templates that treat each turn by itself.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, renderer = object(), 0, None
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")),
                                        strict=True):
                if conv != current:
                    current, position, renderer = conv, 0, IncrementalRenderer(template, window)
                formatted, start, end, rewrites = renderer.add(role, text)
                rows.append((position, formatted, *((start, end) if role in trained_roles else (0, 0)),
                             rewrites))
                position += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()), strict=True))],
                ["conv_id", "position", "formatted", "mask_start", "mask_end", "rewrites"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(render, f"conv_id {id_type}, position long, formatted string, mask_start long, "
                                "mask_end long, rewrites boolean"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted text of each conversation says.

    Takes the rows of ``format_conversations`` as they come. One row per
    conversation: conv_id, n_turns, turns_sha256 (role, line feed, text and line
    feed of each turn), loss_chars and loss_sha256 (the unescaped text under the
    mask), formatted_chars.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def row() -> list:
            n, turns, loss_chars, loss, chars = state
            return [current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "formatted", "mask_start", "mask_end")), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append(row())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                masked = unescape(text[start:end])
                state[2] += len(masked)
                state[3].update(masked.encode())
                state[4] += len(text)
            yield from _rows(done, names, batch["conv_id"].type)
            id_type = batch["conv_id"].type
        if state is not None:
            yield from _rows([row()], names, id_type)

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {id_type}, n_turns long, turns_sha256 string, "
                                      "loss_chars long, loss_sha256 string, formatted_chars long")


def _rows(rows: list[list], names: list[str], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        types = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
