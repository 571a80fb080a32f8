"""Column expressions shared by the jobs. All are built-in Spark functions, so
they run inside whole-stage code generation with no Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written as text: optional sign, digits with an optional decimal
# point (digits on at least one side), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity written as text, any case, optional sign.
INFINITY_TEXT = r"(?i)^[+-]?(inf|infinity)\z"


def analysis_timestamp(text: str) -> Column:
    """A zoneless timestamp literal, such as the RFM analysis date."""
    return F.lit(text).cast("timestamp_ntz")


def whole_days_between(start: Column | str, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    23 hours give 0 and minus 36 hours give -1; calendar dates play no part,
    which is where ``datediff`` would differ.
    """
    return F.timestamp_diff("DAY", start, end)


def parse_number(text: Column | str) -> Column:
    """Read a feature written as text as a double; anything else is NULL.

    Spaces and tabs around the value are ignored. A signed decimal with an
    optional exponent and ``inf``/``infinity`` are numbers. ``NaN``, ``N/A``,
    ``-``, thousands separators, letter suffixes (``1d``) and hexadecimal are
    not, although a bare ``try_cast`` would accept some of them.
    """
    text = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")
    return (
        F.when(bare.rlike(DECIMAL_TEXT), bare.try_cast("double"))
        .when(bare.rlike(INFINITY_TEXT),
              F.when(bare.startswith("-"), F.lit(float("-inf")))
              .otherwise(F.lit(float("inf"))))
    )


def squared_distance(point: Sequence[Column], centre: Sequence[float | Column]) -> Column:
    """Squared Euclidean distance between a point and a centre."""
    diffs = [p - (c if isinstance(c, Column) else F.lit(float(c)))
             for p, c in zip(point, centre)]
    terms = [d * d for d in diffs]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def nearest_centre(point: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; a tie goes to the lower index.

    Structs compare field by field, so the minimum of (distance, index) pairs
    picks the smallest distance and then the smallest index.
    """
    pairs = [F.struct(squared_distance(point, c).alias("d"), F.lit(i).alias("i"))
             for i, c in enumerate(centres)]
    return F.array_min(F.array(*pairs))["i"]
