"""Column expressions: number parsing, day arithmetic, distances, segment names."""

from tillsight.functions.scalars import (
    analysis_timestamp,
    nearest_centre,
    parse_number,
    squared_distance,
    whole_days_between,
)

__all__ = [
     "analysis_timestamp",
    "nearest_centre", "parse_number", "squared_distance", "whole_days_between",
]
