"""CSV export that survives a round trip.

Spark's CSV writer trims surrounding white space and escapes quotes with a
backslash unless told otherwise; these options keep values byte for byte:
commas and quotes are quoted with inner quotes doubled, NULL is an empty
field and an empty string is ``""``, and nothing is trimmed. Each task writes
its own file, each starting with the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header into the new folder ``path``."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


# Marker for the reader's NULL: an unquoted empty field reads as NULL while
# the quoted empty field ``""`` stays an empty string.
_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``export_csv`` with a declared schema; empty
    fields read as NULL and ``""`` as an empty string."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("enforceSchema", "false").option("multiLine", "true").option("nullValue", _NULL_MARKER)
            .option("emptyValue", "").csv(path))
