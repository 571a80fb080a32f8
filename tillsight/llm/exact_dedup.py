"""Exact duplicates by progressive refinement, in DataFrame functions only.

Two texts are equal when they are identical after deleting white space. Rows
are grouped by length first; only rows whose length repeats are grouped by a
hash of their first characters, and only those that still share a group are
grouped by the digest of the whole text. Each step works on keys of a few
bytes, so no text is ever shuffled, and each count is summed per task before
the shuffle, so a text with very many copies never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import stored, whole_text

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most characters in its original text stays,
    then the one with the smallest id. A null text counts as empty, and empty or
    blank texts are equal to each other. Rows that repeat an id along with its
    text are counted one by one but kept or dropped together; a null id sorts
    after all others. The text digest is a column of the result, so it is taken
    for every row in the one scan that also measures length and prefix.
    """
    text = whole_text(text_col)
    squeezed = F.translate(text, WHITE_SPACE, "")
    keys = stored(docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.length(squeezed).alias("length"),
        F.xxhash64(F.substring(squeezed, 1, PREFIX_CHARS)).alias("prefix_hash"),
        F.sha2(squeezed, 256).alias("text_sha256")), "text-keys")

    def repeated(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")

    same_length = keys.join(repeated(keys, "length"), "length", "left_semi")
    prefix = ["length", "prefix_hash"]
    same_prefix = same_length.join(repeated(same_length, *prefix), prefix, "left_semi")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    groups = (same_prefix.groupBy("text_sha256")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.min(order).getField("doc_id").alias("first_id"))
              .filter("group_size > 1"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return (keys.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))
