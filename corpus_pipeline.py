"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept, and the
folder of the other tables. All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import settled, stored, tokenizer_file
from tillsight.llm.exact_dedup import exact_duplicates
from tillsight.llm.near_dedup import near_duplicates
from tillsight.llm.packing import pack_documents
from tillsight.llm.personal_data import mask_personal_data
from tillsight.llm.toxicity import fit_on_labels, without_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _kept_only(docs: DataFrame, find: Callable[..., DataFrame]) -> DataFrame:
    """The rows that ``find`` keeps, with all their columns. Rows are told apart by
    their id and a row number, so repeated or missing ids do no harm."""
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                              F.struct("doc_id", F.monotonically_increasing_id().alias("n")).alias("key")), "stage-rows")
    kept = (find(rows.select("key", "row.text"), id_col="key").filter("kept")
            .select(F.col("doc_id.n").alias("kept_row")))
    return (rows.join(kept.hint("shuffle_hash"), F.col("key.n") == F.col("kept_row"), "left_semi").select("row.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a tagger trained on the labels does not find toxic. Null and
    empty texts stay, and each repeated row is judged like any other."""
    return without_toxic(docs, fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space. Null and empty
    texts are one group."""
    return _kept_only(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Texts without words resemble
    nothing and stay."""
    return _kept_only(docs, near_duplicates)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked and their length brought up to date. Null
    texts keep the length they came with."""
    clean = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return clean
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of the documents with their places in training sequences. Null
    and empty texts are pieces of one token, the separator."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written and read again.
    What a stage stores on the way is removed after it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(lambda: stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
