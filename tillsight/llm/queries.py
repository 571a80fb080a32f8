"""The corpus operators applied to the tables of a folder, with production
settings. Each function takes a session and the folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.bpe import decode_texts, encode_texts
from tillsight.llm.chunk_dedup import remove_repeated_chunks
from tillsight.llm.common import stored, tokenizer_file
from tillsight.llm.decontamination import find_benchmark_text
from tillsight.llm.exact_dedup import exact_duplicates
from tillsight.llm.filter_audit import audit_filters, failed_filters
from tillsight.llm.near_dedup import near_duplicates
from tillsight.llm.packing import pack, token_pieces, with_checksums
from tillsight.llm.personal_data import find_personal_data
from tillsight.llm.repeated_strings import remove_repeated_strings
from tillsight.llm.toxicity import fit_on_labels, score_documents
from tillsight.llm.vector_dedup import near_duplicate_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS kept,
       text_sha256
FROM t
"""


def exact_document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur
    anywhere else."""
    return remove_repeated_strings(_table(spark, folder, "documents")).drop("kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside a held-out fold."""
    docs = _table(spark, folder, "documents")
    return score_documents(docs, fit_on_labels(docs, _table(spark, folder, "labels")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document."""
    return find_personal_data(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence holds each piece of each document, and where."""
    pieces = with_checksums(token_pieces(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))
    return pack(stored(pieces, "token-pieces"))


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without later copies of shared passages."""
    return remove_repeated_chunks(_table(spark, folder, "documents")).drop("kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    file = tokenizer_file("byte_bpe_50k.json")
    return decode_texts(encode_texts(_table(spark, folder, "documents"), file), file)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold text of benchmark items, how much, and of which items."""
    found = find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return audit_filters(failed_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
