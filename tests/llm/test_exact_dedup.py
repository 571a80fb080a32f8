from helpers import assert_same_rows, duckdb_rows
from tillsight.llm import queries
from tillsight.llm.exact_dedup import exact_duplicates


def test_small_groups(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "a\tb\n "), (4, None), (5, ""), (6, "x" * 200_000),
            (7, "x" * 200_000), (8, "ba"), (9, "a b"), (10, "  ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS kept", "2 AS length")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (10, 3, False),
                   5: (10, 3, False), 10: (10, 3, True), 6: (6, 2, True), 7: (6, 2, False),
                   8: (8, 1, True), 9: (9, 1, True)}


def test_empty_table_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept)
                 for r in exact_duplicates(docs).collect())
    assert got == [("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False),
                   ("None", "None", 1, True)]


def test_matches_sql(spark, small):
    want = duckdb_rows(small, queries.EXACT_DUPLICATES_SQL, ["documents"])
    assert_same_rows(queries.exact_document_duplicates(spark, small).collect(), want)
