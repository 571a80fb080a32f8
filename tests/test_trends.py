from collections import Counter

import pytest

from helpers import assert_same_rows, duckdb_rows
from tillsight.plans import jobs, trends
from tillsight.session import scratch_path
from tillsight.sources.tables import POS_SCHEMA, PRODUCT_SCHEMA, sales_tables

QUERIES = [
    (trends.rfm_monthly_history, trends.RFM_MONTHLY_HISTORY_SQL),
    (trends.cohort_retention, trends.COHORT_RETENTION_SQL),
    (trends.sales_by_segment_at_purchase, trends.SALES_BY_SEGMENT_AT_PURCHASE_SQL),
    (trends.products_bought_together, trends.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (trends.quarantine_keying_errors, trends.QUARANTINE_KEYING_ERRORS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    want = duckdb_rows(folder, sql, ["pos", "product", "segment_runs"])
    assert want or which == "small"
    assert_same_rows(query(spark, folder).collect(), want)


def _tables(spark, lines, prices):
    """A folder of sales made up for the test: (customer, code, quantity, time)."""
    folder = scratch_path(spark, "tables")
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "i long, c long, p string, q string, t string")
    casts = [f"CAST({c} AS {t})" for c, t in zip("icpqtt", [f.split(" ")[1] for f in POS_SCHEMA.split(", ")])]
    names = [f.split(" ")[0] for f in POS_SCHEMA.split(", ")]
    rows.selectExpr(*[f"{c} AS {n}" for c, n in zip(casts, names)]).write.parquet(f"{folder}/pos.parquet")
    spark.createDataFrame(prices, "product_code string, category string, price string").selectExpr(
        "product_code", "product_code AS product_name", "category", "CAST(price AS decimal(12,2)) AS price",
        "TIMESTAMP_NTZ '2025-01-01' AS updated_at").write.parquet(f"{folder}/product.parquet")
    return folder


def test_monthly_history_by_hand(spark):
    folder = _tables(spark, [(1, "a", "2", "2024-10-31 23:00:00"), (1, "a", "1", "2024-10-31 23:00:00"),
                             (1, "a", "1", "2024-12-01 00:00:00"), (1, "b", "1", "2025-01-01 00:00:00"),
                             (2, "b", "1", "2000-01-01 00:00:00"), (3, "a", "1", None)],
                     [("a", "x", "1.50"), ("b", "y", None)])
    got = {(r.customer_id, str(r.analysis_date)[:7]): (r.recency_days, r.frequency, r.monetary_value and str(r.monetary_value))
           for r in trends.rfm_monthly_history(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k[0] == 1} == {
        (1, "2024-11"): (0, 1, "4.5000"), (1, "2024-12"): (30, 1, "4.5000"), (1, "2025-01"): (31, 2, "6.0000")}
    assert len(got) == 27 and got[2, "2023-02"] == (8432, 1, None)


def test_category_sales_by_hand(spark):
    lines = [(c, p, q, f"2024-0{m}-01 10:00:00") for c, p, q, m in [
        (1, "a", "1", 1), (1, "b", "2", 1), (1, "a", "1", 2), (2, "a", "300", 1), (3, "n", "2000", 3)]]
    folder = _tables(spark, lines, [("a", "x", "100"), ("b", None, "10"), ("n", "x", "50")])
    got = {(r.description, r.category): (r.customers, r.purchases, str(r.monetary_value))
           for r in trends.segment_category_sales(spark, folder).collect()}
    assert got == {("Inactive customers", "x"): (1, 2, "200.0000"), ("Inactive customers", None): (1, 1, "20.0000"),
                   ("Regular customers", "x"): (2, 2, "130000.0000")}


def test_category_sales_add_up_to_the_rfm_rows(spark, small):
    names = jobs.sales_segments_fixed_start(spark, small).select("customer_id", "description")
    total = names.join(jobs.rfm_dataset(spark, small), "customer_id").groupBy("description").sum("monetary_value")
    found = trends.segment_category_sales(spark, small).groupBy("description").sum("monetary_value")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, total.collect()))


def test_quarantine_and_rest_are_all_rows(spark, odd):
    pos, _ = sales_tables(spark, odd)
    root = scratch_path(spark, "quarantine")
    trends.set_keying_errors_aside(pos, f"{root}/aside", f"{root}/pos.parquet")
    aside, rest = (spark.read.parquet(f"{root}/{f}") for f in ("aside", "pos.parquet"))
    assert aside.columns == rest.columns == pos.columns and aside.count() > 0
    assert Counter(map(tuple, aside.union(rest).collect())) == Counter(map(tuple, pos.collect()))


def test_empty_tables(spark):
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([], POS_SCHEMA).write.parquet(f"{folder}/pos.parquet")
    spark.createDataFrame([], PRODUCT_SCHEMA).write.parquet(f"{folder}/product.parquet")
    for query in (trends.rfm_monthly_history, trends.cohort_retention, trends.products_bought_together,
                  trends.quarantine_keying_errors):
        assert query(spark, folder).collect() == []
