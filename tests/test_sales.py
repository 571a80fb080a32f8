import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_rows
from tillsight.operators import rfm
from tillsight.plans import sales

SALES_QUERIES = [
    (sales.valued_sales_lines, sales.VALUED_SALES_LINES_SQL),
    (sales.price_join_misses, sales.PRICE_JOIN_MISSES_SQL),
    (sales.customer_last_purchase, sales.CUSTOMER_LAST_PURCHASE_SQL),
    (sales.purchase_frequency, sales.PURCHASE_FREQUENCY_SQL),
    (sales.customer_monetary_value, sales.CUSTOMER_MONETARY_VALUE_SQL),
    (sales.recency_days, sales.RECENCY_DAYS_SQL),
    (sales.rfm_dataset, sales.RFM_DATASET_SQL),
    (sales.rfm_dataset_deduplicated, sales.RFM_DATASET_DEDUPLICATED_SQL),
    (sales.duplicate_catalogue_codes, sales.DUPLICATE_CATALOGUE_CODES_SQL),
    (sales.repeated_sales_lines, sales.REPEATED_SALES_LINES_SQL),
    (sales.unpriced_product_codes, sales.UNPRICED_PRODUCT_CODES_SQL),
    (sales.rfm_row_audit, sales.RFM_ROW_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", SALES_QUERIES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_sales_queries_match_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    got = query(spark, folder).collect()
    assert_same_rows(got, duckdb_rows(folder, sql, ["pos", "product"]))


def test_rfm_dataset_is_sorted_by_customer(spark, small):
    ids = [r.customer_id for r in sales.rfm_dataset(spark, small).collect()]
    assert ids == sorted(ids)


def _ts(text):
    return dt.datetime.fromisoformat(text) if text else None


# Sales lines made up for the test, one per edge case of the RFM rules.
EDGE_PRODUCTS = [("A", "100.00"), ("B", "250.50"), ("N", None), ("D", "10.00"), ("D", "20.00")]
EDGE_LINES = [
    (1, "A", "2", "2024-12-01 10:00:00"),
    (1, "B", "1", "2024-12-01 10:00:00"),
    (1, "A", "1", "2024-12-31 23:00:00"),
    (2, "B", "4", "2024-12-30 12:00:00"),
    (2, "Z", "9", "2024-12-31 00:00:00"),
    (None, "A", "5", "2024-12-15 00:00:00"),
    (3, "N", "1", "2023-01-01 00:00:00"),
    (4, "A", "1", "2025-01-02 12:00:00"),
    (4, "A", "-1", "2025-01-02 12:00:00"),
    (5, "A", "3", None),
    (6, "D", "1", "2025-01-01 12:00:00"),
    (7, "Z", "1", "2024-06-01 00:00:00"),
    (8, None, "1", "2024-06-01 00:00:00"),
]


def edge_tables(spark):
    pos = spark.createDataFrame(
        [(i, c, p, Decimal(q), _ts(t), _ts("2025-01-05 00:00:00"))
         for i, (c, p, q, t) in enumerate(EDGE_LINES)],
        "line_id bigint, customer_id bigint, product_code string, quantity decimal(12,2), "
        "purchase_time timestamp_ntz, recorded_at timestamp_ntz")
    product = spark.createDataFrame(
        [(c, "name", None, Decimal(p) if p else None, _ts("2024-01-01 00:00:00"))
         for c, p in EDGE_PRODUCTS],
        "product_code string, product_name string, category string, price decimal(12,2), "
        "updated_at timestamp_ntz")
    return pos, product


def test_rfm_edge_cases(spark):
    pos, product = edge_tables(spark)
    got = [tuple(r) for r in rfm.rfm_dataset(pos, product).collect()]
    assert got == [
        (1, 0, 2, Decimal("550.5000")),
        (2, 1, 1, Decimal("1002.0000")),
        (3, 731, 1, None),
        (4, -1, 1, Decimal("0.0000")),
        (5, None, 0, Decimal("300.0000")),
        (6, 0, 1, Decimal("30.0000")),
    ]


def test_recency_truncates_whole_days(spark):
    df = spark.createDataFrame([("2024-12-31 01:00:00",), ("2024-12-31 00:00:00",),
                                ("2025-01-02 12:00:00",)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("last_purchase"))
    got = [r.recency_days for r in rfm.with_recency(df).collect()]
    assert got == [0, 1, -1]


def test_approximate_frequency_within_bound(spark, small):
    exact = {r.customer_id: r for r in sales.rfm_dataset(spark, small).collect()}
    approx = sales.rfm_approx_frequency(spark, small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.customer_id]
        assert (r.recency_days, r.monetary_value) == (e.recency_days, e.monetary_value)
        assert abs(r.frequency - e.frequency) <= max(1, 0.05 * e.frequency)
        assert (r.frequency == 0) == (e.frequency == 0)


def test_rfm_plan_prunes_and_pushes_down(spark, small, capsys):
    sales.rfm_dataset(spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "IsNotNull(customer_id)" in plan
    pos_schema = [line for line in plan.splitlines()
                  if line.startswith("ReadSchema") and "customer_id" in line][0]
    assert "recorded_at" not in pos_schema and "line_id" not in pos_schema
