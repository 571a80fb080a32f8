from decimal import Decimal

from helpers import assert_same_rows, duckdb_rows
from tillsight.functions.scalars import parse_number
from tillsight.operators.merge import RfmStore
from tillsight.plans import history, jobs, sales
from tillsight.session import scratch_path
from tillsight.sinks.files import export_csv, read_csv
from tillsight.sinks.warehouse import Warehouse
from tillsight.sources.tables import sales_tables


def test_queries_match_sql(spark, small):
    for query, sql, tables in (
            (sales.rfm_quantile_scores, sales.RFM_QUANTILE_SCORES_SQL, ["pos", "product"]),
            (history.segment_migration, history.SEGMENT_MIGRATION_SQL, ["segment_runs"]),
            (history.rfm_store_compaction, history.CURRENT_RFM_ROWS_SQL, ["rfm_updates"])):
        assert_same_rows(query(spark, small).collect(), duckdb_rows(small, sql, tables))


def test_later_updates_replace_folded_rows(spark):
    columns = "customer_id long, batch_id long, recency_days long, frequency long, monetary_value decimal(35,4)"
    store = history.UpdateStore(spark, scratch_path(spark, "store"))
    store.append(spark.createDataFrame([(1, 0, 5, 1, Decimal(3)), (1, 1, None, 2, None), (2, 0, 1, 1, None)], columns))
    assert store.fold() and not store.fold()
    store.append(spark.createDataFrame([(2, 1, 0, 2, Decimal(7))], columns))
    assert store.fold()
    assert sorted(map(tuple, store.read().collect())) == [(1, 1, None, 2, None), (2, 1, 0, 2, Decimal(7))]


def test_merging_a_batch_twice_changes_nothing(spark, small):
    pos, product = sales_tables(spark, small)
    store = RfmStore(spark, scratch_path(spark, "merge"))
    for batch in ("2024-07-01", "20240701", "007"):
        assert store.merge(batch, pos.limit(50), product)
        assert not store.merge(batch, pos.limit(50), product)


def test_small_and_empty_feeds_are_segmented(spark):
    columns = "customer_id long, recency_days string, frequency double, monetary_value string"
    rows = [(i, str(i * i), float(i), f"{i * 10}.5") for i in range(4)] + [(9, "12\n", 1.0, "1")]
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    result = jobs.segment_stored_rows(spark.createDataFrame(rows, columns), warehouse)
    assert result.rows_written == 4 and [r.k for r in result.elbow.orderBy("k").collect()] == [1, 2, 3, 4]
    empty = jobs.segment_stored_rows(spark.createDataFrame([], columns), warehouse)
    assert empty.rows_written == 0 and empty.segments.count() == 0


def test_second_run_appends_a_second_copy(spark, small):
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    once = jobs.rfm_dataset(spark, small, warehouse).count()
    assert jobs.rfm_dataset(spark, small, warehouse).count() == 2 * once > 0


def test_line_breaks(spark, tmp_path):
    texts = spark.createDataFrame([("12\n",), ("12 ",), ("inf\n",)], "t string")
    assert [r[0] for r in texts.select(parse_number("t")).collect()] == [None, 12.0, None]
    lines = spark.createDataFrame([("a\nb", "c")], "x string, y string")
    export_csv(lines, str(tmp_path / "csv"))
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "csv"), "x string, y string").collect()] == [("a\nb", "c")]
