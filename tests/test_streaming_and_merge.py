from pyspark.sql import functions as F

from tillsight.operators.merge import RfmStore
from tillsight.plans import jobs, sales
from tillsight.plans.streaming import segment_assignment
from tillsight.sources.tables import sales_tables
from tillsight.streaming import rfm as stream


def split_in_arrival_order(spark, folder, out, parts):
    """Write pos as ``parts`` files, in row order, for a file stream."""
    pos = spark.read.parquet(f"{folder}/pos.parquet")
    rows = pos.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, pos.schema).coalesce(1).write.parquet(f"{out}/in/part{i:03d}")
    return f"{out}/in/*"


def run_stream(spark, source, product, out, deduplicate, transform, stop_after=None):
    lines = stream.read_sales_stream(spark, source, max_files_per_trigger=1)
    state = stream.customer_state(lines, product, deduplicate_lines=deduplicate)
    query = stream.start_table_stream(state, f"{out}/table", f"{out}/ck", transform,
                                      available_now=stop_after is None)
    if stop_after is None:
        query.awaitTermination()
        return
    while query.lastProgress is None or query.lastProgress["batchId"] < stop_after:
        query.awaitTermination(0.2)
    query.stop()


def test_stream_restart_neither_loses_nor_repeats(spark, small, tmp_path):
    source = split_in_arrival_order(spark, small, str(tmp_path), 5)
    _, product = sales_tables(spark, small)
    out = str(tmp_path / "run")
    run_stream(spark, source, product, out, False, stream.rfm_rows, stop_after=1)
    run_stream(spark, source, product, out, False, stream.rfm_rows)
    got = stream.current_table(spark, f"{out}/table", stream.RFM_TABLE_SCHEMA).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, sales.rfm_dataset(spark, small).collect()))


def test_deduplicated_stream_matches_batch(spark, small, tmp_path):
    source = split_in_arrival_order(spark, small, str(tmp_path), 4)
    _, product = sales_tables(spark, small)
    out = str(tmp_path / "run")
    run_stream(spark, source, product, out, True, stream.rfm_rows)
    got = stream.current_table(spark, f"{out}/table", stream.RFM_TABLE_SCHEMA).collect()
    want = sales.rfm_dataset_deduplicated(spark, small).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_deduplicated_stream_keeps_line_ids_once_and_on_disk(spark, small, tmp_path):
    """Line ids, purchases and customers each have one state, all in RocksDB."""
    source = split_in_arrival_order(spark, small, str(tmp_path), 2)
    _, product = sales_tables(spark, small)
    lines = stream.read_sales_stream(spark, source, max_files_per_trigger=1)
    query = stream.start_table_stream(stream.customer_state(lines, product, deduplicate_lines=True),
                                      f"{tmp_path}/table", f"{tmp_path}/ck", stream.rfm_rows, state_on_disk=True)
    query.awaitTermination()
    states = query.lastProgress["stateOperators"]
    assert len(states) == 3
    assert all(any(name.startswith("rocksdb") for name in state["customMetrics"]) for state in states)
    got = stream.current_table(spark, f"{tmp_path}/table", stream.RFM_TABLE_SCHEMA).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, sales.rfm_dataset_deduplicated(spark, small).collect()))


def test_streamed_segments_match_batch_assignment(spark, small, tmp_path):
    from tillsight.plans.segments import clean_points, fixed_start_clustering

    source = split_in_arrival_order(spark, small, str(tmp_path), 3)
    _, product = sales_tables(spark, small)
    centres = fixed_start_clustering(clean_points(spark, small)).fit.centres
    out = str(tmp_path / "run")
    run_stream(spark, source, product, out, False, segment_assignment(centres))
    got = stream.current_table(
        spark, f"{out}/table", "customer_id bigint, recency_days double, frequency double, "
        "monetary_value double, cluster int",
        columns=("customer_id", "recency_days", "frequency", "monetary_value", "cluster"))
    want = jobs.kmeans_assign(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_merge_equals_recompute_and_is_idempotent(spark, small, tmp_path):
    pos, product = sales_tables(spark, small)
    split = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    store = RfmStore(spark, str(tmp_path / "store"))
    assert store.merge("first", pos.filter(F.col("recorded_at") < split), product)
    assert store.merge("second", pos.filter(F.col("recorded_at") >= split), product)
    merged = sorted(map(tuple, store.table().collect()))
    assert not store.merge("second", pos.filter(F.col("recorded_at") >= split), product)
    assert sorted(map(tuple, store.table().collect())) == merged
    assert merged == sorted(map(tuple, sales.rfm_dataset(spark, small).collect()))
    ids = [r[0] for r in merged]
    assert len(ids) == len(set(ids))


def test_merge_rerun_after_interruption(spark, small, tmp_path):
    pos, product = sales_tables(spark, small)
    split = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    root = str(tmp_path / "store")
    store = RfmStore(spark, root)
    store.merge("first", pos.filter(F.col("recorded_at") < split), product)
    # A merge that stopped after writing its purchase keys, before its marker.
    second = pos.filter(F.col("recorded_at") >= split)
    (second.select("customer_id", "purchase_time").distinct()
     .write.parquet(f"{root}/purchases/batch=second"))
    assert store.merge("second", second, product)
    want = sorted(map(tuple, sales.rfm_dataset(spark, small).collect()))
    assert sorted(map(tuple, store.table().collect())) == want
