"""Streaming jobs: results survive a stop and restart and equal the batch answer."""

from __future__ import annotations

import glob
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from scrubline.streaming import exchange_latest, purchase_ingest
from tests.edge_rows import SCHEMA, edge_rows


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_loads_each_line_once_across_restarts(spark):
    base = _folder()
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    rows = edge_rows(spark)
    second = rows.withColumn("load_id", F.lit(2).cast("bigint"))
    # Load 1 arrives, with one line delivered twice.
    rows.unionByName(rows.where("line_no = 2")).write.parquet(f"{landing}/a")
    purchase_ingest.ingest_available(spark, f"{landing}/a", SCHEMA, target, ckpt)
    # The same file is delivered again under a new name, then load 2 arrives.
    rows.write.parquet(f"{landing}/a", mode="append")
    second.write.parquet(f"{landing}/a", mode="append")
    result = purchase_ingest.ingest_available(spark, f"{landing}/a", SCHEMA, target, ckpt)
    keys = [(r["load_id"], r["line_no"]) for r in result.collect()]
    assert len(keys) == len(set(keys))
    expected = purchase_ingest.clean_row_rules(rows.unionByName(second))
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in expected.collect())
    by_line = {r["line_no"]: r for r in result.where("load_id = 1").collect()}
    assert by_line[5]["age"] == 0 and by_line[5]["last_name"] == "de"
    assert by_line[10]["gender_binary"] == 1 and 8 not in by_line


def test_many_small_files_take_one_batch_and_one_file_per_load(spark):
    base = _folder()
    rows = edge_rows(spark)
    loads = spark.range(2).withColumnRenamed("id", "load")
    landed = rows.crossJoin(loads).withColumn("load_id", F.col("load").cast("bigint")).select(*rows.columns)
    landed.repartition(20, "load_id", "line_no").write.option("maxRecordsPerFile", 1).parquet(f"{base}/landing")
    assert len(glob.glob(f"{base}/landing/*.parquet")) > 16
    result = purchase_ingest.ingest_available(spark, f"{base}/landing", SCHEMA, f"{base}/target", f"{base}/ckpt")
    assert result.count() == purchase_ingest.clean_row_rules(landed).count()
    assert len(glob.glob(f"{base}/ckpt/commits/[0-9]*")) == 1
    assert len(glob.glob(f"{base}/target/load_id=*/*.parquet")) == 2


def test_lines_of_a_batch_are_shuffled_once(spark):
    rows = purchase_ingest.clean_row_rules(edge_rows(spark))
    # Copies go; lines without any text stay, and so do unlike ones under the same number.
    unlike = rows.withColumns({"first_name": F.lit(None).cast("string"), "purchase_date": F.lit(None).cast("date")})
    far = rows.withColumn("line_no", F.col("line_no") + purchase_ingest.LINES_PER_FILE)
    batch = rows.unionByName(unlike).unionByName(far)
    found = purchase_ingest.lines_once(batch.unionByName(batch).repartition(5))
    file = F.col("line_no") >= purchase_ingest.LINES_PER_FILE
    assert found.select(file, F.spark_partition_id()).distinct().count() == 2
    assert Counter(tuple(r) for r in found.collect()) == Counter({tuple(r) for r in batch.collect()})
    once = purchase_ingest.lines_once(spark.createDataFrame(batch.collect(), purchase_ingest.CLEANED_SCHEMA))
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def _responses(spark, rows):
    df = spark.createDataFrame(
        rows, "response_id bigint, requested_at string, endpoint string, status_code int, body string"
    )
    return df.withColumn("requested_at", F.to_timestamp_ntz("requested_at"))


def _body(*records):
    import json

    return json.dumps({"data": [{"exchangeId": e, "name": n, "rank": "1", "updated": 1} for e, n in records]})


def test_latest_stream_ignores_late_older_responses(spark):
    base = _folder()
    landing, target, ckpt = f"{base}/landing", f"{base}/snap", f"{base}/ckpt"
    newer = _responses(spark, [(2, "2025-02-01 00:00:00", "/x", 200, _body(("a", "new"), ("b", "b2")))])
    older = _responses(
        spark,
        [
            (1, "2025-01-01 00:00:00", "/x", 200, _body(("a", "old"), ("c", "c1"))),
            (3, "2025-01-15 00:00:00", "/x", 200, '{"data": [trunc'),
            (4, "2025-01-16 00:00:00", "/x", 500, None),
        ],
    )
    schema = newer.schema.toDDL()
    newer.write.parquet(landing)
    exchange_latest.process_available(spark, landing, schema, target, ckpt)
    older.write.parquet(landing, mode="append")
    counts = exchange_latest.process_available(spark, landing, schema, target, ckpt)
    got = {r["id"]: r["name"] for r in exchange_latest.read_snapshot(spark, target).collect()}
    assert got == {"a": "new", "b": "b2", "c": "c1"}
    assert counts["invalid_envelopes"] == 1
    batch = exchange_latest.latest_records(newer.unionByName(older))
    assert {r["id"]: r["name"] for r in batch.collect()} == got


def test_replayed_micro_batch_loads_nothing_twice(spark):
    target = _folder() + "/target"
    spark.createDataFrame([], purchase_ingest.CLEANED_SCHEMA).write.partitionBy("load_id").parquet(target)
    batch = purchase_ingest.clean_row_rules(edge_rows(spark))
    sink = purchase_ingest.append_new_lines(target)
    sink(batch, 0)
    sink(batch, 0)
    loaded = purchase_ingest.read_cleaned(spark, target)
    keys = [(r["load_id"], r["line_no"]) for r in loaded.collect()]
    assert len(keys) == len(set(keys)) == batch.count()


def test_replay_after_an_interrupted_write_keeps_every_exchange(spark):
    target = _folder() + "/snap"
    spark.createDataFrame([], exchange_latest.LOG_SCHEMA).write.parquet(f"{target}/log")
    sink = exchange_latest.merge_batch(target)
    sink(_responses(spark, [(1, "2025-01-01 00:00:00", "/x", 200, _body(("a", "A"), ("b", "B")))]), 0)
    # A stopped write leaves a folder that the log does not name.
    exchange_latest.read_snapshot(spark, target).limit(1).write.parquet(f"{target}/snapshots/batch-000000000001-stopped")
    second = _responses(spark, [(2, "2025-01-02 00:00:00", "/x", 200, _body(("b", "B2"), ("c", "C"))), (3, "2025-01-02 00:00:00", "/x", 200, "{")])
    sink(second, 1)
    sink(second, 1)
    got = {r["id"]: r["name"] for r in exchange_latest.read_snapshot(spark, target).collect()}
    assert got == {"a": "A", "b": "B2", "c": "C"}


def test_invalid_bodies_of_many_batches_are_all_counted(spark):
    base = _folder()
    bad = _responses(spark, [(i, "2025-01-01 00:00:00", "/x", 200, "{") for i in range(105)])
    bad.repartitionByRange(105, "response_id").write.parquet(f"{base}/landing")
    counts = exchange_latest.process_available(spark, f"{base}/landing", bad.schema.toDDL(), f"{base}/snap", f"{base}/ckpt", 1)
    assert counts == {"invalid_envelopes": 105}
