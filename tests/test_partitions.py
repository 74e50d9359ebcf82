"""Updates and deletes rewrite only the partitions that hold a matching row."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from scrubline.operators import partitions
from scrubline.session import run_database


def _files(spark, table):
    files = defaultdict(set)
    for load_id, file in spark.table(table).select("load_id", F.input_file_name()).distinct().collect():
        files[load_id].add(file)
    return files


def test_other_loads_keep_their_files(spark):
    table = f"{run_database(spark, 'partitions')}.purchases"
    rows = [(load, line, age) for load in range(6) for line, age in enumerate([20, None, 60 if load in (2, 4) else 30])] + [(7, 0, 60), (7, 1, 61)]
    partitions.create_partitioned(spark.createDataFrame(rows, "load_id long, line_no int, age int"), table, "load_id")
    before = _files(spark, table)

    assert partitions.delete_partition_rows(spark, table, "load_id", F.col("age") > 50) == [2, 4, 7]
    left = {tuple(r) for r in spark.table(table).select("load_id", "line_no", "age").collect()}
    assert left == {r for r in rows if not (r[2] or 0) > 50}
    after = _files(spark, table)
    assert {k: v for k, v in after.items() if k not in (2, 4)} == {k: v for k, v in before.items() if k not in (2, 4, 7)}
    assert not after[2] & before[2]
    assert partitions.delete_partition_rows(spark, table, "load_id", F.col("age") > 50) == []

    assert partitions.update_partitions(spark, table, "load_id", {"age": 31}, (F.col("age") == 30) & (F.col("load_id") < 2)) == [0, 1]
    assert spark.table(table).where("age = 31").count() == 2 and spark.table(table).count() == len(left)
    assert _files(spark, table)[5] == before[5]
