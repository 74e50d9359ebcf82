"""Deduplication properties on skewed input, and table changes in place."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scrubline.operators import dedup
from scrubline.operators.tables import Table
from scrubline.plans.purchase_files import load_with_quarantine
from scrubline.session import run_database

SCHEMA = "customer_id bigint, v string, load_id bigint, line_no int"


def _skewed_rows(n=3000, seed=7):
    """A third of the rows belong to one customer; some lines are delivered more than once."""
    rnd = random.Random(seed)
    rows = []
    for line in range(1, n + 1):
        cid = 1 if rnd.random() < 0.34 else rnd.choice([None, *range(2, 200)])
        row = (cid, f"v{rnd.randint(0, 9)}", rnd.randint(1, 3), line)
        rows.extend([row] * (3 if rnd.random() < 0.05 else 1))
    # One hot line delivered many times.
    rows.extend([rows[0]] * 500)
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(_skewed_rows(), SCHEMA).repartition(16)


def _first_by_brute(rows):
    best = {}
    for r in rows:
        if r[0] not in best or (r[2], r[3]) < (best[r[0]][2], best[r[0]][3]):
            best[r[0]] = r
    return best


def test_keep_first_matches_brute_force_and_is_idempotent(skewed):
    rows = [tuple(r) for r in skewed.collect()]
    kept = dedup.keep_first(skewed, ["customer_id"], ["load_id", "line_no"])
    got = sorted((tuple(r) for r in kept.collect()), key=repr)
    assert got == sorted(_first_by_brute(rows).values(), key=repr)
    again = dedup.keep_first(kept, ["customer_id"], ["load_id", "line_no"])
    assert sorted((tuple(r) for r in again.collect()), key=repr) == got


def test_kept_and_discarded_partition_the_input(skewed):
    kept = dedup.keep_first(skewed, ["customer_id"], ["load_id", "line_no"])
    discarded = dedup.discarded_by_keep_first(skewed, ["customer_id"], ["load_id", "line_no"])
    together = Counter(tuple(r) for r in kept.unionByName(discarded).collect())
    assert together == Counter(tuple(r) for r in skewed.collect())
    given = dedup.discarded_by_keep_first(skewed, ["customer_id"], ["load_id", "line_no"], first_lines=kept)
    assert Counter(tuple(r) for r in given.collect()) == Counter(tuple(r) for r in discarded.collect())


def test_whole_rows_are_shuffled_once_for_the_discarded(spark, skewed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    skewed.write.parquet(f"{folder}/every")
    dedup.keep_first(skewed, ["customer_id"], ["load_id", "line_no"]).write.parquet(f"{folder}/kept")
    every, kept = (spark.read.parquet(f"{folder}/{name}") for name in ("every", "kept"))
    discarded = dedup.discarded_by_keep_first(every, ["customer_id"], ["load_id", "line_no"], first_lines=kept)
    plan = discarded._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and f"{folder}/every" in line]
    assert len(scans) == 2 and sum("v:string" in line for line in scans) == 1
    assert Counter(tuple(r) for r in kept.unionByName(discarded).collect()) == Counter(tuple(r) for r in skewed.collect())


def test_repeat_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 2500)], "k string, n long")
    got = Counter(r["k"] for r in dedup.repeat_rows(df, "n", chunk=100).collect())
    assert got == {"a": 5, "c": 2500}


def test_keep_latest_puts_null_dates_last(spark):
    df = spark.createDataFrame(
        [(1, None, 1), (1, "2024-01-01", 2), (2, None, 3), (None, "2024-01-02", 4)], "k bigint, d string, pos int"
    ).withColumn("d", F.to_date("d"))
    got = sorted(tuple(r) for r in dedup.keep_latest(df, ["k"], "d").select("k", "pos").collect() if r[0])
    assert got == [(1, 2), (2, 3)]
    assert dedup.keep_latest(df, ["k"], "d").count() == 3


def test_table_changes_in_place(spark):
    table = Table(spark, run_database(spark, "table_test"), "t").create("id bigint, name string, n int")
    table.append(spark.createDataFrame([(1, "a b", 1), (2, "c", None)], "id bigint, name string, n int"))
    table.append(spark.createDataFrame([("3", "d", "7")], "x string, y string, z string"), by_position=True)
    assert sorted(r["id"] for r in table.read().collect()) == [1, 2, 3]
    table.update({"n": 0}, F.col("n").isNull())
    table.delete(F.col("n") > 5)
    table.add_columns({"first": "string"})
    table.update({"first": F.split_part("name", F.lit(" "), F.lit(1))})
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a b", 1, "a"), (2, "c", 0, "c")]
    table.drop_columns(["first"])
    assert table.read().columns == ["id", "name", "n"]
    table.reload(spark.createDataFrame([(9, "z", 9)], "id bigint, name string, n int"))
    assert [tuple(r) for r in table.read().collect()] == [(9, "z", 9)]
    assert table.schema.simpleString() == "struct<id:bigint,name:string,n:int>"


def test_dropping_columns_writes_no_rows(spark):
    database = run_database(spark, "drop_columns_test")
    rows = [(1, "a", 1), (1, "a", 1), (None, None, None), (2, "", 3)]
    table = Table(spark, database, "t").create("id bigint, `a b` string, n int")
    table.append(spark.createDataFrame(rows, "id bigint, `a b` string, n int"))
    stored = table.current
    table.drop_columns(["N", "missing"])
    assert table.current == stored
    assert table.schema.simpleString() == "struct<id:bigint,a b:string>"
    assert Counter(tuple(r) for r in table.read().collect()) == Counter(r[:2] for r in rows)
    # A dropped column's values do not come back with a new one of its name.
    again = Table(spark, database, "t").add_columns({"n": "string"})
    assert Counter(tuple(r) for r in again.read().collect()) == Counter((*r[:2], None) for r in rows)
    again.drop_columns(["id"]).append(spark.createDataFrame([("x", "y")], "a string, b string"), by_position=True)
    assert Counter(tuple(r) for r in again.read().collect()) == Counter([*((r[1], None) for r in rows), ("x", "y")])
    assert again.drop_columns(["n"]).delete("`a b` = 'a'").schema.names == spark.table(again.current).columns == ["a b"]


def test_failed_replace_leaves_previous_version(spark):
    table = Table(spark, run_database(spark, "table_fail"), "t").create("id bigint")
    table.append(spark.createDataFrame([(1,)], "id bigint"))
    bad = table.read().select(F.raise_error(F.lit("boom")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        table.replace(bad)
    assert [r["id"] for r in spark.table(table.view).collect()] == [1]
    table.append(spark.createDataFrame([(2,)], "id bigint"))
    assert sorted(r["id"] for r in table.read().collect()) == [1, 2]


def test_staging_tables_are_dropped(spark):
    database = run_database(spark, "drop_test")
    table = Table(spark, database, "t").replace(spark.range(3))
    with pytest.raises(ValueError):
        Table(spark, database, "t").drop()
    table.replace(table.read().where("id > 0")).drop()
    assert not [r for r in spark.catalog.listTables(database) if not r.isTemporary]
    assert table.replace(spark.range(2)).read().count() == 2

    lines = [("f", 1, "Customer_ID,Customer_Name,Age,Gender,Purchase_Amount,Purchase_Date"), ("f", 2, "1,A B,30,Male,5.00,2024-01-02")]
    load_with_quarantine(spark, spark.createDataFrame(lines, "file_name string, line_no int, line string"), database)
    left = {r.name for r in spark.catalog.listTables(database)}
    assert "quarantine" in left and not any(name.startswith("parsed_lines") for name in left)


def test_strict_append_rejects_bad_values_and_loose_append_nulls_them(spark):
    table = Table(spark, run_database(spark, "conform_test"), "t").create("id bigint, n int")
    bad = spark.createDataFrame([("1", "x")], "a string, b string")
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(Exception):
            table.conform(bad, by_position=True).collect()
    table.append(bad, by_position=True, strict=False)
    assert [tuple(r) for r in table.read().collect()] == [(1, None)]
