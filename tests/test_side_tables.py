"""Reports and side tables that loading jobs write next to their main table."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from scrubline.plans import customers, exchanges, purchase_files, purchases
from scrubline.session import run_database
from tests.edge_rows import edge_rows, lines


def _table(spark, database, name):
    return spark.table(f"`{database}`.`{name}`")


def test_first_seen_clean_writes_its_reports(spark):
    rows = edge_rows(spark)
    database = run_database(spark, "first_seen_test")
    cleaned = purchases.clean_first_seen(spark, rows, database).read()
    assert sorted(r["customer_id"] for r in cleaned.collect()) == [1, 2, 3, 4, 5, 8]
    assert lines(_table(spark, database, "discarded_duplicates")) == [3, 4]
    assert lines(_table(spark, database, "missing_age")) == [5]


def test_quarantine_load_writes_quarantine_and_counts(spark):
    rows = [
        ("f.csv", 1, "Customer_ID,Customer_Name,Age,Gender,Purchase_Amount,Purchase_Date"),
        ("f.csv", 2, "1,A,30,Female,1.00,2024-01-01"),
        ("f.csv", 3, "x,B,30,Female,1.00,2024-01-01"),
        ("f.csv", 4, "2,C,thirty,Male,1.00,2024-01-01"),
        ("g.csv", 1, "Customer_ID,Customer_Name,Age,Gender,Purchase_Amount,Purchase_Date"),
        ("g.csv", 2, "3,D,40,Male,2.00,2024-01-02"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    database = run_database(spark, "quarantine_test")
    loaded = purchase_files.load_with_quarantine(spark, df, database).read()
    assert sorted(r["customer_id"] for r in loaded.collect()) == [1, 3]
    quarantine = {(r["line_no"], r["line"]): r["reason"] for r in _table(spark, database, "quarantine").collect()}
    assert set(quarantine) == {(3, "x,B,30,Female,1.00,2024-01-01"), (4, "2,C,thirty,Male,1.00,2024-01-01")}
    assert all(quarantine.values())
    counts = {tuple(r) for r in _table(spark, database, "load_counts").collect()}
    assert counts == {("f.csv", 1, 2), ("g.csv", 1, 0)}


def test_exchange_load_reports_bad_envelopes_and_failures(spark):
    good = json.dumps({"data": [{"exchangeId": "a", "rank": "1"}, {"exchangeId": "b", "rank": "2"}]})
    rows = [(1, 200, good), (2, 200, good[:20]), (3, 200, None), (4, 503, "<html>down</html>")]
    df = spark.createDataFrame(rows, "response_id bigint, status_code int, body string").select(
        "response_id", F.to_timestamp_ntz(F.lit("2025-01-01 00:00:00")).alias("requested_at"),
        F.lit("/v3/exchanges").alias("endpoint"), "status_code", "body",
    )
    database = run_database(spark, "exchange_test")
    loaded = exchanges.load_exchanges(spark, df, database).read()
    assert sorted((r["response_id"], r["pos"], r["id"]) for r in loaded.collect()) == [(1, 0, "a"), (1, 1, "b")]
    assert _table(spark, database, "load_report").first()["invalid_envelopes"] == 2
    assert [r["response_id"] for r in _table(spark, database, "failed_responses").collect()] == [4]


def test_copy_reports_unparsed_datetimes(spark):
    rows = [
        (1, "01234", "a", "AA", "2024-01-01 00:00:00", "2024-02-30 00:00:00"),
        (2, "01234", "b", "BB", "", None),
        (3, "01234", "c", "CC", "2024-01-01T10:00:00", "yesterday"),
    ]
    source = spark.createDataFrame(rows, customers.ANALYTIC_SCHEMA.replace("timestamp_ntz", "string"))
    database = run_database(spark, "copy_test")
    copied = customers.copy_customers(spark, source, database).read()
    assert Counter(r["datetime_updated"] is None for r in copied.collect()) == {True: 3}
    report = _table(spark, database, "copy_report").first()
    assert (report["datetime_created_unparsed"], report["datetime_updated_unparsed"]) == (1, 2)
