"""Rules at the edges: long quoted fields, line ends, trailing newlines, rounding, and tables left by earlier runs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scrubline.functions import parse
from scrubline.operators.tables import Table
from scrubline.plans import customers, purchases
from scrubline.session import run_database
from scrubline.sources import csv_lines

LINES = "file_name string, line_no int, line string"


def test_long_quoted_field_and_carriage_returns(spark):
    name = 'x""' * 50_000
    rows = [("f", 1, "Customer_ID,Customer_Name\r"), ("f", 2, f'1,"{name}"\r'), ("f", 3, "2,b\r\r")]
    found = csv_lines.text_records(spark.createDataFrame(rows, LINES), ["Customer_ID", "Customer_Name"]).collect()
    assert {r["Customer_ID"]: r["Customer_Name"] for r in found} == {"1": 'x"' * 50_000, "2": "b\r"}


def test_file_without_header_is_reported(spark):
    with pytest.raises(Exception, match="no header line in f"):
        csv_lines.text_records(spark.createDataFrame([("f", 2, "1,a")], LINES)).collect()


def test_text_with_a_trailing_newline_is_no_datetime(spark):
    df = spark.createDataFrame([("2025-01-02 03:04:05\n",), ("2025-01-02 03:04:05",)], "t string")
    assert [r[0] is None for r in df.select(parse.parse_datetime_text("t")).collect()] == [True, False]


def test_means_are_rounded_once(spark):
    rows = [("9999.99", 2_000_001), ("0.01", 2), ("-0.01", 2), ("-1.00", 3), ("0.02", 3), ("5.00", 0), (None, 1)]
    df = spark.createDataFrame([(s and Decimal(s), n) for s, n in rows], "s decimal(22,2), n long")
    found = [r[0] for r in df.select(purchases.rounded_mean("s", "n").cast("decimal(18,2)")).collect()]
    assert found == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("-0.33"), Decimal("0.01"), None, None]


def test_a_new_object_continues_an_existing_table(spark):
    database = run_database(spark, "existing")
    Table(spark, database, "t").replace(spark.range(3)).delete("id = 1")
    again = Table(spark, database, "t")
    reader = again.read()
    again.append(spark.range(7, 8)).delete("id = 0")
    assert sorted(r["id"] for r in Table(spark, database, "t").read().collect()) == [2, 7]
    assert sorted(r["id"] for r in reader.collect()) in ([0, 2], [0, 2, 7])


def test_a_thousand_batches_that_share_a_key(spark):
    keys = spark.range(1000).select(F.col("id").alias("batch_id"), F.lit(5).cast("long").alias("customer_id"))
    chain = spark.range(2000, 2006).select(F.col("id").alias("batch_id"), F.explode(F.array("id", F.col("id") + 1)).alias("customer_id"))
    assert sorted(r[0] for r in customers.accepted_batches(keys.union(chain)).collect()) == [0, 2000, 2002, 2004]
