"""The nightly refresh gives one report however its sources are split over runs; erasure leaves all else alone."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from scrubline.operators.tables import Table
from scrubline.plans import customer_erasure, customers, daily_refresh, purchase_files
from scrubline.session import run_database
from tests.rows import assert_same_rows


def _expected(spark, folder):
    """The report in plain Python, from the files that load and the versions in the change log."""
    database = run_database(spark, "expected")
    purchase_files.gated_load(spark, purchase_files.delivered_lines(spark, folder), database)
    state = {r["customer_id"]: r["state_code"] for r in customers.accounts(spark, folder).collect()}
    for r in sorted(customers.customer_change_log(spark, folder).collect(), key=lambda r: r["version_no"]):
        state[r["customer_id"]] = r["state_code"]
    groups = defaultdict(list)
    rows = spark.table(f"{database}.purchases").drop("file_name", "line_no").collect()
    for customer, _, age, _, amount, day in {tuple(r) for r in rows}:
        age, amount = age or 0, amount or Decimal(0)
        if age <= 100 and amount <= 1000:
            bounds = [(18, 30), (31, 40), (41, 50), (51, 60), (61, 70)]
            group = next((f"{a}-{b}" for a, b in bounds if a <= age <= b), "UnknownAge")
            code = state.get(customer)
            groups[day and day.replace(day=1), code and code.upper(), group].append((customer, amount))
    return [(*k, len(v), len({c for c, _ in v}), sum(a for _, a in v)) for k, v in groups.items()]


def test_report_does_not_depend_on_runs(spark, data_dir):
    folder = f"{data_dir}/odd"
    expected = _expected(spark, folder)
    assert_same_rows([tuple(r) for r in daily_refresh.purchase_daily_refresh(spark, folder).collect()], expected)

    lines, accounts, updates = purchase_files.delivered_lines(spark, folder), customers.accounts(spark, folder), customers.account_updates(spark, folder)
    newest = updates.agg(F.max("batch_id")).first()[0]
    database = run_database(spark, "refresh")
    half = F.crc32("file_name") % 2 == 0
    daily_refresh.refresh(spark, database, lines.where(half), accounts, updates.where(F.col("batch_id") == newest))
    # A run that stopped after its first step.
    purchase_files.gated_load(spark, lines, database)
    report = daily_refresh.refresh(spark, database, lines.where(~half), accounts, updates.where(F.col("batch_id") < newest))
    assert_same_rows([tuple(r) for r in report.collect()], expected)

    names = ("customers", "monthly_report")
    before = [Table(spark, database, n).version for n in names]
    daily_refresh.refresh(spark, database, lines, accounts, updates)
    assert [Table(spark, database, n).version for n in names] == before


def test_erasure_keeps_other_rows_and_files(spark):
    old, new = dt.date(2024, 12, 30), dt.date(2024, 12, 31)
    # Customer 1 is dormant, with an undated and a repeated purchase; 2 bought in time; 3 has no date; 4 has no account.
    purchases = [(1, old, 1), (1, None, 2), (1, None, 2), (2, old, 2), (2, new, 3), (3, None, 3), (None, old, 3), (4, old, 4)]
    people, versions = [(1,), (2,), (3,), (5,)], [(1, 7), (1, 7), (2, 7), (1, 8)]
    database = run_database(spark, "erasure")
    customer_erasure.store_tables(
        spark.createDataFrame(purchases, "customer_id long, purchase_date date, load_id long"),
        spark.createDataFrame(people, "customer_id long"),
        spark.createDataFrame(versions, "customer_id long, batch_id long"),
        database,
    )
    files = lambda: {tuple(r) for r in spark.table(f"{database}.purchases").where("load_id = 3").select(F.input_file_name()).collect()}
    rows = lambda name, *columns: [tuple(r) for r in spark.table(f"{database}.{name}").select(*columns).collect()]
    untouched = files()

    erase = lambda: [tuple(r) for r in customer_erasure.erase_dormant(spark, database, "2025-12-31").collect()]
    assert_same_rows(erase(), [(1, 3, 1, 3), (4, 1, 0, 0)])
    assert files() == untouched
    kept = [r for r in purchases if r[0] not in (1, 4)]
    for _ in range(2):
        assert_same_rows(rows("purchases", "customer_id", "purchase_date", "load_id"), kept)
        assert_same_rows(rows("accounts", "customer_id"), [(2,), (3,), (5,)])
        assert_same_rows(rows("updates", "customer_id", "batch_id"), [(2, 7)])
        assert erase() == []

    # A run that stopped after the dated purchases of customer 3 were gone: the next one deletes the rest.
    erasures = Table(spark, database, "erasures")
    erasures.replace(spark.createDataFrame([(3, 2, 1, 0, False)], erasures.schema))
    assert erase() == [(3, 2, 1, 0)]
    assert_same_rows(rows("purchases", "customer_id", "purchase_date", "load_id"), [r for r in kept if r[0] != 3])
