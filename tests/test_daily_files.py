"""Strict and gated loads of daily files, against plain counts over the parsed lines."""

from __future__ import annotations

from collections import defaultdict

import pytest

from scrubline.operators.quality import QualityGateError
from scrubline.operators.tables import Table
from scrubline.plans import purchase_files
from scrubline.session import run_database
from scrubline.sources import csv_lines

HEADER = ",".join(csv_lines.PURCHASE_HEADER)
# Made-up files: clean, with an invalid age, with a repeated customer, and with a header only.
FILES = {
    "clean": ["1,Ann Lee,30,Female,5.00,2025-01-02", "", "2,Bo Ray,,,,"],
    "invalid": ["1,Ann Lee,30,Female,5.00,2025-01-02", "2,Bo Ray,old,,,"],
    "repeated": ["1,Ann Lee,30,Female,5.00,2025-01-02", "01,Ann Lee,30,Female,6.00,2025-01-02"],
    "header": [],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i, text) for f, data in FILES.items() for i, text in enumerate([HEADER, *data], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def loaded(table):
    return sorted((r["file_name"], r["line_no"]) for r in table.read().collect())


def test_strict_load_takes_whole_files(spark, lines):
    database = run_database(spark, "strict")
    table = purchase_files.load_valid_files(spark, lines, database)
    expected = [("clean", 2), ("clean", 4), ("repeated", 2), ("repeated", 3)]
    assert loaded(table) == expected
    assert [tuple(r)[:2] for r in Table(spark, database, "failed_files").read().collect()] == [("invalid", 3)]
    with pytest.raises(csv_lines.CsvLoadError):
        purchase_files.load_valid_file(spark, lines.where("file_name = 'invalid'"), database)
    assert loaded(Table(spark, database, "purchases")) == expected
    purchase_files.load_valid_file(spark, lines.where("file_name = 'clean'"), database)
    assert len(loaded(Table(spark, database, "purchases"))) == 6


def test_gated_load_adds_each_passing_file_once(spark, lines):
    database = run_database(spark, "gated")
    for _ in range(2):
        verdicts = {tuple(r) for r in purchase_files.gated_load(spark, lines, database).collect()}
        assert verdicts == {("clean", 2, 0, 0, True), ("invalid", 2, 1, 0, False), ("repeated", 2, 0, 1, False), ("header", 0, 0, 0, True)}
        assert loaded(Table(spark, database, "purchases")) == [("clean", 2), ("clean", 4)]
    for name in ("invalid", "repeated"):
        with pytest.raises(QualityGateError):
            purchase_files.gated_load_file(spark, lines.where(f"file_name = '{name}'"), database)
    assert loaded(Table(spark, database, "purchases")) == [("clean", 2), ("clean", 4)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loads_of_the_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    parsed = csv_lines.typed_records(purchase_files.delivered_lines(spark, folder)).parsed.collect()
    rows = defaultdict(list)
    for r in parsed:
        rows[r["file_name"]].append(r)
    valid = {f for f, rs in rows.items() if all(r["reason"] is None for r in rs)}
    strict = purchase_files.csv_scan_typed(spark, folder).collect()
    assert len(strict) == sum(len(rows[f]) for f in valid) > 0
    assert {r["file_name"] for r in strict} == valid
    unique = {f for f in valid if len({r["customer_id"] for r in rows[f]}) == len(rows[f])}
    verdicts = purchase_files.purchase_gated_load(spark, folder).collect()
    assert {r["file_name"] for r in verdicts if r["loaded"] and r["n_rows"]} == unique
    assert {r["file_name"] for r in verdicts} >= set(rows)
