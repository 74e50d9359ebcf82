"""Parsing CSV lines held in a table, checked against Python's csv module line by line."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

import pytest

from scrubline.plans import purchase_files
from scrubline.sources import csv_lines

HEADER = "Customer_ID,Customer_Name,Age,Gender,Purchase_Amount,Purchase_Date"

# Made-up file lines covering quoting, blanks, carriage returns and bad values.
FILE_A = [
    "\ufeff" + HEADER,
    '1,"Lee, Ana",30,Female,100.00,2024-01-01',
    '2,"Ben ""Jr"" Ode",31,Male,,2024-01-02',
    "",
    " 3 ,Cy,  42 ,Male, 12.5 , 2024-02-29 ",
    "4,Dee,thirty,Female,1.00,2024-01-04",
    "5,Eli,40,Other,\"1,000.00\",2024-01-05",
    "6,Flo,41,Female,12.345,2024-01-06",
    "7,Gus,42,Male,5.00,2025-02-30",
    "8,Hal,43,Male",
    "9,Ivy,44,Female,5.00,2024-01-09,extra",
    ",Jo,45,Male,5.00,2024-01-10",
    '10,ab"c,46,Male,,',
    "11,,47,,-0.50,",
    "12,Kim,48,Female,99999999999.00,2024-01-12",
    "12,Kim,48,Female,99999999999.00,2024-01-12",
]
FILE_B = [HEADER + "\r", "20,Zed,50,Male,1.00,2024-05-05\r", "\r"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _python_records():
    out = {}
    for name, content in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        for i, line in enumerate(content):
            text = line.rstrip("\r")
            if i == 0 or text == "":
                continue
            out[(name, i + 1)] = next(csv.reader([text]))
    return out


def test_fields_match_python_csv(lines):
    expected = _python_records()
    got = {
        (r["file_name"], r["line_no"]): r
        for r in csv_lines.text_records(lines).collect()
    }
    assert set(got) == set(expected)
    for key, fields in expected.items():
        row = got[key]
        want = (fields + [None] * 6)[:6]
        assert [row[c] for c in csv_lines.PURCHASE_HEADER] == want, key


def test_header_names_map_fields(spark):
    rows = [("c.csv", 1, "Age,Customer_ID"), ("c.csv", 2, "33,7")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    r = csv_lines.text_records(df).first()
    assert (r["Customer_ID"], r["Age"], r["Gender"]) == ("7", "33", None)


def test_typed_load_splits_valid_and_invalid(lines):
    load = csv_lines.typed_records(lines)
    valid = {(r["file_name"], r["line_no"]): r for r in load.valid.collect()}
    invalid = {(r["file_name"], r["line_no"]): r["reason"] for r in load.invalid.collect()}
    assert sorted(valid) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("a.csv", 13), ("a.csv", 14), ("b.csv", 2)]
    assert sorted(invalid) == [("a.csv", n) for n in (6, 7, 8, 9, 10, 11, 12, 15, 16)]
    assert valid[("a.csv", 2)]["customer_name"] == "Lee, Ana"
    assert valid[("a.csv", 3)]["customer_name"] == 'Ben "Jr" Ode'
    assert valid[("a.csv", 3)]["purchase_amount"] is None
    cy = valid[("a.csv", 5)]
    assert (cy["customer_id"], cy["age"], cy["purchase_amount"], cy["purchase_date"]) == (
        3, 42, Decimal("12.50"), dt.date(2024, 2, 29))
    blank = valid[("a.csv", 14)]
    assert (blank["customer_name"], blank["gender"], blank["purchase_amount"]) == (None, None, Decimal("-0.50"))
    assert "fields" in invalid[("a.csv", 10)]
    assert "Purchase_Date" in invalid[("a.csv", 9)]


def test_strict_load_fails_on_first_invalid_line(spark, lines):
    load = csv_lines.typed_records(lines)
    bad = csv_lines.first_invalid(load)
    assert (bad["file_name"], bad["line_no"]) == ("a.csv", 6)
    with pytest.raises(Exception):
        csv_lines.strict_rows(load).collect()


def test_blank_fill_keeps_white_space(spark):
    rows = [("d.csv", 1, HEADER), ("d.csv", 2, "1,A, ,F,,2024-01-01"), ("d.csv", 3, "2,B,,F, ,2024-01-01")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    from scrubline.operators import cleaning

    got = cleaning.fill_blank(csv_lines.text_records(df), {"Age": "0", "Purchase_Amount": "0.0"})
    assert [(r["Age"], r["Purchase_Amount"]) for r in got.orderBy("line_no").collect()] == [(" ", "0.0"), ("0", " ")]


def test_quarantine_job_writes_every_line_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    loaded = purchase_files.purchase_csv_load_quarantine(spark, folder)
    lines = spark.read.parquet(f"{folder}/purchase_csv_lines.parquet")
    load = csv_lines.typed_records(lines)
    data_lines = csv_lines.normalized_lines(lines).where("line_no > 1 AND text <> ''").count()
    assert loaded.count() + load.invalid.count() == data_lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_table_line_matches_python_csv(spark, data_dir, scale):
    lines = spark.read.parquet(f"{data_dir}/{scale}/purchase_csv_lines.parquet")
    rows = lines.collect()
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            headers[r["file_name"]] = next(csv.reader([r["line"].rstrip("\r").lstrip("\ufeff")]))
    expected = {}
    for r in rows:
        text = r["line"].rstrip("\r") if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or text == "" or r["file_name"] not in headers:
            continue
        fields = next(csv.reader([text]))
        names = headers[r["file_name"]]
        expected[(r["file_name"], r["line_no"])] = [
            fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
            for c in csv_lines.PURCHASE_HEADER
        ]
    got = {(r["file_name"], r["line_no"]): [r[c] for c in csv_lines.PURCHASE_HEADER]
           for r in csv_lines.text_records(lines).collect()}
    assert got.keys() == expected.keys()
    bad = [k for k in expected if got[k] != expected[k]]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:5]]


def test_load_counts_add_up(lines):
    load = csv_lines.typed_records(lines)
    counts = {r["file_name"]: (r["n_loaded"], r["n_quarantined"]) for r in csv_lines.load_counts(load).collect()}
    assert counts == {"a.csv": (5, 9), "b.csv": (1, 0)}
