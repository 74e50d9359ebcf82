"""Totals over several runs, customer versions, record formats and link status, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from scrubline.functions.urls import resolve
from scrubline.operators.tables import Table
from scrubline.plans import customers, exchanges, pages, purchase_histories, purchase_totals
from scrubline.session import run_database
from scrubline.sources.tables import purchase_rows
from tests.rows import assert_same_rows


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(purchase_totals, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).selectExpr(
        "id % 1000 div 500 AS load_id", "int(id % 1000) AS line_no", "id % 1000 AS customer_id",
        "CAST(1 AS DECIMAL(12,2)) AS purchase_amount", "DATE'2024-01-01' AS purchase_date",
    )
    lines = purchase_totals._lines(rows)
    assert lines.count() == 1000
    assert lines.rdd.getNumPartitions() == 21


def test_totals_do_not_depend_on_runs(spark, data_dir):
    rows = purchase_rows(spark, f"{data_dir}/odd")
    whole = purchase_totals.add_loads(Table(spark, run_database(spark, "once"), "totals"), rows)
    database = run_database(spark, "runs")
    for part in (rows.where("load_id % 3 = 1"), rows.where("load_id % 3 < 2"), rows, rows):
        table = purchase_totals.add_loads(Table(spark, database, "totals"), part)
    assert_same_rows(purchase_totals.read_totals(table).collect(), purchase_totals.read_totals(whole).collect())


def _time(text):
    try:
        return dt.datetime.strptime((text or "").replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return dt.datetime.min


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_log_follows_each_customer(spark, data_dir, scale):
    folder, fields = f"{data_dir}/{scale}", customers.CHANGE_FIELDS
    current = {r["customer_id"]: r for r in customers.accounts(spark, folder).collect()}
    offers = defaultdict(list)
    for r in customers.account_updates(spark, folder).collect():
        offers[r["batch_id"], r["customer_id"]].append(r)
    versions, expected = Counter(), []
    for (batch, customer), rows in sorted(offers.items()):
        best = max(rows, key=lambda r: (_time(r["datetime_updated"]), [(r[f] is not None, r[f] or "") for f in fields]))
        before = current.get(customer)
        if before is not None and _time(best["datetime_updated"]) < _time(before["datetime_updated"]):
            continue
        changed = [f for f in fields if best[f] != (before[f] if before is not None else None)]
        versions[customer] += 1
        current[customer] = best
        at = _time(best["datetime_updated"])
        expected.append(
            (customer, versions[customer], batch, *[best[f] for f in fields], None if at == dt.datetime.min else at, ",".join(changed))
        )
    assert_same_rows([tuple(r) for r in customers.customer_change_log(spark, folder).collect()], expected)


def test_lines_are_shuffled_only_for_their_addresses(spark):
    # Customers and addresses are made up for the test.
    day = lambda d: dt.date(2024, 1, d)
    lines = [(1, 1, 7, day(5)), (1, 2, 7, day(9)), (1, 3, 7, day(1)), (1, 4, None, day(9)), (1, 5, 7, None), (1, 6, 8, day(9)), (1, 7, None, None)]
    rows = spark.createDataFrame(lines + lines[:5] + lines, "load_id bigint, line_no int, customer_id bigint, purchase_date date")
    columns = "customer_id bigint, datetime_updated string, zipcode string, city string, state_code string"
    accounts = spark.createDataFrame([(7, "2024-01-05 08:00:00", "1", "A", "CA"), (8, "soon", "2", "B", "NY")], columns)
    changes = [(7, "2024-01-05 08:00:00", "3", None, "CA", 1), (7, "2024-01-05 08:00:00", "3", "C", None, 1), (7, "2024-01-09 23:00:00", None, "D", "TX", 2), (7, None, "4", "E", "TX", 3)]
    found = purchase_histories.with_address_of_the_day(rows, accounts, spark.createDataFrame(changes, columns + ", batch_id bigint"))
    address = {1: (dt.datetime(2024, 1, 5, 8), "3", "C", None), 2: (dt.datetime(2024, 1, 9, 23), None, "D", "TX")}
    assert Counter(tuple(r) for r in found.collect()) == Counter((*line, *address.get(line[1], (None,) * 4)) for line in lines)
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")
    shuffles = [step for step in (plan[2] or plan[0]).splitlines() if "Exchange" in step]
    assert len(shuffles) == 5 and not any("line_no" in step for step in shuffles)


def test_field_profile_counts_every_record(spark):
    day = dt.datetime(2025, 1, 1)
    # Made-up responses: a repeated field, elements that are no records, a truncated body and a failed call.
    bodies = [
        (200, '{"data": [{"a": 1, "b": "1", "\\u0061": null}, 5, {"b": {"x": 1}}]}'),
        (200, '{"data": [{"b": [1.5], "c": true}, {}, "{\\"z\\": 1}"]}'),
        (200, '{"data": [{"z": 1}'),
        (500, '{"data": [{"z": 1}]}'),
    ]
    rows = [(i, day + dt.timedelta(days=i), s, b) for i, (s, b) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, requested_at timestamp_ntz, status_code int, body string")
    first, second = rows[0][1], rows[1][1]
    expected = [
        ("a", "null", 1, first, first),
        ("a", "missing", 3, first, second),
        ("b", "string", 1, first, first),
        ("b", "object", 1, first, first),
        ("b", "array", 1, second, second),
        ("b", "missing", 1, second, second),
        ("c", "boolean", 1, second, second),
        ("c", "missing", 3, first, second),
    ]
    assert_same_rows([tuple(r) for r in exchanges.field_profile(df).collect()], expected)


def _json_type(value):
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return names.get(type(value), "number")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_profile_of_the_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    records = []
    for r in exchanges.responses(spark, folder).where("status_code = 200").collect():
        try:
            data = json.loads(r["body"] or "")["data"]
        except (ValueError, KeyError, TypeError):
            continue
        records += [(e, r["requested_at"]) for e in data or [] if isinstance(e, dict)]
    seen = defaultdict(list)
    for field in {f for e, _ in records for f in e}:
        for e, at in records:
            seen[field, _json_type(e[field]) if field in e else "missing"].append(at)
    expected = [(*key, len(at), min(at), max(at)) for key, at in seen.items()]
    assert_same_rows([tuple(r) for r in exchanges.exchange_field_profile(spark, folder).collect()], expected)


# The examples of RFC 3986, sections 5.4.1 and 5.4.2, for the base http://a/b/c/d;p?q; fragments are dropped.
RFC_EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q",
    "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x", "http:g": "http:g",
}


def test_links_resolve_as_the_rfc_says():
    assert {link: resolve("http://a/b/c/d;p?q", link) for link in RFC_EXAMPLES} == RFC_EXAMPLES
    assert resolve("http://a", "g") == "http://a/g"
    assert resolve("http://a/b", "?") == "http://a/b?"
    assert [resolve("http://a/b", k) for k in ("http:x/../g", "http:../g", "http:x/..", "http:x/y/../g")] == ["http:/g", "http:g", "http:/", "http:x/g"]


def test_link_status_counts_links_and_pages(spark):
    links = [("http://a/x", " y "), ("http://a/x", "y#top"), ("http://a/z", "/y"), ("http://a/z", None), ("http://a/z", "mailto:m@a"), ("http://a/z", "")]
    day = dt.datetime(2025, 1, 1)
    fetches = [(1, "http://a/y", day, 200), (2, "http://a/y", day, 404), (3, "http://a/x", day, 200)]
    found = pages.link_status(
        spark.createDataFrame(links, "url string, href string"),
        spark.createDataFrame(fetches, "page_id long, url string, fetched_at timestamp_ntz, status_code int"),
    )
    assert_same_rows([tuple(r) for r in found.collect()], [("http://a/y", 3, 2, 404), ("http://a/z", 1, 1, None)])
