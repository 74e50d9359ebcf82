"""Queries without an SQL statement, checked on the given tables by round trips and brute force."""

from __future__ import annotations

import csv
import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest

from scrubline.plans import customers, exchanges, purchase_files, purchase_tables, purchases
from scrubline.sources import csv_lines

SCALES = ["sf0.01", "odd"]


def _duck(folder, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
def test_json_export_round_trips(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {}
    for r in purchase_tables.purchase_json_export(spark, folder).collect():
        got.setdefault((r["load_id"], r["line_no"]), json.loads(r["record"], parse_float=Decimal))
    source = spark.read.parquet(f"{folder}/purchase_rows.parquet").collect()
    for r in source:
        rec = got[(r["load_id"], r["line_no"])]
        assert list(rec) == ["customer_id", "customer_name", "age", "gender", "purchase_amount", "purchase_date"]
        day = None if rec["purchase_date"] is None else dt.date.fromisoformat(rec["purchase_date"])
        amount = rec["purchase_amount"]
        assert (rec["customer_id"], rec["customer_name"], rec["age"], rec["gender"], amount, day) == (
            r["customer_id"], r["customer_name"], r["age"], r["gender"], r["purchase_amount"], r["purchase_date"])


@pytest.mark.parametrize("scale", SCALES)
def test_totals_map_equals_totals(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    totals = json.loads(purchases.gender_totals_map(spark, folder).first()["totals"], parse_float=Decimal)
    con = _duck(folder, "purchase_rows")
    expected = dict(con.execute(
        "SELECT gender, coalesce(sum(purchase_amount), 0) FROM purchase_rows WHERE gender IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert {k: Decimal(v) for k, v in totals.items()} == {k: Decimal(v) for k, v in expected.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimate_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    r = purchases.customer_id_distinct_estimate(spark, folder).first()
    n, nulls, exact = _duck(folder, "purchase_rows").execute(
        "SELECT count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM purchase_rows"
    ).fetchone()
    assert (r["n_rows"], r["n_null"]) == (n, nulls)
    assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_keep_latest_picks_a_latest_row(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = purchases.dedup_keep_latest(spark, folder).collect()
    con = _duck(folder, "purchase_rows")
    latest = dict(con.execute(
        "SELECT customer_id, max(purchase_date) FROM purchase_rows GROUP BY customer_id"
    ).fetchall())
    assert len(got) == len(latest) == len({r["customer_id"] for r in got})
    assert all(r["purchase_date"] == latest[r["customer_id"]] for r in got)
    source = {tuple(r) for r in spark.read.parquet(f"{folder}/purchase_rows.parquet").collect()}
    assert all(tuple(r) in source for r in got)


@pytest.mark.parametrize("scale", SCALES)
def test_append_by_position_matches_typed_load(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    appended = sorted(map(tuple, exchanges.exchange_append_by_position(spark, folder).collect()), key=repr)
    loaded = exchanges.exchange_load(spark, folder).drop("response_id", "pos").collect()
    assert appended == sorted(map(tuple, loaded), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_blank_fill_on_table_lines(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    text_rows = {(r["file_name"], r["line_no"]): r for r in purchase_files.csv_scan_text(spark, folder).collect()}
    filled = {(r["file_name"], r["line_no"]): r for r in purchase_files.fill_blank_text(spark, folder).collect()}
    assert filled.keys() == text_rows.keys()
    for key, row in text_rows.items():
        want = dict(row.asDict())
        want["Age"] = "0" if want["Age"] in ("", None) else want["Age"]
        want["Purchase_Amount"] = "0.0" if want["Purchase_Amount"] in ("", None) else want["Purchase_Amount"]
        assert filled[key].asDict() == want


def _ts(text):
    if text is None:
        return None
    try:
        return dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_on_tables_keeps_a_latest_version(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    candidates = {}
    for r in spark.read.parquet(f"{folder}/customer_accounts.parquet").collect():
        candidates.setdefault(r["customer_id"], []).append((r, None))
    for r in spark.read.parquet(f"{folder}/customer_account_updates.parquet").collect():
        candidates.setdefault(r["customer_id"], []).append((r, r["batch_id"]))
    got = {r["customer_id"]: r for r in customers.customer_upsert_latest(spark, folder).collect()}
    assert got.keys() == candidates.keys()
    for cid, options in candidates.items():
        def key(o):
            ts = _ts(o[0]["datetime_updated"])
            return (ts is not None, ts or dt.datetime.min, o[1] is not None, o[1] if o[1] is not None else -1)
        best = max(key(o) for o in options)
        winners = {(o[0]["zipcode"], o[0]["city"], o[0]["state_code"], o[0]["datetime_created"])
                   for o in options if key(o) == best}
        row = got[cid]
        assert (row["zipcode"], row["city"], row["state_code"], row["datetime_created"]) in winners
        assert row["datetime_updated"] == (best[1] if best[0] else None)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_loaded_lines_cover_every_data_line(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    lines = spark.read.parquet(f"{folder}/purchase_csv_lines.parquet")
    load = csv_lines.typed_records(lines)
    valid = {(r["file_name"], r["line_no"]) for r in load.valid.collect()}
    invalid = {(r["file_name"], r["line_no"]) for r in load.invalid.collect()}
    assert not valid & invalid
    data = {(r["file_name"], r["line_no"]) for r in lines.collect()
            if r["line_no"] > 1 and r["line"].rstrip("\r") != ""}
    assert valid | invalid == data
    for r in load.valid.collect():
        assert r["customer_id"] is not None


def _regex_hrefs(page):
    """An independent, regular-expression reading of anchors: comments and raw-text elements removed first."""
    import html
    import re

    page = re.sub(r"<!--.*?(-->|\Z)", "", page, flags=re.S)
    page = re.sub(r"<(script|style)\b[^>]*>.*?(</\1\s*>|\Z)", "", page, flags=re.S | re.I)
    out = []
    for tag in re.finditer(r"<a(?=[\s/>])((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", page, flags=re.I):
        attrs = re.findall(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'=<>`]+))?""", tag.group(1))
        href = None
        for name, value in attrs:
            if name.lower() == "href":
                href = html.unescape(value[1:-1] if value[:1] in "\"'" and value else value)
        out.append(href)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_page_links_match_a_regex_reading(spark, data_dir, scale):
    from scrubline.plans import pages

    folder = f"{data_dir}/{scale}"
    got = {}
    for r in pages.page_links(spark, folder).collect():
        got.setdefault(r["page_id"], {})[r["pos"]] = r["href"]
    fetched = pages.fetched_pages(spark, folder).collect()
    for p in fetched:
        want = _regex_hrefs(p["html"])
        have = [got.get(p["page_id"], {})[i] for i in range(len(got.get(p["page_id"], {})))]
        assert have == want, p["page_id"]


def _python_typed(line):
    """The typed-load rules in plain Python: a tuple of typed fields, or None when the line is invalid."""
    import re

    fields = next(csv.reader([line]))
    if len(fields) != 6:
        return None
    cid, name, age, gender, amount, day = fields
    cid, age, amount, day = cid.strip(" "), age.strip(" "), amount.strip(" "), day.strip(" ")
    if not re.fullmatch(r"[+-]?\d+", cid) or not -(2**63) <= int(cid) < 2**63:
        return None
    if age and (not re.fullmatch(r"[+-]?\d+", age) or not -(2**31) <= int(age) < 2**31):
        return None
    if amount and not re.fullmatch(r"-?\d{1,10}(\.\d{1,2})?", amount):
        return None
    parsed_day = None
    if day:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
            return None
        try:
            parsed_day = dt.date.fromisoformat(day)
        except ValueError:
            return None
    return (
        int(cid),
        name or None,
        int(age) if age else None,
        gender or None,
        Decimal(amount).quantize(Decimal("0.01")) if amount else None,
        parsed_day,
    )


@pytest.mark.parametrize("scale", SCALES)
def test_typed_load_matches_python_rules(spark, data_dir, scale):
    lines = spark.read.parquet(f"{data_dir}/{scale}/purchase_csv_lines.parquet")
    expected = {}
    for r in lines.collect():
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or text == "":
            continue
        expected[(r["file_name"], r["line_no"])] = _python_typed(text)
    load = csv_lines.typed_records(lines)
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in load.valid.collect()}
    got.update({(r["file_name"], r["line_no"]): None for r in load.invalid.collect()})
    assert got.keys() == expected.keys()
    diff = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not diff, diff[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_batch_loads_on_tables_follow_the_sequential_rule(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    keys = {r["customer_id"] for r in spark.read.parquet(f"{folder}/customer_accounts.parquet").collect()}
    updates = spark.read.parquet(f"{folder}/customer_account_updates.parquet").collect()
    expected = {}
    for batch in sorted({r["batch_id"] for r in updates}):
        ids = [r["customer_id"] for r in updates if r["batch_id"] == batch]
        ok = None not in ids and len(set(ids)) == len(ids) and not set(ids) & keys
        if ok:
            keys |= set(ids)
        expected[batch] = (len(ids), ok)
    got = {r["batch_id"]: (r["n_rows"], r["loaded"]) for r in customers.customer_batch_load_unique(spark, folder).collect()}
    assert got == expected
