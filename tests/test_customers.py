"""Customer merges and keyed batch loads, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from scrubline.operators.tables import Table
from scrubline.plans import customers
from scrubline.session import run_database

SCHEMA = "customer_id bigint, zipcode string, city string, state_code string, datetime_created string, datetime_updated string"
UPDATES = SCHEMA + ", batch_id bigint"


def _parse(text):
    if text is None:
        return None
    try:
        return dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _brute_latest(accounts, updates):
    best = {}
    for row, batch in [(a, None) for a in accounts] + [(u[:6], u[6]) for u in updates]:
        ts = _parse(row[5])
        key = (ts is not None, ts or dt.datetime.min, batch is not None, batch if batch is not None else -1)
        cur = best.get(row[0])
        if cur is None or key > cur[0]:
            best[row[0]] = (key, row)
    return {k: v[1] for k, v in best.items()}


# Made-up accounts and update extracts: late, tied, unreadable and repeated versions.
ACCOUNTS = [
    (1, "01000", "a", "AA", "2020-01-01 00:00:00", "2024-01-01 00:00:00"),
    (2, "02000", "b", "BB", "2020-01-01 00:00:00", "2024-06-01 00:00:00"),
    (3, "03000", "c", "CC", "2020-01-01 00:00:00", None),
]
UPDATE_ROWS = [
    (1, "01001", "a1", "AA", "2020-01-01 00:00:00", "2023-01-01 00:00:00", 1),
    (1, "01002", "a2", "AA", "2020-01-01 00:00:00", "2024-01-01 00:00:00", 2),
    (2, "02001", "b1", "BB", "2020-01-01 00:00:00", "2024-02-30 00:00:00", 1),
    (3, "03001", "c1", "CC", "2020-01-01 00:00:00", "2022-01-01T10:00:00", 1),
    (4, "04001", "d1", "DD", "2020-01-01 00:00:00", None, 2),
    (4, "04001", "d1", "DD", "2020-01-01 00:00:00", None, 2),
]


def test_upsert_keeps_latest_version(spark):
    table = Table(spark, run_database(spark, "upsert_test"), "customers")
    acc = spark.createDataFrame(ACCOUNTS, SCHEMA)
    table.replace(acc.selectExpr("*", "CAST(NULL AS BIGINT) AS batch_id"))
    upd = spark.createDataFrame(UPDATE_ROWS, UPDATES)
    customers.upsert_latest(table, upd)
    first = sorted(tuple(r)[:6] for r in table.read().collect())
    customers.upsert_latest(table, upd)
    again = sorted(tuple(r)[:6] for r in table.read().collect())
    assert first == again
    assert first == sorted(_brute_latest(ACCOUNTS, UPDATE_ROWS).values())
    assert dict((r[0], r[1]) for r in first) == {1: "01002", 2: "02000", 3: "03001", 4: "04001"}


def _brute_batches(existing, rows):
    keys = set(existing)
    out = {}
    for batch in sorted({r[1] for r in rows}):
        ids = [r[0] for r in rows if r[1] == batch]
        ok = all(i is not None for i in ids) and len(set(ids)) == len(ids) and not (set(ids) & keys)
        if ok:
            keys |= set(ids)
        out[batch] = (len(ids), ok)
    return out


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 12)), st.integers(1, 6)), min_size=1, max_size=25),
    st.lists(st.integers(1, 12), max_size=4, unique=True),
)
def test_batch_loads_match_sequential_rule(spark, rows, existing):
    table = Table(spark, run_database(spark, "batch_test"), "customers")
    table.replace(spark.createDataFrame([(k,) for k in existing], "customer_id bigint"))
    batches = spark.createDataFrame(rows, "customer_id bigint, batch_id bigint")
    got = {r["batch_id"]: (r["n_rows"], r["loaded"]) for r in customers.load_batches_unique(table, batches).collect()}
    expected = _brute_batches(existing, rows)
    assert got == expected
    loaded_ids = sorted(r[0] for r in table.read().collect())
    want = sorted(existing + [r[0] for r in rows if expected[r[1]][1]])
    assert loaded_ids == want


def test_datetime_text_parsing(spark):
    from scrubline.functions import parse

    texts = ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2025-02-30 12:00:00", "", None, "2024-1-2 03:04:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse.parse_datetime_text("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None, None]


def test_normalized_codes(spark):
    # Made-up account rows with the code spellings seen in extracts.
    rows = [
        (1, "2134", " Boston  ", "ma", "2024-01-01 00:00:00", ""),
        (2, "02134-1234", "SALEM", "MA ", None, "2024-02-30 00:00:00"),
        (3, "", "\tÉvry", "m", "x", None),
        (4, None, "", None, None, None),
        (5, "02134", "salem", "NY", None, None),
    ]
    got = {r["customer_id"]: (r["zipcode"], r["city"], r["state_code"])
           for r in customers.normalized(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: ("02134", "boston", "MA"),
        2: ("02134", "salem", "MA"),
        3: (None, "évry", None),
        4: (None, None, None),
        5: ("02134", "salem", "NY"),
    }
