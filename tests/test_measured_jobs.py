"""Jobs that measure or follow a table over several runs, against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest

from scrubline.operators.drift import distances_to_earlier
from scrubline.operators.tables import Table
from scrubline.plans import active_customers, customer_moves, customers, page_depth, purchase_checks
from scrubline.session import run_database
from scrubline.sources.tables import purchase_rows
from tests.rows import assert_same_rows


def test_active_customers_are_close_and_loads_count_once(spark, data_dir):
    rows = purchase_rows(spark, f"{data_dir}/odd")
    buyers = defaultdict(set)
    for customer, day in rows.select("customer_id", "purchase_date").distinct().collect():
        if day is not None:
            buyers[day] |= {customer} - {None}
    expected = {day: len(set().union(*[buyers.get(day - dt.timedelta(days=k), set()) for k in range(30)])) for day in buyers}
    database = run_database(spark, "active")
    for part in (rows.where("load_id % 2 = 0"), rows, rows):
        table = active_customers.add_sketches(Table(spark, database, "sketches"), part)
    assert table.read().groupBy("load_id", "purchase_date").count().where("count > 1").count() == 0
    found = dict(map(tuple, active_customers.active_in_days(table.read()).collect()))
    assert found.keys() == expected.keys()
    assert all(abs(found[day] - n) <= 0.05 * n for day, n in expected.items())


def test_outliers_lie_outside_the_measured_bounds(spark, data_dir):
    rows = purchase_rows(spark, f"{data_dir}/odd")
    table = Table(spark, run_database(spark, "outliers"), "purchases")
    found = {r["age_group"]: r for r in purchase_checks.drop_measured_outliers(rows, table).collect()}
    group = lambda age: next((g for g, low, high in (("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50), ("51-60", 51, 60), ("61-70", 61, 70)) if low <= (age or 0) <= high), "UnknownAge")
    amounts, lines = defaultdict(list), rows.select("load_id", "line_no", "age", "purchase_amount").distinct().collect()
    for r in lines:
        amounts[group(r["age"])].append(r["purchase_amount"])
    assert found.keys() == amounts.keys()
    for name, values in amounts.items():
        r, known = found[name], sorted(v for v in values if v is not None)
        share = lambda cut, value: cut(known, value) / len(known)
        assert r["n_amounts"] == len(known)
        assert share(bisect.bisect_left, r["q1"]) <= 0.26 and share(bisect.bisect_right, r["q1"]) >= 0.24
        assert share(bisect.bisect_left, r["q3"]) <= 0.76 and share(bisect.bisect_right, r["q3"]) >= 0.74
        assert (r["lower"], r["upper"]) == (r["q1"] - (r["q3"] - r["q1"]) * 3 / 2, r["q3"] + (r["q3"] - r["q1"]) * 3 / 2)
        assert r["n_outliers"] == sum(not r["lower"] <= v <= r["upper"] for v in known)
    assert table.read().count() == len(lines) - sum(r["n_outliers"] for r in found.values())


def test_drift_is_the_greatest_difference_of_shares(spark):
    loads = [[1, 2, 2, 3], [2, 2, 2], [], [9, 9, 1], [None, 5] * 400, list(range(700))]
    rows = [(place, None if v is None else float(v)) for place, values in enumerate(loads) for v in values]
    found = distances_to_earlier(spark.createDataFrame(rows, "place int, value double"), len(loads))
    expected, earlier = [], []
    for place, values in enumerate(loads):
        own = [v for v in values if v is not None]
        share = lambda some, v: sum(x <= v for x in some) / len(some)
        if own and earlier:
            expected.append((place, max(abs(share(own, v) - share(earlier, v)) for v in {*own, *earlier})))
        earlier += own
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_moves_add_up_over_several_runs(spark, data_dir):
    folder, state = f"{data_dir}/odd", lambda r: r["state_code"] and r["state_code"].upper()
    current = {r["customer_id"]: state(r) for r in customers.accounts(spark, folder).collect()}
    numbers, batches, expected = Counter(current.values()), defaultdict(list), []
    for r in customers.customer_change_log(spark, folder).collect():
        batches[r["batch_id"]].append(r)
    for batch in sorted(batches):
        came, left = Counter(), Counter()
        for r in batches[batch]:
            if r["customer_id"] not in current or current[r["customer_id"]] != state(r):
                left.update([current[r["customer_id"]]] if r["customer_id"] in current else [])
                came[state(r)] += 1
                current[r["customer_id"]] = state(r)
        for s in {*came, *left}:
            numbers[s] += came[s] - left[s]
            expected.append((batch, s, came[s], left[s], numbers[s]))
    columns = ["batch_id", "state_code", "n_arrived", "n_left", "n_customers"]
    assert_same_rows([tuple(r) for r in customer_moves.customer_state_moves(spark, folder).select(*columns).collect()], expected)


def test_a_stopped_run_of_moves_is_repeated(spark, data_dir):
    folder, database = f"{data_dir}/sf0.001", run_database(spark, "moves")
    tables = lambda: (Table(spark, database, "customers"), Table(spark, database, "moves"))
    customer_moves.start_moves(*tables(), customers.accounts(spark, folder))
    before = tables()[0].read().checkpoint()
    updates = customers.account_updates(spark, folder)
    customer_moves.apply_batches(*tables(), updates)
    whole = tables()[1].read().collect()
    tables()[0].replace(before)  # as if the run had stopped after the moves were written
    customer_moves.apply_batches(*tables(), updates)
    customer_moves.apply_batches(*tables(), updates)
    assert_same_rows([tuple(r) for r in tables()[1].read().collect()], [tuple(r) for r in whole])


@pytest.mark.parametrize("length", [3, 12])
def test_clicks_are_the_shortest_chain(spark, length):
    site = "http://a.example"
    chain = [site, *[f"{site}/{i}" for i in range(length)]]
    links = [*zip(chain, chain[1:]), (chain[-1], site), (site, chain[2]), (chain[1], chain[1]), (site, "http://b.example/x"), ("http://b.example/x", f"{site}/far")]
    urls = {u for link in links for u in link} | {"http://a.example/?q", "http://b.example/"}
    expected = {u: None for u in urls} | {site: 0, "http://b.example/": 0, chain[1]: 1} | {u: i + 1 for i, u in enumerate(chain[2:])}
    found = page_depth.click_depths(spark.createDataFrame([(u,) for u in urls] * 2, "url string"), spark.createDataFrame(links, "url string, target string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
