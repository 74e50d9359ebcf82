"""Rank histories against a plain-Python walk over each exchange's listings."""

from __future__ import annotations

import datetime as dt
import random

from scrubline.plans import exchanges


def test_previous_ranks_across_months(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(3000))
        rows += [(name, i, at, rng.choice([None, 1, 2, 3])) for name in "abc" if rng.random() < 0.4]
    df = spark.createDataFrame(rows, "id string, response_id long, requested_at timestamp_ntz, rank int")
    expected, last = {}, {}
    for name, i, at, rank in sorted(rows, key=lambda r: (r[2], r[1])):
        before = last.get(name)
        expected[name, i] = (before, None if rank is None or before is None else rank - before)
        last[name] = rank
    found = exchanges.rank_history(df).collect()
    assert {(r["id"], r["response_id"]): (r["previous_rank"], r["rank_change"]) for r in found} == expected
    assert len(found) == len(rows)
