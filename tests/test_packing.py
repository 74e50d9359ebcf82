"""Packed (bigint, int) pairs keep their order and unpack exactly."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubline.functions import packing

BIGINT = st.integers(-(2**63), 2**63 - 1)
INT = st.integers(-(2**31), 2**31 - 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(BIGINT, INT), min_size=1, max_size=40))
def test_pack_round_trip_and_order(spark, pairs):
    df = spark.createDataFrame(pairs, "h bigint, l int")
    packed = df.select("h", "l", packing.pack_pair("h", "l").alias("p"))
    rows = packed.select("h", "l", "p", packing.unpack_high("p").alias("h2"), packing.unpack_low("p").alias("l2")).collect()
    assert all((r["h"], r["l"]) == (r["h2"], r["l2"]) for r in rows)
    assert [(r["h"], r["l"]) for r in sorted(rows, key=lambda r: r["p"])] == sorted(pairs)
    smallest = packed.agg(F.min("p").alias("p")).select(packing.unpack_high("p"), packing.unpack_low("p")).first()
    assert tuple(smallest) == min(pairs)
