"""Random rows checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from scrubline.functions import text
from scrubline.plans import purchases
from tests.rows import assert_same_rows

# Made-up names built from pieces that exercise every separator rule.
NAME_PIECES = st.sampled_from(["Ana", "de", "Vries", "", " ", "  ", "\t", "\u00a0", "\u2003", "\u00c9mile", "x y"])
NAMES = st.one_of(st.none(), st.lists(NAME_PIECES, max_size=5).map("".join))

UNICODE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))


def _first_rest(s):
    if s is None:
        return (None, None)
    if " " not in s:
        return (s, None)
    a, b = s.split(" ", 1)
    return (a, b)


def _fields(s):
    if s is None:
        return (None, None)
    parts = s.split(" ")
    return (parts[0], parts[1] if len(parts) > 1 else "")


def _words(s):
    if s is None:
        return (None, None)
    words = [w for w in "".join(" " if ch in UNICODE_SPACE else ch for ch in s).split(" ") if w]
    return (words[0] if words else None, words[1] if len(words) > 1 else None)


def _strip(s):
    return None if s is None else s.strip(UNICODE_SPACE)


@settings(max_examples=6, deadline=None)
@given(st.lists(NAMES, min_size=1, max_size=30))
def test_name_rules_match_python(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, customer_name string")
    first_rest = text.split_first_rest("customer_name")
    words = text.split_words("customer_name")
    got = df.select(
        "i",
        first_rest[0], first_rest[1],
        text.split_field("customer_name", 1), text.split_field("customer_name", 2),
        words[0], words[1],
        text.strip_text("customer_name"),
    ).orderBy("i").collect()
    for r, n in zip(got, names):
        assert tuple(r[1:3]) == _first_rest(n), n
        assert tuple(r[3:5]) == _fields(n), n
        assert tuple(r[5:7]) == _words(n), n
        assert r[7] == _strip(n), n


ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["A B", "A  B", "C", None]),
    st.one_of(st.none(), st.integers(-1, 130)),
    st.sampled_from(["Female", "Male", "female", " Female", "Other", "", None]),
    st.one_of(st.none(), st.integers(-500, 120000).map(lambda c: Decimal(c).scaleb(-2))),
)


def _staged_report(rows):
    distinct = set(rows)
    totals, groups = {}, {}
    for cid, name, age, gender, amount in distinct:
        age = 0 if age is None else age
        amount = Decimal("0.00") if amount is None else amount
        if not (age <= 100 and amount <= Decimal("1000.00")):
            continue
        g = "0" if gender == "Female" else "1"
        totals[g] = totals.get(g, Decimal(0)) + amount
        label = next((lbl for lbl, lo, hi in [("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50),
                                              ("51-60", 51, 60)] if lo <= age <= hi), "61-70")
        s, n = groups.get(label, (Decimal(0), 0))
        groups[label] = (s + amount, n + 1)
    out = [("total_by_gender", k, float(v)) for k, v in totals.items()]
    out += [("avg_by_age_group", k, float(s) / n) for k, (s, n) in groups.items()]
    return out


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, max_size=40))
def test_staged_report_matches_python(spark, rows):
    day = dt.date(2024, 1, 1)
    df = spark.createDataFrame(
        [(c, n, a, g, m, day) for c, n, a, g, m in rows],
        "customer_id bigint, customer_name string, age int, gender string, purchase_amount decimal(12,2), "
        "purchase_date date",
    )
    got = [tuple(r) for r in purchases.staged_report(purchases.clean_rows(df)).collect()]
    assert_same_rows(got, _staged_report(rows))


def _upper_bound_group(age):
    if age is None:
        return None
    for hi, label in ((30, "18-30"), (40, "31-40"), (50, "41-50"), (60, "51-60")):
        if age <= hi:
            return label
    return "61-70"


def _range_group(age, fallback):
    ranges = [("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50), ("51-60", 51, 60)]
    if fallback != "61-70":
        ranges.append(("61-70", 61, 70))
    for label, lo, hi in ranges:
        if age is not None and lo <= age <= hi:
            return label
    return fallback


def _interval(age):
    for lo, hi in ((18, 30), (31, 40), (41, 50), (51, 60), (61, 70)):
        if age is not None and lo <= age <= hi:
            return f"[{lo}, {hi}]"
    return None


def _gender_rules(g):
    keep = {"Female": "0", "Male": "1"}.get(g, g)
    null = {"Female": 0, "Male": 1}.get(g)
    default = 0 if g == "Female" else 1
    return keep, null, default


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-5, 135)), min_size=1, max_size=60),
    st.lists(st.sampled_from(["Female", "Male", "male", "FEMALE", " Female", "Male ", "F", "", None]), min_size=1,
             max_size=20),
)
def test_buckets_and_recodes_match_python(spark, ages, genders):
    from scrubline.functions import recode

    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i int, age int")
    got = df.select(
        "i", "age",
        recode.age_group_upper_bounds("age"), recode.age_group_ranges("age"),
        recode.age_group_ranges("age", "UnknownAge"), recode.age_interval("age"),
    ).orderBy("i").collect()
    for r in got:
        a = r["age"]
        assert tuple(r[2:]) == (_upper_bound_group(a), _range_group(a, "61-70"), _range_group(a, "UnknownAge"),
                                _interval(a))
    gdf = spark.createDataFrame([(i, g) for i, g in enumerate(genders)], "i int, gender string")
    got = gdf.select(
        "i", "gender",
        recode.recode_or_keep("gender", recode.GENDER_CODES),
        recode.recode_or_null("gender", recode.GENDER_CODES),
        recode.recode_or_default("gender", "Female", 0, 1),
    ).orderBy("i").collect()
    for r in got:
        assert tuple(r[2:]) == _gender_rules(r["gender"])
