"""The cleaning variants on the edge-case rows, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scrubline.functions import recode, text
from scrubline.operators import aggregates, cleaning, dedup, quality
from scrubline.plans import purchases
from tests.edge_rows import edge_rows, lines
from tests.rows import assert_same_rows

BOUNDS = purchases.BOUNDS


@pytest.fixture(scope="module")
def rows(spark):
    return edge_rows(spark)


def test_keep_first_per_customer(rows):
    assert lines(purchases.first_seen_kept(rows)) == [1, 2, 5, 6, 7, 8, 9, 10]


def test_keep_latest_per_customer(rows):
    latest = dedup.keep_latest(rows, ["customer_id"], "purchase_date", ["load_id", "line_no"])
    assert lines(latest) == [3, 4, 5, 6, 7, 8, 9, 10]


def test_discarded_rows_complete_the_kept_ones(rows):
    discarded = dedup.discarded_by_keep_first(rows, ["customer_id"], purchases.FILE_ORDER)
    assert lines(discarded) == [3, 4]


def test_distinct_keeps_conflicting_versions(rows):
    distinct = dedup.distinct_rows(rows, purchases.PURCHASE_COLUMNS)
    assert distinct.count() == 9
    assert distinct.where("customer_id = 2").count() == 2


def test_bounds_drop_nulls_but_outliers_keep_them(rows):
    assert lines(cleaning.keep_within_bounds(rows, BOUNDS)) == [1, 2, 3, 4, 7, 10]
    assert lines(cleaning.drop_outliers(rows, BOUNDS)) == [1, 2, 3, 4, 5, 6, 7, 10]


def test_delete_keeps_rows_with_unknown_condition(rows):
    both = (F.col("age") > 50) & (F.col("purchase_amount") > Decimal("700"))
    assert lines(cleaning.delete_where(rows, both)) == [1, 2, 3, 4, 5, 6, 8, 10]
    assert lines(cleaning.delete_where(rows, F.col("age") > 50)) == [1, 2, 3, 4, 5, 6, 10]


def test_missing_cells(rows):
    counts = {r[0]: r[1] for r in aggregates.count_missing(rows.select(*purchases.PURCHASE_COLUMNS)).collect()}
    assert counts["*total*"] == 3
    assert counts["age"] == counts["purchase_amount"] == counts["gender"] == 1


def test_recode_rules_on_unknown_gender(rows):
    other = rows.where("line_no = 7")
    got = other.select(
        recode.recode_or_keep("gender", recode.GENDER_CODES).alias("keep"),
        recode.recode_or_null("gender", recode.GENDER_CODES).alias("null"),
        recode.recode_or_default("gender", "Female", 0, 1).alias("default"),
    ).first()
    assert (got["keep"], got["null"], got["default"]) == ("Other", None, 1)


@pytest.mark.parametrize(
    "line, first_rest, field, words",
    [(5, "de Vries", "de", "de"), (6, None, "", None), (7, " Fox", "", "Fox")],
)
def test_last_name_rules(rows, line, first_rest, field, words):
    r = rows.where(F.col("line_no") == line).select(
        text.split_first_rest("customer_name")[1].alias("a"),
        text.split_field("customer_name", 2).alias("b"),
        text.split_words("customer_name")[1].alias("c"),
    ).first()
    assert (r["a"], r["b"], r["c"]) == (first_rest, field, words)


def test_totals_per_known_gender(rows):
    got = aggregates.sum_by_known_keys(rows, "gender", "purchase_amount").collect()
    assert [(r[0], r[1]) for r in got] == [
        ("Female", Decimal("210.00")),
        ("Male", Decimal("1500.01")),
        ("Other", Decimal("1000.00")),
    ]


def test_interval_means_list_every_interval(rows):
    report = purchases.intervals_report(rows).where("report = 'avg_by_age_group'")
    got = {r["bucket"]: r["value"] for r in report.collect()}
    assert got == {"[18, 30]": 100.0, "[31, 40]": 225.0, "[41, 50]": None, "[51, 60]": None, "[61, 70]": 1000.01}


def test_key_rules(rows):
    rules = [quality.is_complete("customer_id"), quality.is_unique("customer_id")]
    got = {r["rule"]: (r["status"], r["violations"]) for r in quality.validate(rows, rules, "c").collect()}
    assert got == {"is_complete": ("PASS", 0), "is_unique": ("FAIL", 2)}


def test_empty_input_passes(spark, rows):
    rules = [quality.is_complete("customer_id"), quality.is_unique("customer_id")]
    got = quality.validate(rows.limit(0), rules, "c").collect()
    assert [r["status"] for r in got] == ["PASS", "PASS"]
    assert quality.verdict(quality.validate(rows, rules, "c")).first()["failed_rules"] == 1


def test_gate_raises_before_writing(rows):
    rules = [quality.is_unique("customer_id")]
    with pytest.raises(quality.QualityGateError):
        quality.require_passing(quality.validate(rows, rules, "c"))


def test_staged_report(rows):
    got = [tuple(r) for r in purchases.staged_report(purchases.clean_rows(rows)).collect()]
    expected = [
        ("total_by_gender", "0", 100.0),
        ("total_by_gender", "1", 1520.0),
        ("avg_by_age_group", "18-30", 100.0),
        ("avg_by_age_group", "31-40", 225.0),
        ("avg_by_age_group", "41-50", 0.0),
        ("avg_by_age_group", "61-70", 1070 / 3),
    ]
    assert_same_rows(got, expected)


def test_first_seen_report(rows):
    got = [tuple(r) for r in purchases.first_seen_report(purchases.first_seen_rows(rows)).collect()]
    expected = [
        ("total_by_gender", "0", 100.0),
        ("total_by_gender", "1", 250.0),
        ("total_by_gender", "Other", 1000.0),
        ("total_by_gender", None, 20.0),
        ("avg_by_age_group", "18-30", 170 / 3),
        ("avg_by_age_group", "31-40", 200.0),
        ("avg_by_age_group", "41-50", 0.0),
        ("avg_by_age_group", "51-60", None),
        ("avg_by_age_group", "61-70", 1000.0),
    ]
    assert_same_rows(got, expected)


def test_raw_report_rounds_and_orders(rows):
    got = [tuple(r) for r in purchases.raw_report(rows).collect()]
    means = [r for r in got if r[0] == "avg_by_age_group"]
    assert [r[1] for r in means] == sorted(r[1] for r in means)
    expected = [
        ("total_by_gender", None, Decimal("20.00")),
        ("total_by_gender", "Female", Decimal("210.00")),
        ("total_by_gender", "Male", Decimal("1500.01")),
        ("total_by_gender", "Other", Decimal("1000.00")),
        ("avg_by_age_group", "18-30", Decimal("100.00")),
        ("avg_by_age_group", "31-40", Decimal("225.00")),
        ("avg_by_age_group", "41-50", None),
        ("avg_by_age_group", "61-70", Decimal("1000.01")),
        ("avg_by_age_group", "UnknownAge", Decimal("270.00")),
    ]
    assert_same_rows(got, expected)


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(10, Decimal("0.01")), (10, Decimal("0.00")), (70, Decimal("-0.01")), (70, Decimal("0.00"))],
        "age int, purchase_amount decimal(12,2)",
    ).withColumn("gender", F.lit("x"))
    got = {r["bucket"]: r["value"] for r in purchases.raw_report(df).where("report = 'avg_by_age_group'").collect()}
    assert got == {"UnknownAge": Decimal("0.01"), "61-70": Decimal("-0.01")}


def test_gate_passes_clean_input(rows):
    rules = [quality.is_complete("line_no"), quality.is_unique("line_no")]
    verdict = quality.require_passing(quality.validate(rows, rules, "c")).first()
    assert (verdict["failed_rules"], verdict["passed"]) == (0, True)
