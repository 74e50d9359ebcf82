"""Purchase cleaning and reporting jobs.

Four cleaning variants exist side by side because they disagree on
duplicates, missing values, unknown genders and ages outside the groups:

* staged clean (:func:`clean_rows`): identical rows collapse, nulls become 0,
  out-of-bounds rows go, gender becomes 0/1, names split on single spaces;
* first-seen clean (:func:`first_seen_rows`): the first row per customer in
  file order, fills, bounds, gender recoded but unknown values kept;
* raw reports: no cleaning at all, with an unknown-age group or with closed
  intervals.

Each job takes the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import lists, recode, text
from scrubline.operators import aggregates, cleaning, dedup, quality
from scrubline.operators.tables import Table
from scrubline.session import run_database
from scrubline.sources.tables import (
    PURCHASE_ALL_COLUMNS,
    PURCHASE_COLUMNS,
    PURCHASE_ROW_COLUMNS,
    purchase_rows,
)

# Upper bounds of a plausible purchase row, both inclusive.
BOUNDS = {"age": 100, "purchase_amount": Decimal("1000.00")}
# Values that replace a missing age and a missing amount.
FILLS = {"age": 0, "purchase_amount": Decimal("0.00")}
# File order of purchase records.
FILE_ORDER = ("load_id", "line_no")


# ---------------------------------------------------------------------------
# Row transforms
# ---------------------------------------------------------------------------


def bounded_rows(df: DataFrame) -> DataFrame:
    """Distinct purchases with missing ages and amounts filled, those out of bounds dropped."""
    filled = cleaning.fill_missing(dedup.distinct_rows(df, PURCHASE_COLUMNS), FILLS)
    return cleaning.keep_within_bounds(filled, BOUNDS)


def clean_rows(df: DataFrame) -> DataFrame:
    """Staged clean: distinct rows, fill, bounds, binary gender, names split on single spaces."""
    return bounded_rows(df).select(
        "customer_id",
        text.split_field("customer_name", 1).alias("first_name"),
        text.split_field("customer_name", 2).alias("last_name"),
        "age",
        recode.recode_or_default("gender", "Female", 0, 1).cast("int").alias("gender_binary"),
        "purchase_amount",
        "purchase_date",
    )


def first_seen_kept(df: DataFrame) -> DataFrame:
    """The first row per customer (null is one customer) in file order, all columns."""
    return dedup.keep_first(df, ["customer_id"], FILE_ORDER)


def first_seen_rules(kept: DataFrame) -> DataFrame:
    """The first-seen row rules on already kept rows: fills, bounds, gender recoded keeping unknowns."""
    return (
        kept.transform(lambda d: cleaning.fill_missing(d, FILLS))
        .transform(lambda d: cleaning.keep_within_bounds(d, BOUNDS))
        .withColumn("gender", recode.recode_or_keep("gender", recode.GENDER_CODES))
    )


def first_seen_rows(df: DataFrame) -> DataFrame:
    """First-seen clean: first row per customer, fills, bounds, gender recoded keeping unknowns."""
    return first_seen_rules(first_seen_kept(df))


def with_name_parts(df: DataFrame, mode: str) -> DataFrame:
    """Add first_name and last_name split from customer_name.

    ``mode`` is 'fields' (single-space fields, missing ones ''), 'first_rest'
    (at the first space, the rest kept whole) or 'words' (runs of white space).
    """
    if mode == "fields":
        first, last = text.split_field("customer_name", 1), text.split_field("customer_name", 2)
    elif mode == "first_rest":
        first, last = text.split_first_rest("customer_name")
    elif mode == "words":
        first, last = text.split_words("customer_name")
    else:
        raise ValueError(f"unknown split mode {mode!r}")
    return df.withColumns({"first_name": first, "last_name": last})


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def _report_rows(pair: DataFrame, total, mean) -> DataFrame:
    """(report, bucket, value) rows from :func:`aggregates.totals_two_ways` output."""
    per_gender = F.col("by") == 1
    return pair.select(
        F.when(per_gender, F.lit("total_by_gender")).otherwise(F.lit("avg_by_age_group")).alias("report"),
        F.when(per_gender, F.col("a").cast("string")).otherwise(F.col("b")).alias("bucket"),
        F.when(per_gender, total).otherwise(mean).alias("value"),
    )


def staged_report(cleaned: DataFrame) -> DataFrame:
    """Total per gender code and mean per age group over cleaned rows.

    One aggregation by (gender_binary, age_group) does the heavy work; both
    reports are folds of its at most ten rows.
    """
    pair = aggregates.totals_two_ways(
        cleaned, F.col("gender_binary"), recode.age_group_ranges("age"), "purchase_amount"
    )
    return _report_rows(pair, F.col("s").cast("double"), aggregates.exact_mean("s", "n"))


def first_seen_report(rows: DataFrame) -> DataFrame:
    """Totals per recoded gender (null is a bucket) and means over all five upper-bound groups."""
    pair = aggregates.totals_two_ways(
        rows, F.col("gender"), recode.age_group_upper_bounds("age"), "purchase_amount", recode.AGE_GROUP_LABELS
    )
    pair = pair.where((F.col("by") == 1) | F.col("b").isNotNull())
    return _report_rows(pair, F.col("s").cast("double"), aggregates.exact_mean("s", "n"))


def rounded_mean(total: str, count: str) -> Column:
    """``total / count`` in whole cents, half away from zero; null for no rows.

    Integer division of the exact sum in cents rounds once, where a decimal
    quotient would already be rounded before.
    """
    n = F.col(count).cast("decimal(19,0)")
    cents = F.abs(F.col(total) * 100).cast("decimal(36,0)")
    rounded = F.floor((2 * cents + n - F.pmod(2 * cents + n, 2 * n)) / (2 * n)).cast("decimal(18,0)")
    return F.when(F.col(count) > 0, F.signum(total).cast("int") * rounded / 100)


def raw_report(df: DataFrame) -> DataFrame:
    """Rounded totals per raw gender and rounded means with an 'UnknownAge' group, over raw rows.

    Means are exact decimal quotients rounded half away from zero; the mean
    rows come in ascending group order.
    """
    pair = aggregates.totals_two_ways(
        df, F.col("gender"), recode.age_group_ranges("age", "UnknownAge"), "purchase_amount"
    )
    mean = rounded_mean("s", "n")
    rows = _report_rows(pair, F.round("s", 2).cast("decimal(18,2)"), mean.cast("decimal(18,2)"))
    return rows.orderBy(F.col("report").desc(), "bucket")


def intervals_report(df: DataFrame) -> DataFrame:
    """Totals per known gender and means per closed age interval (all five listed), over raw rows."""
    pair = aggregates.totals_two_ways(
        df, F.col("gender"), recode.age_interval("age"), "purchase_amount", recode.AGE_INTERVAL_LABELS
    )
    known = ((F.col("by") == 1) & F.col("a").isNotNull()) | ((F.col("by") == 2) & F.col("b").isNotNull())
    total = F.coalesce(F.col("s"), F.lit(0)).cast("double")
    return _report_rows(pair.where(known), total, aggregates.exact_mean("s", "n"))


# ---------------------------------------------------------------------------
# Jobs over the input folder
# ---------------------------------------------------------------------------


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Staged clean of purchase_rows, written to the cleaned purchases table."""
    table = Table(spark, run_database(spark, "clean_purchases"), "purchases_cleaned")
    table.replace(clean_rows(purchase_rows(spark, folder)))
    return table.read()


def purchase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: total per gender code and mean per age group over staged-clean rows."""
    return staged_report(clean_rows(purchase_rows(spark, folder)))


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Per purchase date (null is a date of its own): purchases, total and mean amount."""
    return cleaned.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("purchase_amount").alias("total_amount"),
        aggregates.exact_mean(F.sum("purchase_amount"), F.count("purchase_amount")).alias("avg_amount"),
    )


def purchase_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, total and mean amount per purchase date over the staged-clean rows."""
    return daily_totals(clean_rows(purchase_rows(spark, folder)))


def clean_first_seen(spark: SparkSession, raw: DataFrame, database: str) -> Table:
    """First-seen clean of ``raw`` into ``purchases_cleaned`` of ``database``, with its reports.

    The first row per customer is found once and staged in ``first_rows``,
    which is dropped at the end; from it come ``discarded_duplicates`` (every discarded row),
    ``missing_age`` (kept rows whose age was missing) and the cleaned rows.
    """
    staged = Table(spark, database, "first_rows").replace(first_seen_kept(raw))
    kept = staged.read()
    Table(spark, database, "discarded_duplicates").replace(
        dedup.discarded_by_keep_first(raw, ["customer_id"], FILE_ORDER, first_lines=kept)
    )
    Table(spark, database, "missing_age").replace(
        cleaning.rows_missing(kept, "age").select(*FILE_ORDER, "customer_id", "customer_name")
    )
    cleaned = with_name_parts(first_seen_rules(kept), "first_rest").select(
        "customer_id", "first_name", "last_name", "age", "gender", "purchase_amount", "purchase_date"
    )
    table = Table(spark, database, "purchases_cleaned").replace(cleaned)
    staged.drop()
    return table


def clean_purchases_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen clean with names split at the first space; returns the cleaned rows."""
    raw = purchase_rows(spark, folder)
    return clean_first_seen(spark, raw, run_database(spark, "clean_purchases_first_seen")).read()


def purchase_report_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen report: totals per recoded gender and means over all five age groups."""
    # Only what the report and the file order need goes through the deduplication.
    rows = purchase_rows(spark, folder).select("customer_id", "age", "gender", "purchase_amount", *FILE_ORDER)
    return first_seen_report(first_seen_rows(rows))


def purchase_report_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Report over the raw rows: rounded totals per gender, rounded means with 'UnknownAge'."""
    return raw_report(purchase_rows(spark, folder))


def purchase_report_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Report over the raw rows: totals per known gender, means per closed age interval."""
    return intervals_report(purchase_rows(spark, folder))


# -- single-operator jobs ----------------------------------------------------


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_rows(spark, folder).select(*PURCHASE_ROW_COLUMNS)


def big_spender_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of customers over 50 with amounts over 700.00; a null drops the row."""
    return _rows(spark, folder).where((F.col("age") > 50) & (F.col("purchase_amount") > Decimal("700.00")))


def keep_within_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with age <= 100 and amount <= 1000.00; a null drops the row."""
    return cleaning.keep_within_bounds(_rows(spark, folder), BOUNDS)


def drop_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without age > 100 or amount > 1000.00; missing values are not outliers."""
    return cleaning.drop_outliers(_rows(spark, folder), BOUNDS)


def fill_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null age becomes 0 and null amount 0.00."""
    return cleaning.fill_missing(_rows(spark, folder), FILLS)


def fill_all(spark: SparkSession, folder: str) -> DataFrame:
    """Null numbers become 0 and null texts '0' in the six business columns."""
    return cleaning.fill_all(purchase_rows(spark, folder).select(*PURCHASE_COLUMNS))


def missing_age_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose age is missing."""
    return cleaning.rows_missing(purchase_rows(spark, folder), "age").select(
        *FILE_ORDER, "customer_id", "customer_name"
    )


def gender_recode_or_keep(spark: SparkSession, folder: str) -> DataFrame:
    """'Female' to '0', 'Male' to '1', anything else unchanged."""
    return purchase_rows(spark, folder).select(
        *FILE_ORDER, recode.recode_or_keep("gender", recode.GENDER_CODES).alias("gender_code")
    )


def gender_recode_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """'Female' to 0, 'Male' to 1, anything else null."""
    return purchase_rows(spark, folder).select(
        *FILE_ORDER, recode.recode_or_null("gender", recode.GENDER_CODES).cast("int").alias("gender_code")
    )


def gender_recode_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """0 for exactly 'Female', 1 for everything else, null included."""
    return purchase_rows(spark, folder).select(
        *FILE_ORDER, recode.recode_or_default("gender", "Female", 0, 1).cast("int").alias("gender_binary")
    )


def age_bucket_upper_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Age group by the first upper bound met, the last group catching the rest."""
    return purchase_rows(spark, folder).select(
        *FILE_ORDER, "age", recode.age_group_upper_bounds("age").alias("age_group")
    )


def age_bucket_ranges(spark: SparkSession, folder: str, fallback: str = "61-70") -> DataFrame:
    """Age group by closed ranges, everything else (null included) to ``fallback``."""
    return purchase_rows(spark, folder).select(
        *FILE_ORDER, "age", recode.age_group_ranges("age", fallback).alias("age_group")
    )


def age_bucket_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Closed age interval, null outside all of them."""
    return purchase_rows(spark, folder).select(*FILE_ORDER, "age", recode.age_interval("age").alias("age_interval"))


def distinct_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct combination of the six business columns once."""
    return dedup.distinct_rows(purchase_rows(spark, folder), PURCHASE_COLUMNS)


def total_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of amounts per exact gender text, null a group of its own."""
    return aggregates.sum_by(purchase_rows(spark, folder), "gender", "purchase_amount")


def total_by_known_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of amounts per non-null gender, 0.00 when all are null, ascending by gender."""
    return aggregates.sum_by_known_keys(purchase_rows(spark, folder), "gender", "purchase_amount")


def avg_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount per closed-range age group (fallback '61-70'), groups with rows only."""
    df = purchase_rows(spark, folder)
    return aggregates.mean_by(df, recode.age_group_ranges("age").alias("age_group"), "purchase_amount")


def avg_by_all_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount for each of the five upper-bound age groups, in order, empty ones null."""
    df = purchase_rows(spark, folder).withColumn("age_group", recode.age_group_upper_bounds("age"))
    return aggregates.mean_by_declared_groups(df, "age_group", "purchase_amount", recode.AGE_GROUP_LABELS)


def count_missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells per column of purchase_rows, and their total."""
    return aggregates.count_missing(purchase_rows(spark, folder))


def gender_totals_map(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per known gender folded into one JSON object."""
    totals = aggregates.sum_by_known_keys(purchase_rows(spark, folder), "gender", "purchase_amount")
    return aggregates.fold_to_json_map(totals, "gender", "total_amount")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first row per customer in file order."""
    return first_seen_kept(purchase_rows(spark, folder).select(*PURCHASE_ALL_COLUMNS))


def dedup_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The row with the latest purchase date per customer, null dates last."""
    df = purchase_rows(spark, folder).select(*PURCHASE_ALL_COLUMNS)
    return dedup.keep_latest(df, ["customer_id"], "purchase_date")


def duplicate_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that keep-first deduplication discards, redelivered copies included."""
    df = purchase_rows(spark, folder).select(*PURCHASE_ALL_COLUMNS)
    return dedup.discarded_by_keep_first(df, ["customer_id"], FILE_ORDER)


def name_split_first_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Names split at the first space into first name and the rest."""
    return with_name_parts(purchase_rows(spark, folder), "first_rest").select(*FILE_ORDER, "first_name", "last_name")


def name_split_words(spark: SparkSession, folder: str) -> DataFrame:
    """The first two white-space separated words of each name."""
    return with_name_parts(purchase_rows(spark, folder), "words").select(*FILE_ORDER, "first_name", "last_name")


def purchase_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase dates rendered as 'yyyy MM dd'."""
    return purchase_rows(spark, folder).select(*FILE_ORDER, text.format_day("purchase_date").alias("date_text"))


def purchases_last_year(spark: SparkSession, folder: str, end_date: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Rows dated within the 365 days up to ``end_date``, both ends included."""
    end = F.lit(end_date)
    return (
        purchase_rows(spark, folder)
        .where(F.col("purchase_date").between(F.date_sub(end, 365), end))
        .select(*FILE_ORDER, "customer_id", "purchase_date")
    )


def late_rows(df: DataFrame, allowed_days: int = 2) -> DataFrame:
    """Rows loaded more than ``allowed_days`` after their purchase date, with days_late."""
    days_late = F.datediff(F.col("loaded_at").cast("date"), F.col("purchase_date"))
    return df.where(days_late > allowed_days).select(
        *FILE_ORDER, "customer_id", "purchase_date", "loaded_at", days_late.alias("days_late")
    )


def purchase_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that arrived more than two days after they were made."""
    return late_rows(purchase_rows(spark, folder))


def customer_amount_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: amounts in file order and values derived from that list.

    Copies of a file line are identical, so collecting each line as a set
    member counts it once; partial aggregation builds the sets map-side.
    """
    df = purchase_rows(spark, folder).where(F.col("customer_id").isNotNull())
    per_customer = df.groupBy("customer_id").agg(
        F.collect_set(F.struct("load_id", "line_no", "purchase_amount")).alias("lines"),
        F.collect_set("age").alias("ages"),
    )
    amounts = F.filter(lists.ordered_values("lines", "purchase_amount"), lambda x: x.isNotNull())
    top = Decimal("1000.00")
    return per_customer.select("customer_id", amounts.alias("amounts"), "ages").select(
        "customer_id",
        "amounts",
        lists.element("amounts", 0).alias("first_amount"),
        F.size("amounts").alias("n_amounts"),
        lists.count_of("amounts", top).alias("n_top"),
        lists.index_of("amounts", top, "decimal(12,2)").alias("top_index"),
        lists.greater_than("amounts", Decimal("500.00")).alias("over_500"),
        lists.unique_sorted("ages").alias("distinct_ages"),
    )


def customer_id_distinct_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row and null counts with an approximate distinct count of customer ids."""
    return aggregates.distinct_profile(purchase_rows(spark, folder), "customer_id")


def purchase_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness and uniqueness of customer_id, one result row per rule."""
    rules = [quality.is_complete("customer_id"), quality.is_unique("customer_id")]
    return quality.validate(purchase_rows(spark, folder), rules, "Completeness", "ERROR")


def purchase_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the purchase load on the quality rules; write the table only when all pass.

    The gate raises :class:`~scrubline.operators.quality.QualityGateError`
    before anything is written; this job reports the verdict as one row
    (failed_rules, passed) either way.
    """
    results = purchase_quality_check(spark, folder)
    try:
        verdict = quality.require_passing(results)
    except quality.QualityGateError as failed:
        return spark.createDataFrame([(failed.failed_rules, False)], "failed_rules int, passed boolean")
    table = Table(spark, run_database(spark, "purchase_quality_gate"), "purchases")
    table.replace(purchase_rows(spark, folder).select(*PURCHASE_COLUMNS))
    return verdict
