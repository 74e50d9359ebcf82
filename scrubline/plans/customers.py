"""Customer table jobs: copy from the operational extract, export, merge updates, keyed batch loads.

The operational customer table stores datetimes as text; the analytic copy
stores timestamps without time zone. Update extracts arrive in batches and
may be late, repeated or conflicting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.functions import parse, text
from scrubline.operators import dedup, quality
from scrubline.operators.tables import Table
from scrubline.session import checkpoint_dir, run_database, run_folder
from scrubline.sources import csv_files, jdbc
from scrubline.sources.tables import read_table

CUSTOMER_COLUMNS = ("customer_id", "zipcode", "city", "state_code", "datetime_created", "datetime_updated")
ANALYTIC_SCHEMA = (
    "customer_id bigint, zipcode string, city string, state_code string, "
    "datetime_created timestamp_ntz, datetime_updated timestamp_ntz"
)


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_accounts")


def account_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_account_updates")


# ---------------------------------------------------------------------------
# Copy
# ---------------------------------------------------------------------------


def to_analytic(source: DataFrame) -> DataFrame:
    """Operational rows with datetimes parsed; other columns copied unchanged."""
    return source.select(
        "customer_id",
        "zipcode",
        "city",
        "state_code",
        parse.parse_datetime_text("datetime_created").alias("datetime_created"),
        parse.parse_datetime_text("datetime_updated").alias("datetime_updated"),
    )


def copy_customers(spark: SparkSession, source: DataFrame, database: str) -> Table:
    """Append the operational rows to the analytic ``customers`` table of ``database``.

    The counts of datetimes that could not be parsed are observed during the
    same pass and written to ``copy_report``. ``source`` is usually
    :func:`scrubline.sources.jdbc.read_jdbc_table`.
    """
    target = Table(spark, database, "customers").create(ANALYTIC_SCHEMA)
    unparsed = Observation("unparsed_datetimes")
    counters = [
        F.count_if(F.col(c).isNotNull() & parse.parse_datetime_text(c).isNull()).alias(f"{c}_unparsed")
        for c in ("datetime_created", "datetime_updated")
    ]
    target.append(to_analytic(source.observe(unparsed, *counters)))
    counts = unparsed.get
    report = spark.createDataFrame(
        [(counts["datetime_created_unparsed"], counts["datetime_updated_unparsed"])],
        "datetime_created_unparsed bigint, datetime_updated_unparsed bigint",
    )
    Table(spark, database, "copy_report").replace(report)
    return target


def copy_from_database(
    spark: SparkSession,
    url: str,
    source_table: str,
    database: str,
    key_range: tuple[int, int] | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> Table:
    """Copy an operational customer table read over JDBC into ``customers`` of ``database``.

    With ``key_range`` (lowest and highest customer_id) the read is split
    into ``partitions`` parallel range queries on customer_id.
    """
    lower, upper = key_range if key_range else (None, None)
    source = jdbc.read_jdbc_table(
        spark,
        url,
        source_table,
        key="customer_id" if key_range else None,
        lower=lower,
        upper=upper,
        partitions=partitions,
        properties=properties,
    )
    return copy_customers(spark, source.select(*CUSTOMER_COLUMNS), database)


def customer_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the operational customer extract into the analytic customer table."""
    target = copy_customers(spark, accounts(spark, folder), run_database(spark, "customer_copy"))
    return target.read()


# ---------------------------------------------------------------------------
# Export
# ---------------------------------------------------------------------------


def customer_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer_accounts to a fresh CSV folder and return the files read back as text."""
    target = run_folder(spark, "customer_csv_export")
    csv_files.write_csv(accounts(spark, folder), target, CUSTOMER_COLUMNS)
    return csv_files.read_csv_text(spark, target)


def normalized(source: DataFrame) -> DataFrame:
    """Customer rows with codes in one canonical form.

    zipcode: five digits; shorter digit strings regain their lost leading
    zeros, ZIP+4 keeps its first five digits, anything else is null. city:
    trimmed of white space and lower-cased, '' becomes null. state_code: two
    upper-case letters or null. Datetimes parsed as in the copy.
    """
    zip_text = text.strip_text("zipcode")
    zipcode = (
        F.when(zip_text.rlike(r"^\d{5}$"), zip_text)
        .when(zip_text.rlike(r"^\d{1,4}$"), F.lpad(zip_text, 5, "0"))
        .when(zip_text.rlike(r"^\d{5}-\d{4}$"), zip_text.substr(1, 5))
    )
    city = F.nullif(F.lower(text.strip_text("city")), F.lit(""))
    state = F.upper(text.strip_text("state_code"))
    return source.select(
        "customer_id",
        zipcode.alias("zipcode"),
        city.alias("city"),
        F.when(state.rlike("^[A-Z]{2}$"), state).alias("state_code"),
        parse.parse_datetime_text("datetime_created").alias("datetime_created"),
        parse.parse_datetime_text("datetime_updated").alias("datetime_updated"),
    )


def customer_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The operational customer rows with zip codes, cities, states and datetimes normalized."""
    return normalized(accounts(spark, folder))


def city_strip(spark: SparkSession, folder: str) -> DataFrame:
    """City names without white space at either end."""
    return accounts(spark, folder).select("customer_id", text.strip_text("city").alias("city"))


def customer_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness and uniqueness of the customer table's key."""
    rules = [quality.is_complete("customer_id"), quality.is_unique("customer_id")]
    return quality.validate(accounts(spark, folder), rules, "Completeness", "ERROR")


# ---------------------------------------------------------------------------
# Merge of update extracts
# ---------------------------------------------------------------------------


def latest_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per customer, the version with the latest datetime_updated among ``current`` and ``updates``.

    Both carry the six customer columns and ``batch_id`` (null for rows that
    came from the account table). An unreadable or null datetime is older than
    any time; on a tie an update beats an account row and a later batch beats
    an earlier one; rows tied within one batch are decided by their content.
    The merge is a max per key, so re-applying a batch changes nothing.
    """
    cols = list(CUSTOMER_COLUMNS) + ["batch_id"]
    rows = current.select(*cols).unionByName(updates.select(*cols))
    ts = parse.parse_datetime_text("datetime_updated")
    return dedup.pick_per_key(rows, ["customer_id"], [ts.isNotNull(), ts, F.col("batch_id").isNotNull(), "batch_id"], True)


def upsert_latest(table: Table, updates: DataFrame) -> Table:
    """Merge update rows into the table in place (a new version replaces the old)."""
    return table.replace(latest_versions(table.read(), updates))


def customer_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all update batches into the customer table, keeping the latest version per customer."""
    table = Table(spark, run_database(spark, "customer_upsert"), "customers")
    table.replace(accounts(spark, folder).select(*CUSTOMER_COLUMNS, F.lit(None).cast("bigint").alias("batch_id")))
    upsert_latest(table, account_updates(spark, folder).select(*CUSTOMER_COLUMNS, "batch_id"))
    return table.read().select(
        "customer_id",
        "zipcode",
        "city",
        "state_code",
        "datetime_created",
        parse.parse_datetime_text("datetime_updated").alias("datetime_updated"),
    )


CHANGE_FIELDS = ("zipcode", "city", "state_code", "datetime_created")


def change_log(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per customer, the versions that the update batches brought in, with the fields that each one changed.

    A batch offers its latest row of a customer (an unreadable time is the
    oldest; tied rows are decided by their content). The offer becomes a
    version unless it is older than a version before it. ``current`` holds the
    rows from before the first batch. A customer has at most one row per batch
    when the versions are put in order.
    """
    time = parse.parse_datetime_text("datetime_updated").alias("datetime_updated")
    offers = updates.groupBy("customer_id", "batch_id").agg(F.max(F.struct(time, *CHANGE_FIELDS)).alias("o"))
    before = current.select("customer_id", F.lit(None).cast("bigint").alias("batch_id"), time, *CHANGE_FIELDS)
    history = before.unionByName(offers.select("customer_id", "batch_id", "o.*"))
    order = Window.partitionBy("customer_id").orderBy("batch_id")  # the null of the first row comes first
    newest = F.max("datetime_updated").over(order.rowsBetween(Window.unboundedPreceding, -1))
    versions = history.withColumn("_newest", newest).where("_newest IS NULL OR datetime_updated >= _newest")
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in CHANGE_FIELDS]
    numbered = versions.withColumns(
        {"version_no": F.count("batch_id").over(order).cast("int"), "changed_fields": F.concat_ws(",", *changed)}
    )
    return numbered.where("batch_id IS NOT NULL").select(
        "customer_id", "version_no", "batch_id", *CHANGE_FIELDS, "datetime_updated", "changed_fields"
    )


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a customer that the update extracts brought in."""
    return change_log(accounts(spark, folder), account_updates(spark, folder))


# ---------------------------------------------------------------------------
# Keyed batch loads
# ---------------------------------------------------------------------------


def batch_checks(existing_keys: DataFrame, per_key: DataFrame) -> DataFrame:
    """Per batch: n_rows and whether it is valid on its own.

    ``per_key`` has the number of rows, n, per batch_id and customer_id. A
    batch is valid on its own when its keys are non-null, none repeats within
    it, and none is already in ``existing_keys``.
    """
    known = per_key.join(existing_keys.select("customer_id").distinct().withColumn("_exists", F.lit(True)), "customer_id", "left")
    fault = F.col("customer_id").isNull() | (F.col("n") > 1) | F.col("_exists").isNotNull()
    return known.groupBy("batch_id").agg(F.sum("n").alias("n_rows"), (F.count_if(fault) == 0).alias("valid"))


def accepted_batches(keys: DataFrame) -> DataFrame:
    """Batches of ``keys`` (batch_id, customer_id) that load: those that share no key with an earlier one that loads.

    In every round, the open batches that come first for all of their keys
    load, and the open batches that share a key with them are rejected. Only
    counts reach the driver.
    """
    checkpoint_dir(keys.sparkSession)  # makes sure that there is one
    open_keys = keys.checkpoint()
    accepted = open_keys.select("batch_id").limit(0)
    while open_keys.limit(1).count():
        first = open_keys.groupBy("customer_id").agg(F.min("batch_id").alias("_first"))
        leads = open_keys.join(first, "customer_id").groupBy("batch_id").agg(F.bool_and(F.col("batch_id") == F.col("_first")).alias("_leads"))
        loads = leads.where("_leads").select("batch_id").checkpoint()
        taken = open_keys.join(loads, "batch_id", "left_semi").select("customer_id")
        decided = open_keys.join(taken, "customer_id", "left_semi").select("batch_id").distinct()
        open_keys = open_keys.join(decided, "batch_id", "left_anti").checkpoint()
        accepted = accepted.union(loads)
    return accepted


def load_batches_unique(table: Table, batches: DataFrame) -> DataFrame:
    """Append every batch that keeps the key unique; return (batch_id, n_rows, loaded).

    A batch loads whole or not at all: any null, repeated or existing key
    (including keys of earlier loaded batches) rejects it.
    """
    checkpoint_dir(batches.sparkSession)
    per_key = batches.groupBy("batch_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    checked = batch_checks(table.read(), per_key).checkpoint()
    loads = accepted_batches(per_key.join(checked.where("valid"), "batch_id", "left_semi").select("batch_id", "customer_id"))
    table.append(batches.join(loads, "batch_id", "left_semi").select(*table.read().columns))
    loaded = checked.join(loads.withColumn("_loaded", F.lit(True)), "batch_id", "left")
    return loaded.select("batch_id", "n_rows", F.coalesce("_loaded", F.lit(False)).alias("loaded"))


def customer_batch_load_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Load update batches into the customer table under its primary key, whole batches only."""
    table = Table(spark, run_database(spark, "customer_batch_load"), "customers")
    table.replace(accounts(spark, folder).select(*CUSTOMER_COLUMNS))
    return load_batches_unique(table, account_updates(spark, folder))
