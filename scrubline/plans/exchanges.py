"""Exchange listing API jobs: load records, report failures, keep the latest record per exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.operators import dedup
from scrubline.operators.tables import Table
from scrubline.session import checkpoint_dir, run_database
from scrubline.sources import api_responses as api
from scrubline.sources.tables import read_table

LOADED_COLUMNS = ("response_id", "pos") + api.EXCHANGE_COLUMNS
SNAPSHOT_COLUMNS = ("id", "response_id", "requested_at") + api.EXCHANGE_COLUMNS[1:]
SNAPSHOT_SCHEMA = (
    "id string, response_id bigint, requested_at timestamp_ntz, name string, rank int, "
    "percentTotalVolume double, volumeUsd double, tradingPairs string, socket boolean, "
    "exchangeUrl string, updated bigint"
)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exchange_responses")


def latest_per_exchange(records: DataFrame) -> DataFrame:
    """Per exchange id, the record of the latest response (ties: greater response_id, then later listing)."""
    latest = dedup.pick_per_key(records, ["id"], ["requested_at", "response_id", "pos"], largest=True)
    return latest.select(*SNAPSHOT_COLUMNS)


def load_exchanges(spark: SparkSession, raw: DataFrame, database: str) -> Table:
    """Append the records of successful responses to ``exchanges`` in ``database``.

    Bodies are parsed once: the count of status-200 bodies that are not a
    valid envelope is observed while the records are appended, then written
    to ``load_report``; non-200 calls go to ``failed_responses``.
    """
    table = Table(spark, database, "exchanges").create("response_id bigint, pos int, " + api.EXCHANGE_SCHEMA)
    envelopes = Observation("envelopes")
    observed = api.with_envelopes(raw).observe(envelopes, api.invalid_envelope_count().alias("invalid_envelopes"))
    table.append(api.typed_records(api.records_of(observed)).select(*LOADED_COLUMNS))
    report = spark.createDataFrame([(envelopes.get["invalid_envelopes"],)], "invalid_envelopes bigint")
    Table(spark, database, "load_report").replace(report)
    Table(spark, database, "failed_responses").replace(
        api.failed(raw).select("response_id", "requested_at", "status_code")
    )
    return table


def exchange_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored API responses into the exchanges table and return the appended rows."""
    return load_exchanges(spark, responses(spark, folder), run_database(spark, "exchange_load")).read()


def exchange_failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """API calls that did not return status 200."""
    return api.failed(responses(spark, folder)).select("response_id", "requested_at", "status_code")


def exchange_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest record of every exchange into the exchanges table and return it."""
    records = api.typed_records(api.raw_records(responses(spark, folder)))
    table = Table(spark, run_database(spark, "exchange_snapshot"), "exchanges").create(SNAPSHOT_SCHEMA)
    table.replace(latest_per_exchange(table.read().withColumn("pos", F.lit(-1)).unionByName(
        records.select(*SNAPSHOT_COLUMNS, "pos")
    )))
    return table.read()


def rank_history(listings: DataFrame) -> DataFrame:
    """Each listing with its exchange's rank in the listing before, and the change since.

    ``listings`` has one row per id and response: id, response_id,
    requested_at, rank. A few exchanges can have very long histories, so the
    rows are put in order per exchange and month; the first of a month takes
    over the last rank of the month before it that has listings.
    """
    dated = listings.withColumn("_month", F.date_format("requested_at", "yyyy-MM"))
    order = ["requested_at", "response_id"]
    # A struct tells a listing without a rank from no listing.
    rank = F.struct("rank")
    own = dated.withColumn("_before", F.lag(rank).over(Window.partitionBy("id", "_month").orderBy(*order)))
    months = dated.groupBy("id", "_month").agg(F.max(F.struct(*order, "rank")).alias("_last"))
    carried = F.lag(F.struct("_last.rank")).over(Window.partitionBy("id").orderBy("_month")).alias("_carried")
    joined = own.join(months.select("id", "_month", carried), ["id", "_month"])
    return joined.select(
        "id", "response_id", "requested_at", "rank", F.coalesce("_before", "_carried")["rank"].alias("previous_rank")
    ).withColumn("rank_change", F.col("rank").cast("bigint") - F.col("previous_rank"))


def exchange_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every exchange's rank from response to response, with the change since its previous listing."""
    records = api.typed_records(api.raw_records(responses(spark, folder))).where(F.col("id").isNotNull())
    listed = records.groupBy("id", "response_id", "requested_at").agg(F.max(F.struct("pos", "rank")).alias("r"))
    return rank_history(listed.select("id", "response_id", "requested_at", "r.rank"))


def market_shares(listings: DataFrame) -> DataFrame:
    """Per day with listings, every exchange's last known volume and its share of the day's total.

    ``listings`` has id, requested_at, response_id, pos and volumeUsd. A volume
    counts from its day to the day before the exchange's next one, so each is
    spread over these days directly instead of being looked up for every day.
    share is null on a day whose volumes add up to 0.
    """
    checkpoint_dir(listings.sparkSession)  # makes sure that there is one
    volume = F.when(F.col("volumeUsd").isNotNull(), F.struct("requested_at", "response_id", "pos", "volumeUsd"))
    listed = listings.where(F.col("id").isNotNull()).groupBy("id", F.to_date("requested_at").alias("listed_on"))
    daily = listed.agg(F.max(volume)["volumeUsd"].alias("volume_usd")).checkpoint()
    # One row per day; the days are numbered, so that those without listings take no room.
    days = daily.select(F.col("listed_on").alias("day")).distinct().withColumn("_day", F.row_number().over(Window.orderBy("day")))
    known = daily.where("volume_usd IS NOT NULL").join(days.withColumnRenamed("day", "listed_on"), "listed_on")
    following = F.lead("_day").over(Window.partitionBy("id").orderBy("_day"))
    until = known.withColumn("_until", F.coalesce(following - 1, F.lit(days.count())))
    spread = until.withColumn("_day", F.explode(F.sequence("_day", "_until"))).join(days, "_day")
    total = F.sum("volume_usd").over(Window.partitionBy("day"))
    return spread.select("day", "id", "volume_usd", "listed_on", F.try_divide("volume_usd", total).alias("share"))


def exchange_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Every exchange's share of the traded volume from day to day, by its last known volume."""
    return market_shares(api.typed_records(api.raw_records(responses(spark, folder))))


def field_profile(raw: DataFrame) -> DataFrame:
    """Which fields the records of successful responses carry, with which JSON types, and since when.

    Records are counted per set of fields and types first. Such sets are as
    few as the formats that the API has had, so completing them with the
    fields that they lack is cheap.
    """
    formats = api.record_formats(raw).groupBy("types").agg(
        F.count(F.lit(1)).alias("n"), F.min("requested_at").alias("first"), F.max("requested_at").alias("last")
    )
    every_field = F.array_distinct(F.flatten(F.collect_set(F.col("types.field")).over(Window.partitionBy())))
    lacking = F.transform(
        F.array_except("every_field", F.col("types.field")),
        lambda f: F.struct(f.alias("field"), F.lit("missing").alias("value_type")),
    )
    return (
        formats.withColumn("every_field", every_field)
        .select(F.inline(F.concat("types", lacking)), "n", "first", "last")
        .groupBy("field", "value_type")
        .agg(F.sum("n").alias("n_records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    )


def exchange_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the API's records and their JSON types, to notice when the format drifts."""
    return field_profile(responses(spark, folder))


def exchange_append_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Append API records by column position, casting each value to the table's type.

    As with a frame inserted by position, the record's first field
    (exchangeId) lands in ``id``; a value that does not convert becomes null.
    """
    raw = api.raw_records(responses(spark, folder)).drop("response_id", "requested_at", "pos")
    table = Table(spark, run_database(spark, "exchange_append"), "exchanges").create(api.EXCHANGE_SCHEMA)
    table.append(raw, by_position=True, strict=False)
    return table.read()
