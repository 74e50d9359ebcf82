"""Daily station observation jobs.

Station files are headerless CSV (often gzipped), one per station, with eight
declared columns. Later lines of a file may revise an earlier
(station, date, element) observation; lines may also be delivered twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.functions import packing, parse
from scrubline.operators.tables import Table
from scrubline.session import run_database
from scrubline.sources import csv_files
from scrubline.sources.tables import read_table

# Declared columns of the weather table, in file order.
WEATHER_SCHEMA = (
    "id string, date string, element string, value int, "
    "m_flag string, q_flag string, s_flag string, obs_time string"
)
# Elements that become columns of the daily table.
MAIN_ELEMENTS = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD")
# Value that marks a missing measurement.
MISSING = -9999


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_obs")


def as_weather_rows(obs: DataFrame, *extra: str) -> DataFrame:
    """Observation lines in the declared column names and order, then ``extra`` columns."""
    return obs.select(
        F.col("station_id").alias("id"),
        F.col("obs_date").alias("date"),
        "element",
        "value",
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
        *extra,
    )


def read_station_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headerless station CSV files (gzip or plain) into the declared schema.

    An empty unquoted field is null and a quoted empty field ''; a value that
    does not fit its type fails the read.
    """
    return csv_files.read_csv_typed(spark, paths, WEATHER_SCHEMA, header=False, fail_fast=True)


def load_station_files(table: Table, paths: str | Sequence[str]) -> Table:
    """Append station files to the weather table (repeated lines are appended too)."""
    return table.append(read_station_files(table.spark, paths))


def first_lines(obs: DataFrame, n: int = 100_000) -> DataFrame:
    """Lines among the first ``n`` of each station file (every copy of such a line), with line_no."""
    return as_weather_rows(obs.where(F.col("line_no") <= n), "line_no")


def weather_load_first_rows(spark: SparkSession, folder: str, n: int = 100_000) -> DataFrame:
    """Append the first ``n`` lines of each station file to the weather table and return them."""
    table = Table(spark, run_database(spark, "weather_load_first_rows"), "weather")
    table.create(WEATHER_SCHEMA + ", line_no bigint")
    table.append(first_lines(observations(spark, folder), n))
    return table.read()


def daily_wide(obs: DataFrame) -> DataFrame:
    """One row per station and day with a column per main element.

    The latest line (greatest line_no) of each (station, day, element) wins;
    the missing marker becomes null. One hash aggregation: for each element,
    the greatest (line_no, value) pair among that element's lines, packed
    into one decimal.
    """
    main = obs.where(F.col("element").isin(*MAIN_ELEMENTS))
    packed = packing.pack_pair("line_no", "value")
    latest = [
        packing.unpack_low(F.max(F.when(F.col("element") == e, packed))).alias(e.lower()) for e in MAIN_ELEMENTS
    ]
    wide = main.groupBy("station_id", "obs_date").agg(*latest)
    return wide.select(
        "station_id",
        parse.parse_compact_date("obs_date").alias("obs_date"),
        *[F.nullif(F.col(e.lower()), F.lit(MISSING)).alias(e.lower()) for e in MAIN_ELEMENTS],
    )


def quality_summary(obs: DataFrame) -> DataFrame:
    """Per station and element: lines, missing values, failed quality flags and date range.

    Copies of a line count once. Copies are identical in every column, so a
    distinct over the needed columns reduces lines to one per
    (station_id, line_no) with a partial-aggregating hash aggregate.
    """
    lines = obs.select("station_id", "line_no", "element", "value", "q_flag", "obs_date").distinct()
    flagged = F.col("q_flag").isNotNull() & (F.col("q_flag") != "")
    day = parse.parse_compact_date("obs_date")
    return lines.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col("value") == MISSING).alias("n_missing"),
        F.count_if(flagged).alias("n_flagged"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def missing_spells(obs: DataFrame) -> DataFrame:
    """Unbroken runs of days without a value, per station and element.

    A record runs from its first to its last day with a line. The runs are
    the gaps between days with a value; the days just outside the record
    close the gaps at its ends. A record has one row per day when its days are
    put in order.
    """
    latest = obs.groupBy("station_id", "element", parse.parse_compact_date("obs_date").alias("day")).agg(
        packing.unpack_low(F.max(packing.pack_pair("line_no", "value"))).alias("value")
    )
    ends = latest.groupBy("station_id", "element").agg(
        F.array(F.date_sub(F.min("day"), 1), F.date_add(F.max("day"), 1)).alias("days")
    )
    known = latest.where(F.col("value") != MISSING).select("station_id", "element", "day")
    days = known.union(ends.select("station_id", "element", F.explode("days")))
    before = F.lag("day").over(Window.partitionBy("station_id", "element").orderBy("day"))
    gaps = days.withColumn("n_days", F.date_diff("day", before) - 1).where("n_days > 0")
    return gaps.select(
        "station_id",
        "element",
        F.date_sub("day", F.col("n_days")).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        "n_days",
    )


def weather_missing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each station's record, per element."""
    return missing_spells(observations(spark, folder))


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Per station and month, from the daily table: days observed, temperature means and extremes, precipitation.

    Temperatures stay in tenths of a degree and precipitation in millimetres,
    as observed; means are of the days that have a value.
    """
    month = F.trunc("obs_date", "month")
    return daily.groupBy("station_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tmin").alias("mean_tmin"),
        F.max("tmax").alias("max_tmax"),
        F.min("tmin").alias("min_tmin"),
        F.sum("prcp").alias("total_prcp"),
        F.count("prcp").alias("n_prcp_days"),
    )


def weather_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly temperature and precipitation figures per station, from the latest daily values."""
    return monthly_summary(daily_wide(observations(spark, folder)))


def weather_daily_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Observation lines turned into one row per station and day."""
    return daily_wide(observations(spark, folder))


def weather_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Observation counts, missing values and failed flags per station and element."""
    return quality_summary(observations(spark, folder))
