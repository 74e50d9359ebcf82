"""Reading the raw input tables.

Every input is one Parquet table per name inside a folder; the folder is
always an argument.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


INPUT_TABLES = (
    "purchase_rows",
    "purchase_csv_lines",
    "purchase_delivery_lines",
    "customer_accounts",
    "customer_account_updates",
    "weather_obs",
    "exchange_responses",
    "scraped_pages",
)
"""The input tables the jobs read."""


def register_tables(spark: SparkSession, folder: str, names=INPUT_TABLES) -> list[str]:
    """Register each input table as a temporary view of the same name, for ``spark.sql``.

    Returns the names registered; tables missing from the folder are skipped.
    """
    registered = []
    for name in names:
        try:
            read_table(spark, folder, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        registered.append(name)
    return registered


PURCHASE_COLUMNS = (
    "customer_id",
    "customer_name",
    "age",
    "gender",
    "purchase_amount",
    "purchase_date",
)
"""The six business columns of a purchase record."""

PURCHASE_ROW_COLUMNS = PURCHASE_COLUMNS + ("load_id", "line_no")
"""Business columns plus the file position of the record."""

PURCHASE_ALL_COLUMNS = PURCHASE_ROW_COLUMNS + ("loaded_at",)
"""Every column of the purchase_rows table."""


def purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase records as loaded from daily files."""
    return read_table(spark, folder, "purchase_rows")
