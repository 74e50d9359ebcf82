"""Jobs that load and change the purchases table in place.

Each job works on a purchases table in a catalog database of its own run
(see :class:`scrubline.operators.tables.Table`): it loads the raw rows,
applies SQL-style changes (TRUNCATE, UPDATE, DELETE, ADD/DROP COLUMNS,
replace) and returns the table's final rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import recode, text
from scrubline.operators import cleaning, dedup, partitions
from scrubline.operators.tables import Table
from scrubline.plans.purchases import FILE_ORDER, FILLS
from scrubline.session import run_database, run_folder
from scrubline.sources.tables import PURCHASE_COLUMNS, PURCHASE_ROW_COLUMNS, purchase_rows

PURCHASES_SCHEMA = (
    "customer_id bigint, customer_name string, age int, gender string, "
    "purchase_amount decimal(12,2), purchase_date date"
)
PURCHASE_ROWS_SCHEMA = PURCHASES_SCHEMA + ", load_id bigint, line_no int"


def big_spender():
    """Rows a maintenance run deletes: customers over 50 with purchases over 700.00."""
    return (F.col("age") > 50) & (F.col("purchase_amount") > Decimal("700.00"))


def _purchases_table(spark: SparkSession, job: str, schema: str = PURCHASE_ROWS_SCHEMA) -> Table:
    return Table(spark, run_database(spark, job), "purchases").create(schema)


def _loaded(spark: SparkSession, folder: str, job: str) -> Table:
    table = _purchases_table(spark, job)
    return table.append(purchase_rows(spark, folder).select(*PURCHASE_ROW_COLUMNS))


def purchase_table_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the purchases table, keep its schema and load the source rows again."""
    source = purchase_rows(spark, folder).select(*PURCHASE_COLUMNS)
    table = _purchases_table(spark, "purchase_table_reload", PURCHASES_SCHEMA).append(source)
    table.reload(source)
    return table.read()


def purchase_batches_union(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same source into the table twice; every duplicate is kept."""
    source = purchase_rows(spark, folder).select(*PURCHASE_COLUMNS)
    table = _purchases_table(spark, "purchase_batches_union", PURCHASES_SCHEMA)
    table.append(source).append(source)
    return table.read()


def _loaded_by_load(spark: SparkSession, folder: str, job: str) -> str:
    """Name of a new purchases table with one partition per load."""
    table = f"{run_database(spark, job)}.purchases"
    partitions.create_partitioned(purchase_rows(spark, folder).select(*PURCHASE_ROW_COLUMNS), table, "load_id")
    return table


def purchase_gender_code_update(spark: SparkSession, folder: str) -> DataFrame:
    """UPDATE gender in place: exactly 'Male' to '1', exactly 'Female' to '0'; gender stays text.

    Loads without either of them are not written again.
    """
    table = _loaded_by_load(spark, folder, "purchase_gender_code_update")
    codes = {"gender": recode.recode_or_keep("gender", recode.GENDER_CODES)}
    partitions.update_partitions(spark, table, "load_id", codes, F.col("gender").isin(list(recode.GENDER_CODES)))
    return spark.table(table).select(*PURCHASE_ROW_COLUMNS)


def purchase_delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """DELETE purchases of customers over 50 with amounts over 700.00; unknown conditions stay.

    Loads without such a purchase are not written again.
    """
    table = _loaded_by_load(spark, folder, "purchase_delete_where")
    partitions.delete_partition_rows(spark, table, "load_id", big_spender())
    return spark.table(table).select(*PURCHASE_ROW_COLUMNS)


def add_name_columns(table: Table) -> Table:
    """ALTER TABLE ADD first_name, last_name, then UPDATE them from customer_name's single-space fields."""
    table.add_columns({"first_name": "string", "last_name": "string"})
    return table.update(
        {
            "first_name": text.split_field("customer_name", 1),
            "last_name": text.split_field("customer_name", 2),
        }
    )


def purchase_add_name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add first and last name columns to the purchases table and fill them."""
    table = add_name_columns(_loaded(spark, folder, "purchase_add_name_columns"))
    return table.read()


def purchase_drop_name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the added name columns again, restoring the table's schema and rows."""
    table = add_name_columns(_loaded(spark, folder, "purchase_drop_name_columns"))
    table.drop_columns(["first_name", "last_name"])
    return table.read()


def maintain(table: Table) -> Table:
    """Keep the latest row per customer, fill missing age and amount, delete big spenders.

    Latest is the greatest purchase_date (null dates last), ties broken by
    the latest file position. Each step replaces the table with a complete
    new version, so a failed step leaves the previous table readable.
    """
    latest = dedup.keep_latest(table.read(), ["customer_id"], "purchase_date", [F.col(c) for c in FILE_ORDER])
    table.replace(cleaning.fill_missing(latest, FILLS))
    return table.delete(big_spender())


def purchase_table_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw rows, deduplicate to the latest per customer, fill, and delete big spenders."""
    table = maintain(_loaded(spark, folder, "purchase_table_maintenance"))
    return table.read().select(*PURCHASE_COLUMNS)


def json_records(df: DataFrame, columns=PURCHASE_COLUMNS) -> DataFrame:
    """Each row as a JSON object keyed by column name; nulls written as null, dates as yyyy-MM-dd."""
    return df.select(
        *[c for c in df.columns if c not in columns],
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("record"),
    )


def purchase_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each purchase as a JSON object and write them as JSON Lines files.

    Returns (load_id, line_no, record) of every row.
    """
    records = json_records(purchase_rows(spark, folder).select(*FILE_ORDER, *PURCHASE_COLUMNS))
    records.select("record").write.text(run_folder(spark, "purchase_json_export"), compression="gzip")
    return records
