"""A small purchase table with every case the cleaning variants disagree on.

The names and values are made up for the tests. Rows are numbered 1..10 in
file order (load 1); row 7's name has two spaces.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "customer_id bigint, customer_name string, age int, gender string, purchase_amount decimal(12,2), "
    "purchase_date date, load_id bigint, line_no int, loaded_at timestamp_ntz"
)
LOADED = dt.datetime(2024, 3, 2, 4, 0, 0)


def _row(line, cid, name, age, gender, amount, day):
    amount = None if amount is None else Decimal(amount)
    return (cid, name, age, gender, amount, dt.date(2024, *day), 1, line, LOADED)


ROWS = [
    _row(1, 1, "Ana Lee", 30, "Female", "100.00", (1, 1)),
    _row(2, 2, "Ben Ode", 31, "Male", "200.00", (1, 2)),
    _row(3, 1, "Ana Lee", 30, "Female", "100.00", (1, 1)),
    _row(4, 2, "Ben Ode", 31, "Male", "250.00", (3, 1)),
    _row(5, 3, "Cy de Vries", None, "Male", "50.00", (1, 3)),
    _row(6, 4, "Dee", 45, "Female", None, (1, 4)),
    _row(7, 5, "Eli  Fox", 100, "Other", "1000.00", (1, 5)),
    _row(8, 6, "Flo Gray", 101, "Female", "10.00", (1, 6)),
    _row(9, 7, "Gus Hart", 70, "Male", "1000.01", (1, 7)),
    _row(10, 8, "Hal Ito", 17, None, "20.00", (1, 8)),
]


def edge_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROWS, SCHEMA)


def lines(df: DataFrame) -> list[int]:
    """Sorted line numbers of the rows of ``df``."""
    return sorted(r["line_no"] for r in df.select("line_no").collect())
