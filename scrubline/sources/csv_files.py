"""CSV files on any Hadoop-compatible path (local, HDFS, object stores).

Compressed files (``.gz``) are decompressed by the reader; a gzip file cannot
be split, so parallelism comes from many files, and a reader of few large
files should repartition after the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Marks an unquoted empty field while reading, so it alone becomes null and a
# quoted empty field stays ''. The marker cannot occur in text.
_UNQUOTED_EMPTY = "\u0000"


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], header: bool = True) -> DataFrame:
    """Every field as text; an empty field is '' (not null). Quotes are RFC 4180 (doubled)."""
    return spark.read.csv(paths, header=header, escape='"', multiLine=True, inferSchema=False).na.fill("")


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Fields typed by the reader's inference over the files (one extra pass)."""
    return spark.read.csv(paths, header=True, escape='"', inferSchema=True)


def read_csv_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str,
    header: bool = False,
    fail_fast: bool = True,
) -> DataFrame:
    """Fields by position into a declared schema.

    Empty unquoted fields are null and quoted empty fields ''. With
    ``fail_fast`` a value that does not fit its type fails the job that reads
    it (only the columns a query reads are checked).
    """
    return spark.read.csv(
        paths,
        schema=schema,
        header=header,
        escape='"',
        mode="FAILFAST" if fail_fast else "PERMISSIVE",
        nullValue=_UNQUOTED_EMPTY,
        emptyValue="",
    )


def write_csv(df: DataFrame, folder: str, columns: Sequence[str] | None = None) -> None:
    """Write a CSV folder with a header line in each file and a fixed column order.

    Values are written unchanged (no trimming, UTF-8); fields with commas,
    quotes or line breaks are quoted with doubled quotes; null and '' are both
    an empty field. ``folder`` must not exist yet.
    """
    out = df.select(*columns) if columns else df
    out.write.csv(
        folder,
        header=True,
        mode="errorifexists",
        escape='"',
        quote='"',
        emptyValue="",
        nullValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
    )
