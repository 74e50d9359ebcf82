"""Jobs that load incoming purchase CSV files, held as a table of lines.

* text scan: every field as text, by the file's header;
* quarantine load: valid lines appended to the purchases table, invalid
  lines written with a reason to a quarantine table, counts per file;
* strict load: a file loads whole, or not at all if one of its lines is invalid;
* gated load: as the strict load, and no customer may repeat within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators import cleaning, quality
from scrubline.operators.tables import Table
from scrubline.session import run_database
from scrubline.sources import csv_lines
from scrubline.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_csv_lines")


def csv_scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the incoming files as text fields named by each file's header."""
    return csv_lines.text_records(_lines(spark, folder))


def fill_blank_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text records with an empty Age set to '0' and an empty Purchase_Amount to '0.0'."""
    records = csv_lines.text_records(_lines(spark, folder))
    return cleaning.fill_blank(records, {"Age": "0", "Purchase_Amount": "0.0"})


def load_with_quarantine(spark: SparkSession, lines: DataFrame, database: str) -> Table:
    """Load valid lines into ``purchases`` of ``database`` and quarantine the rest with a reason.

    Lines are parsed once into the staging table ``parsed_lines``; from it,
    valid rows are appended to ``purchases``, invalid lines written to
    ``quarantine`` (file_name, line_no, line, reason) and per-file counts to
    ``load_counts``. The staging table is dropped at the end.
    """
    staged = Table(spark, database, "parsed_lines").replace(csv_lines.typed_records(lines).parsed)
    load = csv_lines.TypedLoad(staged.read())
    purchases = Table(spark, database, "purchases").create(csv_lines.TYPED_SCHEMA)
    purchases.append(load.valid)
    Table(spark, database, "quarantine").replace(load.invalid)
    Table(spark, database, "load_counts").replace(csv_lines.load_counts(load))
    staged.drop()
    return purchases


def purchase_csv_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the incoming purchase files with a quarantine for invalid lines; return the loaded rows."""
    return load_with_quarantine(spark, _lines(spark, folder), run_database(spark, "purchase_csv_load")).read()


def purchase_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming file: lines that would load and lines that would go to quarantine."""
    return csv_lines.load_counts(csv_lines.typed_records(_lines(spark, folder)))


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_delivery_lines")


def _open_purchases(spark: SparkSession, database: str) -> Table:
    """The purchases table of ``database``, created if no earlier run left one."""
    table = Table(spark, database, "purchases")
    return table if table.version else table.create(csv_lines.TYPED_SCHEMA)


def load_valid_files(spark: SparkSession, lines: DataFrame, database: str) -> Table:
    """Append every file without an invalid line to ``purchases`` of ``database``.

    One invalid line keeps its whole file out, wherever it stands. Such files
    are written to ``failed_files`` with their first invalid line and the
    reason. Repeated lines and customers load as they are.
    """
    load = csv_lines.typed_records(lines)
    failed = Table(spark, database, "failed_files").replace(csv_lines.first_invalid_per_file(load))
    purchases = _open_purchases(spark, database)
    return purchases.append(load.valid.join(failed.read(), "file_name", "left_anti"))


def load_valid_file(spark: SparkSession, lines: DataFrame, database: str) -> Table:
    """Append the lines of one file, or raise ``CsvLoadError`` before anything is written."""
    load = csv_lines.typed_records(lines)
    bad = csv_lines.first_invalid(load)
    if bad is not None:
        raise csv_lines.CsvLoadError(f"invalid value in {bad['file_name']} line {bad['line_no']}: {bad['reason']}")
    return _open_purchases(spark, database).append(csv_lines.strict_rows(load))


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of the daily files into the declared schema; return the rows of the files that load."""
    return load_valid_files(spark, delivered_lines(spark, folder), run_database(spark, "purchase_csv_strict")).read()


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: n_rows, n_invalid, n_repeated and ``loaded``, whether it passes.

    A file passes if all its lines are valid and no customer repeats in it. A
    file with nothing but a header has no rows and passes.
    """
    valid_id = F.when(F.col("reason").isNull(), F.col("customer_id"))
    counts = csv_lines.typed_records(lines).parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("reason").alias("n_invalid"),
        (F.count(valid_id) - F.count_distinct(valid_id)).alias("n_repeated"),
    )
    found = lines.select("file_name").distinct().join(counts, "file_name", "left").na.fill(0)
    return found.withColumn("loaded", (F.col("n_invalid") == 0) & (F.col("n_repeated") == 0))


def gated_load(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Append the files that pass to ``purchases`` of ``database``; return the verdict on every file.

    Lines that the table already holds are left out, so a repeated run adds
    nothing and a run after a stop adds what is missing. The verdicts are kept
    in ``file_verdicts``.
    """
    verdicts = Table(spark, database, "file_verdicts").replace(file_verdicts(lines)).read()
    purchases = _open_purchases(spark, database)
    passed = csv_lines.typed_records(lines).valid.join(verdicts.where("loaded"), "file_name", "left_semi")
    purchases.append(passed.join(purchases.read(), ["file_name", "line_no"], "left_anti"))
    return verdicts


def gated_load_file(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Load one file, or raise :class:`QualityGateError` before anything is written."""
    verdict = file_verdicts(lines).first()
    if verdict is not None and not verdict["loaded"]:
        raise quality.QualityGateError((verdict["n_invalid"] > 0) + (verdict["n_repeated"] > 0))
    return gated_load(spark, lines, database)


def purchase_gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily files that pass the quality rules; return the verdict on every file."""
    return gated_load(spark, delivered_lines(spark, folder), run_database(spark, "purchase_gated_load"))
