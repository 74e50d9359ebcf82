"""Continuous ingest of purchase files into the cleaned purchases table.

A Structured Streaming file source picks up purchase files as they land
(oldest first) and records in its checkpoint which files were committed, so a
restart resumes after the last committed file. Every micro-batch is cleaned
row by row and appended by ``foreachBatch`` after an anti-join against the
target table on (load_id, line_no): a redelivered line, or a batch replayed
after a failure between write and commit, is never loaded twice. The target
is partitioned by load_id, and the anti-join lists and reads only the folders of
the batch's own loads, so a batch costs the same however large the target has
grown. No unbounded streaming state is kept.

A micro-batch takes files up to a total size, so a backlog of many small files
takes few batches. Each load's lines go to as few files as their number allows,
since every file of the target has to be listed by those who read it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubline.functions import recode, text
from scrubline.operators import cleaning
from scrubline.operators.dedup import distinct_by_task

CLEANED_SCHEMA = (
    "load_id bigint, line_no int, customer_id bigint, first_name string, last_name string, age int, "
    "gender_binary int, purchase_amount decimal(12,2), purchase_date date"
)
COLUMNS = [c.split()[0] for c in CLEANED_SCHEMA.split(", ")]
LINE_KEY = ["load_id", "line_no"]
LINES_PER_FILE = 1_000_000
"""A load's lines are written in files of up to so many; a larger load is spread over several tasks."""


def clean_row_rules(df: DataFrame) -> DataFrame:
    """The per-row rules of the staged clean: fills, bounds, binary gender, single-space name fields."""
    filled = cleaning.fill_missing(df, {"age": 0, "purchase_amount": Decimal("0.00")})
    kept = cleaning.keep_within_bounds(filled, {"age": 100, "purchase_amount": Decimal("1000.00")})
    return kept.select(
        "load_id",
        "line_no",
        "customer_id",
        text.split_field("customer_name", 1).alias("first_name"),
        text.split_field("customer_name", 2).alias("last_name"),
        "age",
        recode.recode_or_default("gender", "Female", 0, 1).cast("int").alias("gender_binary"),
        "purchase_amount",
        "purchase_date",
    )


def read_cleaned(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned purchases table (empty before the first commit)."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(target).select(*COLUMNS)


def _existing(spark: SparkSession, folders: list[str]) -> list[str]:
    """Those of ``folders`` that exist, on any file system that Spark can read."""
    settings = spark._jsc.hadoopConfiguration()
    paths = [spark._jvm.org.apache.hadoop.fs.Path(folder) for folder in folders]
    return [folder for folder, path in zip(folders, paths) if path.getFileSystem(settings).exists(path)]


def _file() -> Column:
    """Number of the target file, within its load, that a line belongs to."""
    return F.floor(F.col("line_no") / LINES_PER_FILE)


def lines_once(batch: DataFrame) -> DataFrame:
    """Every line of the batch once, each load's lines in as few tasks as its files.

    Copies of a line are identical and belong to the same file, so they meet in the
    one shuffle that the files need.
    """
    return distinct_by_task(batch.withColumn("_file", _file()), ["load_id", "_file"]).select(*COLUMNS)


def append_new_lines(target: str):
    """The micro-batch sink: append the batch's lines that ``target`` does not hold yet.

    Applying the same batch again (a replay after a failure) appends nothing.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is kept for the two actions below.
        lines = lines_once(batch).persist()
        try:
            # Only the folders of the batch's own loads are listed and read,
            # however many loads the target holds.
            loads = [r["load_id"] for r in lines.select("load_id").distinct().collect()]
            folders = _existing(spark, [f"{target}/load_id={load}" for load in loads])
            new = lines
            if folders:
                loaded = spark.read.schema(CLEANED_SCHEMA).option("basePath", target).parquet(*folders)
                # The join deals the lines anew.
                new = lines.join(loaded.select(*LINE_KEY), LINE_KEY, "left_anti").repartition("load_id", _file())
            new.select(*COLUMNS).write.mode("append").partitionBy("load_id").parquet(target)
        finally:
            lines.unpersist()

    return append


def start_ingest(
    spark: SparkSession,
    landing: str,
    schema: str,
    target: str,
    checkpoint: str,
    bytes_per_batch: int = 256 << 20,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of purchase files under ``landing`` into ``target``.

    ``schema`` is the landed files' schema (the purchase_rows columns).
    A micro-batch takes files of ``bytes_per_batch`` in all, and at least one. With
    ``available_now`` the query processes what has landed and stops; otherwise
    it keeps running.
    """
    # An empty append creates the target on first use and changes nothing later.
    spark.createDataFrame([], CLEANED_SCHEMA).write.mode("append").partitionBy("load_id").parquet(target)
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(landing)
    writer = (
        clean_row_rules(stream)
        .writeStream.foreachBatch(append_new_lines(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_available(spark: SparkSession, landing: str, schema: str, target: str, checkpoint: str) -> DataFrame:
    """Ingest every file landed so far (resuming from the checkpoint) and return the cleaned table."""
    query = start_ingest(spark, landing, schema, target, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_cleaned(spark, target)
