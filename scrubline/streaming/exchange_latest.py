"""Latest record per exchange, maintained continuously from arriving API responses.

Responses are read with a Structured Streaming file source. Each micro-batch
is reduced to one record per exchange and merged with the snapshot of the batch
before, by (requested_at, response_id, pos). A late, older response therefore
never replaces a newer record, whatever the arrival order. Bodies that are not a
valid envelope are counted and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubline.session import run_id
from scrubline.sources import api_responses as api

SNAPSHOT_COLUMNS = ("id", "response_id", "requested_at") + api.EXCHANGE_COLUMNS[1:]
SNAPSHOT_SCHEMA = (
    "id string, response_id bigint, requested_at timestamp_ntz, name string, rank int, "
    "percentTotalVolume double, volumeUsd double, tradingPairs string, socket boolean, "
    "exchangeUrl string, updated bigint"
)
LOG_SCHEMA = "batch_id bigint, folder string, invalid_envelopes bigint"


def _latest(records: DataFrame) -> DataFrame:
    fields = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "response_id", "requested_at")]
    latest = records.groupBy("id").agg(F.max(F.struct("requested_at", "response_id", "pos", *fields)).alias("r"))
    return latest.select("id", "r.response_id", "r.requested_at", *[f"r.{c}" for c in fields])


def latest_records(responses: DataFrame) -> DataFrame:
    """The latest record per exchange id."""
    return _latest(api.typed_records(api.records_of(api.with_envelopes(responses))))


def merge_batch(target: str):
    """The micro-batch sink: merge the batch's records with the snapshot before it.

    The new snapshot goes to a folder of its own. Only when it is complete, a
    line in the commit log names it, together with the batch's count of invalid
    bodies. A batch that is replayed after a stop starts from the same earlier
    snapshot, so neither a half-written folder nor a second run changes the result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation()
        counted = api.with_envelopes(batch).observe(seen, api.invalid_envelope_count().alias("invalid_envelopes"))
        records = api.typed_records(api.records_of(counted)).select(*SNAPSHOT_COLUMNS, "pos")
        before = read_snapshot(spark, target, before=batch_id).withColumn("pos", F.lit(None).cast("int"))
        folder = f"{target}/snapshots/batch-{batch_id:012d}-{run_id()}"
        _latest(records.unionByName(before)).select(*SNAPSHOT_COLUMNS).write.parquet(folder)
        log = spark.createDataFrame([(batch_id, folder, seen.get["invalid_envelopes"])], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{target}/log")

    return write


def start_latest(
    spark: SparkSession,
    landing: str,
    schema: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the latest-record snapshot of responses landing under ``landing``."""
    # An empty append creates the log on first use and changes nothing later.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(f"{target}/log")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(merge_batch(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log")


def read_snapshot(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The newest complete snapshot under ``target``, or the newest of the batches before a given one."""
    log = _log(spark, target)
    log = log if before is None else log.where(F.col("batch_id") < before)
    newest = log.agg(F.max(F.struct("batch_id", "folder")).alias("newest")).first()["newest"]
    if newest is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(newest["folder"])


def process_available(
    spark: SparkSession, landing: str, schema: str, target: str, checkpoint: str, files_per_batch: int = 100
) -> dict:
    """Process every landed response, resuming from the checkpoint.

    Returns the count of invalid bodies since the stream first started.
    """
    query = start_latest(spark, landing, schema, target, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    each = _log(spark, target).groupBy("batch_id").agg(F.max("invalid_envelopes").alias("n"))
    return {"invalid_envelopes": each.agg(F.sum("n")).first()[0] or 0}
