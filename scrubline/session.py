"""Session-level helpers: where tables live and how jobs name their outputs.

Jobs never pick machine-local folders. Tables are written under the session's
warehouse (``spark.sql.warehouse.dir``, or ``spark.scrubline.tables.dir`` when
set), checkpoints under the folder named by ``spark.checkpoint.dir``. On a
cluster both settings point at shared storage; tests set them to scratch
folders.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

TABLES_DIR_KEY = "spark.scrubline.tables.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def tables_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs of this library."""
    explicit = spark.conf.get(TABLES_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "scrubline")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or one already set on the context). Only
    when neither is set does it fall back to a folder under the tables root,
    and it registers that folder with the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    folder = configured or _join(tables_dir(spark), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_id() -> str:
    """A short unique id for one run of a job."""
    return uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder path, unique to this run of ``job``, under the tables root."""
    return _join(tables_dir(spark), job, f"run-{run_id()}")


def stream_checkpoint_folder(spark: SparkSession, job: str, key: str) -> str:
    """Checkpoint folder of one streaming query, under the shared checkpoint folder."""
    return _join(checkpoint_dir(spark), "streams", job, key)


def run_database(spark: SparkSession, job: str) -> str:
    """Create a catalog database owned by one run of ``job`` and return its name.

    Every table the run writes is a managed table of this database, located in
    a fresh folder under the tables root, so a run never touches tables of
    another run.
    """
    name = re.sub(r"[^a-z0-9_]", "_", f"{job}_{run_id()}".lower())
    location = _join(tables_dir(spark), "databases", name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
