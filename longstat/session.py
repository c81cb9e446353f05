"""Session helpers: where jobs keep their working files.

Jobs that must cut lineage or keep restartable state (streaming checkpoints,
staged outputs) write under the cluster's shared checkpoint folder, read from
the session (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``),
else under the session's warehouse folder.  A machine-local temporary folder
would not survive an executor loss.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # the session's warehouse is the other location a cluster shares
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder every executor can reach"
            )
        log.warning("spark.checkpoint.dir is unset; staging under %s", warehouse)
        root = warehouse.rstrip("/") + "/_staging"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame that is read more than once under the checkpoint root, and read it back."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_counted(frame: DataFrame, path: str) -> int:
    """Write a frame in place of what the path held; returns its number of rows, counted meanwhile."""
    written = Observation()
    frame.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return written.get["rows"]


@contextmanager
def small_batches(spark: SparkSession, rows: int = 16) -> Iterator[None]:
    """What runs meanwhile reads Parquet files a few rows at a time, so that a task holds few large rows at once."""
    with _setting(spark, "spark.sql.parquet.columnarReaderBatchSize", rows):
        yield


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in one partition per core at most, each of which costs files in every batch."""
    name = "spark.sql.shuffle.partitions"
    with _setting(spark, name, min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism)):
        yield


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)
