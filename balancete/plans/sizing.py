"""Size checks before broadcasting, and where jobs keep their durable output.

A broadcast is only safe for a side whose size is known. ``lookup_side``
materialises the small side once in the session's checkpoint folder (which
also cuts its lineage and survives executor loss), measures it, and returns a
broadcast hint only when it is under both limits; otherwise the join stays a
shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Upper bounds for broadcasting a lookup table to every task.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local
    session without it gets a fresh private folder (as in tests).
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="balancete-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/balancete/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder (reliable, lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes (UTF-8 length of string columns plus 16 per row), in one pass."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    size_expr = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in text_cols), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(size_expr + 16).alias("bytes")).first()
    return int(stats["rows"]), int(stats["bytes"] or 0)


def lookup_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES,
                materialize: bool = True, size: tuple[int, int] | None = None) -> DataFrame:
    """Materialise a lookup table and mark it for broadcast when provably small.

    Size is measured, not estimated (see :func:`measure`); pass ``size`` when it
    was already measured on this very frame. Pass ``materialize=False`` for a
    frame that is already checkpointed.
    """
    stored = durable(df) if materialize else df
    rows, size = size if size is not None else measure(stored)
    if rows <= max_rows and size <= max_bytes:
        log.info("broadcasting lookup table: %d rows, ~%d bytes", rows, size)
        return F.broadcast(stored)
    log.info("lookup table too large to broadcast (%d rows, ~%d bytes); using a shuffle join", rows, size)
    return stored


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over more tasks when a scan yields fewer splits than cores.

    A Parquet file is split only at row-group boundaries, so one large row
    group becomes one task and every per-row expression runs on one core.
    When the planned partition count is below ``min_partitions`` (default: the
    session's parallelism) the rows are spread round-robin; inputs that already
    arrive in many splits are returned unchanged, so large inputs are never
    shuffled by this.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def task_by_size(size: Column, name: Column, tasks: int) -> Column:
    """Which of ``tasks`` reads a file, so that all get about the same number of bytes.

    Largest first, files are dealt in turns that go forth and back. Meant for a
    listing of files (names and sizes), with ``repartitionById`` on the result.
    """
    place = F.row_number().over(Window.orderBy(size.desc(), name)) - 1
    at = place % tasks
    return F.when(F.floor(place / tasks) % 2 == 0, at).otherwise(tasks - 1 - at).cast("int")
