"""Tables kept in a folder, whose parts are replaced by new versions in one step.

Rows lie in ``<folder>/data``, split by the run that wrote them and by part (a
quarter, for instance). The log ``<folder>/_commits`` says which run's rows each
part holds now; a run counts once its line is there. A stop at any point leaves
the old table whole, parts that a run does not touch are neither read nor
written, and nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "part string, run string, version long"


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG).parquet(f"{folder}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], _LOG)


def part_of(value: Column | None = None) -> Column:
    """The part that rows with ``value`` belong to (null is one of its own); without a value, the only part."""
    return F.lit("all") if value is None else F.coalesce(F.concat(F.lit("="), value), F.lit("null"))


def exists(spark: SparkSession, folder: str) -> bool:
    return not _commits(spark, folder).isEmpty()


def read(spark: SparkSession, folder: str, schema: str, parts: DataFrame | None = None) -> DataFrame:
    """The table as last committed (or only the ``part`` values in ``parts``), with columns as in ``schema``."""
    now = _commits(spark, folder).groupBy("part").agg(F.max_by("run", "version").alias("run"))
    if parts is not None:
        now = now.join(parts, "part", "left_semi")
    empty = spark.createDataFrame([], schema)
    try:
        rows = spark.read.schema(f"{schema}, run string, part string").parquet(f"{folder}/data")
    except AnalysisException:
        return empty
    # One row per part, so the scan is pruned to the folders in force.
    return rows.join(F.broadcast(now), ["run", "part"], "left_semi").select(*empty.columns)


def replace_parts(rows: DataFrame, part: Column, folder: str, parts: DataFrame | None = None) -> None:
    """Make ``rows`` the whole content of the parts they belong to.

    ``parts`` (column ``part``) also names parts that may be left without rows.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    version = (_commits(spark, folder).agg(F.max("version")).first()[0] or 0) + 1
    rows.withColumn("run", F.lit(run)).withColumn("part", part).write.mode("append").partitionBy(
        "run", "part").parquet(f"{folder}/data")
    if parts is None:
        parts = spark.read.schema("run string, part string").parquet(f"{folder}/data").filter(F.col("run") == run)
    parts.select("part").distinct().select("part", F.lit(run).alias("run"), F.lit(version).cast("long").alias("version")) \
        .coalesce(1).write.mode("append").parquet(f"{folder}/_commits")
