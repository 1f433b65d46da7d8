"""Restartable and incremental archive consolidation with an append-only commit log.

Output rows of every attempt go to ``<table>/data/attempt=<id>``; an attempt
counts only once the commit log (``<table>/_commits``) records it, which
happens after its data write has committed. A stop at any point therefore
leaves at most an uncommitted attempt, which readers ignore and a restart
redoes under a new id. Nothing is deleted or overwritten.

* :func:`resume_consolidation` commits archives in groups; a restart skips
  archives already committed.
* :func:`incremental_ingest` sees the raw area as it is now, consolidates only
  folders whose chosen archive is new or changed, and the newest commit per
  folder replaces that folder's earlier rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ledger
from ..plans import etl
from ..sources import archives

DATA_SCHEMA = (
    "reg_ans string, cnpj string, razao_social string, uf string, modalidade string, trimestre string, "
    "ano int, valor_despesa decimal(18,2), descricao string, folder string, archive_path string, attempt string"
)
LOG_SCHEMA = (
    "folder string, archive_path string, modified_at timestamp, length bigint, attempt string, committed_at timestamp"
)


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def _data_path(table: str) -> str:
    return f"{table.rstrip('/')}/data"


def commits(spark: SparkSession, table: str) -> DataFrame:
    """All commit records of ``table`` (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(table))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _consolidate_group(raw_zone: DataFrame, group: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Consolidated rows of the archives in ``group`` (folder, archive_path, ano, trimestre)."""
    n = max(group.count(), 1)
    parsed = archives.unpack_archives(archives.with_content(group, raw_zone, partitions=n))
    records = archives.landed_records(parsed, extra=("folder",))
    enriched = etl.consolidate_records(records, registry_df, keep=("folder", "archive_path"))
    return enriched.select(*ledger.CONSOLIDATED_COLUMNS, "folder", "archive_path")


def _commit(spark: SparkSession, table: str, group: DataFrame, attempt: str) -> None:
    now = _dt.datetime.now(_dt.timezone.utc)
    entries = group.select("folder", "archive_path", "modified_at", "length").withColumn(
        "attempt", F.lit(attempt)).withColumn("committed_at", F.lit(now).cast("timestamp"))
    entries.coalesce(1).write.mode("append").parquet(_log_path(table))


def _write_attempt(rows: DataFrame, table: str, attempt: str) -> None:
    rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(_data_path(table))


def _chosen_with_stats(raw_zone: DataFrame) -> DataFrame:
    chosen = archives.select_archives(raw_zone)
    stats = raw_zone.select(F.col("path").alias("archive_path"), "modified_at", "length")
    return chosen.join(stats, "archive_path")


def resume_consolidation(raw_zone: DataFrame, registry_df: DataFrame, table: str,
                         archives_per_commit: int = 4, max_commits: int | None = None) -> DataFrame:
    """Consolidate every chosen archive into ``table`` exactly once, resumably.

    Archives already recorded as complete are skipped. Each group of
    ``archives_per_commit`` archives is written and then committed atomically
    (one log file). ``max_commits`` stops early, as an interrupted run would.
    Returns the committed table.
    """
    spark = raw_zone.sparkSession
    chosen = _chosen_with_stats(raw_zone)
    done = commits(spark, table).select("archive_path")
    pending = chosen.join(done, "archive_path", "left_anti")
    # Archive paths only (one short row per archive), to cut the work into commits.
    paths = [r["archive_path"] for r in pending.select("archive_path").orderBy("archive_path").collect()]
    made = 0
    for start in range(0, len(paths), archives_per_commit):
        if max_commits is not None and made >= max_commits:
            break
        group = chosen.filter(F.col("archive_path").isin(paths[start:start + archives_per_commit]))
        attempt = uuid.uuid4().hex
        _write_attempt(_consolidate_group(raw_zone, group, registry_df), table, attempt)
        _commit(spark, table, group, attempt)
        made += 1
    return committed_rows(spark, table)


def _attempt_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every written attempt's rows, committed or not (empty before the first write)."""
    try:
        return spark.read.schema(DATA_SCHEMA).parquet(_data_path(table))
    except AnalysisException:
        return spark.createDataFrame([], DATA_SCHEMA)


def committed_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the first committed attempt of every archive."""
    first = commits(spark, table).groupBy("archive_path").agg(F.min_by("attempt", "committed_at").alias("attempt"))
    data = _attempt_rows(spark, table)
    return data.join(first, ["archive_path", "attempt"], "left_semi").select(*ledger.CONSOLIDATED_COLUMNS)


def incremental_ingest(raw_zone_now: DataFrame, registry_df: DataFrame, table: str) -> DataFrame:
    """One periodic run: consolidate only new or changed chosen archives.

    A folder's chosen archive is the smallest ZIP path seen so far; when it
    differs from the folder's last commit (new path, or same path with a new
    modification time or length) the folder is consolidated again and its new
    commit replaces the earlier rows. Archives ingested unchanged are not read.
    Returns the table after this run.
    """
    spark = raw_zone_now.sparkSession
    chosen = _chosen_with_stats(raw_zone_now)
    last = commits(spark, table).groupBy("folder").agg(
        F.max_by(F.struct("archive_path", "modified_at", "length"), "committed_at").alias("c")
    ).select("folder", "c.archive_path", "c.modified_at", "c.length")
    todo = chosen.join(last, ["folder", "archive_path", "modified_at", "length"], "left_anti")
    todo = etl.durable(todo)
    if not todo.isEmpty():
        attempt = uuid.uuid4().hex
        _write_attempt(_consolidate_group(raw_zone_now, todo, registry_df), table, attempt)
        _commit(spark, table, todo, attempt)
    return current_rows(spark, table)


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows of each folder's latest commit."""
    latest = commits(spark, table).groupBy("folder").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    data = _attempt_rows(spark, table)
    return data.join(latest, ["folder", "attempt"], "left_semi").select(*ledger.CONSOLIDATED_COLUMNS)
