"""Structured Streaming over landed ledger lines and the raw download area.

* :func:`consolidate_stream` appends consolidated claim rows to a Parquet file
  sink. The sink's own commit log plus the query checkpoint give exactly-once
  output across stops and restarts.
* :func:`period_totals_stream` keeps running totals per operator and quarter in
  the state store (no watermark: a line landing long after its quarter still
  updates it; state is bounded by operators x quarters) and appends each
  micro-batch's updated totals, tagged with the batch id, to an update log.
  Readers take each key's latest update, so a replayed batch is harmless.
* :func:`archive_stream` consolidates every new ZIP file in the raw area once,
  writing consolidated rows and quarantine rows through one file sink.

All three take a static registry (fixed for the run), broadcast after its size
is checked, and return the started ``StreamingQuery``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import ledger
from ..plans import etl
from ..sources import archives


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, partition_by=()) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def consolidate_stream(lines: DataFrame, registry_df: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Consolidate streaming ledger lines into the fact sink, each line exactly once."""
    enriched = etl.consolidate_lines(lines, registry_df)
    return _start(ledger.consolidated_view(enriched), sink, checkpoint, available_now)


def period_totals_stream(lines: DataFrame, registry_df: DataFrame, updates: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running total and line count per (reg_ans, trimestre), appended as an update log."""
    facts = ledger.fact_rows(etl.consolidate_lines(lines, registry_df))
    totals = facts.groupBy("reg_ans", "trimestre").agg(
        F.sum("valor_despesa").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("lines"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(updates)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_updates)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, updates: str) -> DataFrame:
    """The keyed totals table: each (reg_ans, trimestre)'s most recent update."""
    log = spark.read.parquet(updates)
    latest = F.max_by(F.struct("total", "lines"), "batch_id").alias("v")
    return log.groupBy("reg_ans", "trimestre").agg(latest).select("reg_ans", "trimestre", "v.total", "v.lines")


def archive_stream(raw_files: DataFrame, registry_df: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Consolidate every arriving ZIP-named file once; rejects share the sink (``kind='reject'``)."""
    zips = raw_files.select(F.col("path").alias("archive_path"), "content").filter(
        F.lower(F.element_at(F.split("archive_path", "/"), -1)).endswith(".zip"))
    parsed = archives.unpack_archives(archives.with_folder_period(zips))
    reason = archives.reject_reason(parsed)
    keep = parsed.filter(archives.is_landed(parsed) | reason.isNotNull()).withColumn("reason", reason)
    cleaned = ledger.clean_records(keep, keep=("archive_path", "member", "reason", "kind"))
    claims = cleaned.filter(F.col("is_claim") | F.col("reason").isNotNull()).select(
        F.col("reg_key").alias("reg_ans"), "trimestre", "ano", F.col("valor").alias("valor_despesa"),
        "descricao", "archive_path", "member", "reason")
    enriched = ledger.enrich_with_registry(claims, etl.lookup_side(registry_df, materialize=False))
    out = enriched.select(
        F.when(F.col("reason").isNull(), F.lit("row")).otherwise(F.lit("reject")).alias("kind"),
        *ledger.CONSOLIDATED_COLUMNS, "archive_path", "member", "reason")
    return _start(out, sink, checkpoint, available_now, partition_by=("kind",))


def archive_stream_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Consolidated rows written by :func:`archive_stream`."""
    return spark.read.parquet(sink).filter(F.col("kind") == "row").select(*ledger.CONSOLIDATED_COLUMNS)


def archive_stream_rejects(spark: SparkSession, sink: str) -> DataFrame:
    """Quarantine rows written by :func:`archive_stream`."""
    return spark.read.parquet(sink).filter(F.col("kind") == "reject").select("archive_path", "member", "reason")
