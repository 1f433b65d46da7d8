"""Exactly-once streaming, resumable consolidation and incremental ingestion.

Ledger rows and archives are invented for the test.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from balancete.operators import ledger
from balancete.plans import etl
from balancete.sources import archives, tables
from balancete.streaming import incremental, ledger_stream
from inputs import ledger_df, raw_df, zip_bytes

REGISTRY_SCHEMA = "reg_ans string, cnpj string, razao_social string, uf string, modalidade string"
HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def _registry(spark):
    return etl.durable(spark.createDataFrame([("1", "11", "A", "SP", "x"), ("2", "22", "B", "RJ", "y")], REGISTRY_SCHEMA))


def _batch(spark, n, quarter):
    rows = [(f"2025_{quarter}", str(i % 3), "EVENTOS" if i % 2 else "RECEITAS", f"{i},00") for i in range(n)]
    rows.append((f"2025_{quarter}", "1", "EVENTOS", "5,00"))
    rows.append((f"2025_{quarter}", "1", "EVENTOS", "5,00"))  # an identical repeat is kept
    return ledger_df(spark, rows)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _land(df, folder, name):
    """Write ``df`` as one Parquet file ``folder/name`` (a landed file)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(df.toPandas(), preserve_index=False), os.path.join(folder, name))


def test_stream_lines_exactly_once_across_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    reg = _registry(spark)
    first, second = _batch(spark, 20, "1T2025"), _batch(spark, 15, "2T2025")
    _land(first, src, "ledger_lines-1.parquet")
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")

    def run():
        lines = tables.read_table_stream(spark, src, "ledger_lines", 1, schema=first.schema)
        ledger_stream.consolidate_stream(lines, reg, sink, ckpt).awaitTermination()

    run()
    run()  # a restart with nothing new adds nothing
    _land(second, src, "ledger_lines-2.parquet")
    run()
    got = _rows(spark.read.parquet(sink))
    want = _rows(ledger.consolidated_view(etl.consolidate_lines(first.unionByName(second), reg)))
    assert got == want


def test_stream_period_totals(spark, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    reg = _registry(spark)
    first, second = _batch(spark, 20, "1T2025"), _batch(spark, 15, "1T2025")
    _land(first, src, "ledger_lines-1.parquet")
    updates, ckpt = os.path.join(scratch_dir, "updates"), os.path.join(scratch_dir, "ckpt")

    def run():
        lines = tables.read_table_stream(spark, src, "ledger_lines", 1, schema=first.schema)
        ledger_stream.period_totals_stream(lines, reg, updates, ckpt).awaitTermination()

    run()
    _land(second, src, "ledger_lines-2.parquet")
    run()
    got = _rows(ledger_stream.latest_totals(spark, updates))
    from balancete.operators import reports

    facts = ledger.fact_rows(etl.consolidate_lines(first.unionByName(second), reg))
    assert got == _rows(reports.entity_period_totals(facts))


def _archive(rows):
    return zip_bytes({"l.csv": (HEADER + "\n" + "\n".join(rows) + "\n").encode()})


def _raw_files():
    return {
        "raw/b/2025_1T2025/1T2025.zip": _archive(["x;1;4;EVENTOS;0;10,00", "x;2;4;EVENTOS;0;20,00"]),
        "raw/b/2025_2T2025/2T2025.zip": _archive(["x;1;4;SINISTROS;0;30,00"]),
        "raw/b/2025_3T2025/3T2025.zip": _archive(["x;2;4;EVENTOS;0;40,00", "x;9;4;OUTROS;0;1,00"]),
        "raw/b/2025_4T2025/4T2025.zip": b"not a zip",
    }


def _expected(spark, raw, reg):
    recs = archives.landed_records(etl.unpack_chosen_archives(raw))
    return _rows(ledger.consolidated_view(etl.consolidate_records(recs, reg)))


def test_resume_after_interruption(spark, scratch_dir):
    raw = raw_df(spark, _raw_files())
    reg = _registry(spark)
    table = os.path.join(scratch_dir, "table")
    partial = incremental.resume_consolidation(raw, reg, table, archives_per_commit=1, max_commits=2)
    assert len(_rows(partial)) > 0
    # An attempt that died after writing data but before committing is ignored.
    junk = spark.createDataFrame([("1", "2025_1T2025", "raw/b/2025_1T2025/1T2025.zip")], "reg_ans string, folder string, archive_path string")
    junk.withColumn("attempt", F.lit("dead")).write.mode("append").partitionBy("attempt").parquet(table + "/data")
    final = incremental.resume_consolidation(raw, reg, table, archives_per_commit=1)
    assert _rows(final) == _expected(spark, raw, reg)
    again = incremental.resume_consolidation(raw, reg, table, archives_per_commit=1)
    assert _rows(again) == _expected(spark, raw, reg)


def test_incremental_ingest_any_arrival_order(spark, scratch_dir):
    files = _raw_files()
    files["raw/b/2025_1T2025/0_smaller.zip"] = _archive(["x;1;4;EVENTOS;0;99,00"])
    reg = _registry(spark)
    full = raw_df(spark, files)
    table = os.path.join(scratch_dir, "table")
    names = sorted(files, reverse=True)
    for i in range(1, len(names) + 1):
        seen = raw_df(spark, {n: files[n] for n in names[:i]})
        result = incremental.incremental_ingest(seen, reg, table)
    assert _rows(result) == _expected(spark, full, reg)
    commits_before = incremental.commits(spark, table).count()
    incremental.incremental_ingest(full, reg, table)
    assert incremental.commits(spark, table).count() == commits_before  # nothing re-read
