"""Stage CSV round trip, star-schema load, late-filing merge and dimension upsert.

Ledger and registry rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from pyspark.sql import functions as F

from balancete.operators import ledger, registry, reports
from balancete.plans import etl, warehouse
from balancete.sources import stage_csv
from inputs import ledger_df


def _registry(spark):
    return spark.createDataFrame(
        [("1", "111", "ALFA; \"X\"", "SP", "Coop"), ("2", None, "", "RJ", "Auto"), ("3", "333", "GAMA\nLTDA", None, None)],
        "reg_ans string, cnpj string, razao_social string, uf string, modalidade string")


LINES = [
    ("2025_1T2025", "001", "EVENTOS", "10,00"),
    ("2025_1T2025", "2", "SINISTRO", "-12,5"),
    ("2025_1T2025", "3", "EVENTOS", "abc"),
    ("2025_2T2025", "9", "EVENTOS", "1.000,00"),
    ("2025_2T2025", None, "EVENTOS", "7"),
    ("2025_2T2025", "1", "EVENTOS", "7"),
]


def test_stage_csv_round_trip(spark, scratch_dir):
    enriched = etl.consolidate_lines(ledger_df(spark, LINES), _registry(spark), materialized=False)
    path = stage_csv.export_stage_csv(enriched, scratch_dir + "/stage")
    assert stage_csv.latest_version(spark, scratch_dir + "/stage") == path
    text = stage_csv.read_stage_text(spark, path)
    assert text.count() == 6
    rows = {r.REG_ANS: r for r in text.collect()}
    assert rows["9"].CNPJ == "N/A" and rows["9"].RAZAO_SOCIAL == "N/A" and rows["9"].UF == "ND"
    assert rows["2"].VALOR_DESPESA == "-12.50" and rows["2"].RAZAO_SOCIAL == ""
    assert rows["3"].VALOR_DESPESA == "0.00"
    raw = "".join(r.value + "\n" for r in spark.read.text(path).collect())
    assert raw.startswith("REG_ANS;CNPJ;RAZAO_SOCIAL;UF;MODALIDADE;TRIMESTRE;ANO;VALOR_DESPESA;DESCRICAO")
    assert '"ALFA; ""X"""' in raw
    typed = stage_csv.read_stage_typed(spark, path)
    written = ledger.consolidated_view(enriched).withColumn(
        "razao_social", F.nullif("razao_social", F.lit("")))
    assert Counter(map(tuple, typed.collect())) == Counter(map(tuple, written.collect()))


def test_stage_csv_empty_has_header(spark, scratch_dir):
    enriched = etl.consolidate_lines(ledger_df(spark, LINES).limit(0), _registry(spark), materialized=False)
    path = stage_csv.export_stage_csv(enriched, scratch_dir + "/stage")
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["REG_ANS;CNPJ;RAZAO_SOCIAL;UF;MODALIDADE;TRIMESTRE;ANO;VALOR_DESPESA;DESCRICAO"]


def test_load_star_schema_is_idempotent(spark, scratch_dir):
    enriched = etl.consolidate_lines(ledger_df(spark, LINES), _registry(spark), materialized=False)
    dim, facts = ledger.dimension_rows(enriched), ledger.fact_rows(enriched)
    stats = reports.expense_stats(ledger.consolidated_view(enriched))
    db = "wh_" + uuid.uuid4().hex[:8]
    first = {r.table_name: r.rows for r in warehouse.load_star_schema(dim, facts, stats, db, scratch_dir + "/wh").collect()}
    second = {r.table_name: r.rows for r in warehouse.load_star_schema(dim, facts, stats, db, scratch_dir + "/wh").collect()}
    assert first == second == {"operadoras": 5, "despesas": 6, "despesas_agregadas": 1}
    assert spark.table(f"{db}.despesas").count() == 6
    assert spark.table(f"{db}.operadoras").select("reg_ans").distinct().count() == 5


def test_merge_late_filings(spark, scratch_dir):
    base = spark.createDataFrame(
        [("1", "1T2025", 2025, 10, "a"), ("1", "2T2025", 2025, 20, "b"), ("2", "1T2025", 2025, 30, "c"),
         (None, "1T2025", 2025, 40, "d")],
        "reg_ans string, trimestre string, ano int, valor_despesa int, descricao string",
    ).withColumn("valor_despesa", F.col("valor_despesa").cast("decimal(18,2)"))
    late = spark.createDataFrame(
        [("1", "1T2025", 2025, 11, "a2"), ("1", "1T2025", 2025, 12, "a3"), (None, "1T2025", 2025, 41, "d2"),
         ("3", "3T2025", 2025, 50, "e")],
        "reg_ans string, trimestre string, ano int, valor_despesa int, descricao string",
    ).withColumn("valor_despesa", F.col("valor_despesa").cast("decimal(18,2)"))
    folder = scratch_dir + "/facts"
    warehouse.store_facts(folder, base)
    warehouse.merge_late_filings(folder, late)
    once = Counter(tuple(r) for r in warehouse.read_facts(spark, folder).collect())
    # A run that stops before its commit leaves rows that nobody reads.
    late.withColumn("run", F.lit("stopped")).withColumn("part", F.lit("=1T2025")).write.mode("append").partitionBy(
        "run", "part").parquet(folder + "/data")
    assert Counter(tuple(r) for r in warehouse.read_facts(spark, folder).collect()) == once
    warehouse.merge_late_filings(folder, late)
    twice = Counter(tuple(r) for r in warehouse.read_facts(spark, folder).collect())
    assert once == twice
    assert sorted((r[0] or "", r[1], int(r[3])) for r in once) == sorted([
        ("1", "1T2025", 11), ("1", "1T2025", 12), ("", "1T2025", 41), ("1", "2T2025", 20),
        ("2", "1T2025", 30), ("3", "3T2025", 50)])


def test_upsert_registry_dimension(spark, scratch_dir):
    prev = spark.createDataFrame([("1", "a", "A", "SP", "x"), ("2", "b", "B", "RJ", "y")],
                                 "reg_ans string, cnpj string, razao_social string, uf string, modalidade string")
    cur = spark.createDataFrame([("2", "b2", "B2", None, "y"), ("3", "c", "C", "BA", "z")], prev.schema)
    folder = scratch_dir + "/dim"
    warehouse.store_dimension(folder, prev)
    warehouse.upsert_registry_dimension(folder, cur)
    got = {r.reg_ans: tuple(r) for r in warehouse.read_dimension(spark, folder).collect()}
    assert got == {"1": ("1", "a", "A", "SP", "x", False), "2": ("2", "b2", "B2", None, "y", True),
                   "3": ("3", "c", "C", "BA", "z", True)}
    warehouse.upsert_registry_dimension(folder, prev)  # the stored table goes on from the run before
    assert {r.reg_ans: r.active for r in warehouse.read_dimension(spark, folder).collect()} == {"1": True, "2": True, "3": False}
    diff = {r.reg_ans: r.change for r in registry.snapshot_diff(prev, cur).collect()}
    assert diff == {"1": "removed", "2": "changed", "3": "added"}
