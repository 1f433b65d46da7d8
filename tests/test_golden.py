"""A hand-computed case through registry, consolidation, statistics and the three reports.

The registry and ledger rows are invented for the test; expected values were
worked out by hand from the rules.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.operators import ledger, reports
from balancete.plans import etl
from inputs import REGISTRY_PAGE, ledger_df, pages_df, registry_df

REGISTRY_CSV = (
    "Data_Registro_ANS;Registro_Operadora;CNPJ;Razao_Social;Modalidade;UF\r\n"
    "2001-01-01;000101;11.222.333/0001-81;ALFA;Cooperativa;SP\r\n"
    "2001-01-01;000202;00000000000191;BETA ANTIGA;Autogestão;MG\r\n"
    "2002-01-01;202;00000000000191;BETA;Autogestão;RJ\r\n"
    "2001-01-01;000303;11222333000180;GAMA;Odontologia;SP\r\n"
    "2001-01-01;000404;11444777000161;DELTA;Filantropia;\r\n"
    "2001-01-01;000505;;EPSILON;Cooperativa;BA\r\n"
).encode("latin-1")

LEDGER = [
    ("2025_1T2025", "000101", "Eventos conhecidos", "1.500,00"),
    ("2025_1T2025", "101", "SINISTROS A LIQUIDAR", "500,00"),
    ("2025_1T2025", "101", "RECEITAS", "9.999,00"),
    ("2025_1T2025", "202", "EVENTOS", "4.000,00"),
    ("2025_1T2025", "303", "EVENTOS", "1.000,00"),
    ("2025_1T2025", "999", "EVENTOS", "2.000,00"),
    ("2025_2T2025", "101", "EVENTOS", "1.000,00"),
    ("2025_2T2025", "202", "EVENTOS", "5.000,00"),
    ("2025_2T2025", "404", "EVENTOS", "300,00"),
    ("2025_2T2025", "505", "EVENTOS", "700,00"),
    ("2025_3T2025", "101", "EVENTOS", "3.000,00"),
    ("2025_3T2025", "202", "EVENTOS", "3.000,00"),
    ("2025_3T2025", "303", "EVENTOS", "2.000,00"),
    ("2025_3T2025", "999", "EVENTOS", "8.000,00"),
]


@pytest.fixture(scope="module")
def golden(spark):
    pages = pages_df(spark, {REGISTRY_PAGE: ["../", "Metadados.csv", "cadastro.CSV", "outro.csv"]})
    files = registry_df(spark, {
        REGISTRY_PAGE + "cadastro.CSV": REGISTRY_CSV,
        REGISTRY_PAGE + "outro.csv": b"x;y\n1;2\n",
    })
    build = etl.build_registry(pages, files)
    enriched = etl.consolidate_lines(ledger_df(spark, LEDGER), build.registry)
    facts, dim = ledger.fact_rows(enriched), ledger.dimension_rows(enriched)
    return build, enriched, facts, dim


def test_registry(golden):
    build, *_ = golden
    assert build.rows == 5
    rows = {r.reg_ans: r for r in build.registry.collect()}
    assert rows["202"].razao_social == "BETA" and rows["202"].uf == "RJ"
    assert rows["101"].cnpj == "11222333000181"
    assert rows["404"].uf is None
    assert rows["505"].cnpj is None
    roles = {r.role: r.header for r in build.roles.collect()}
    assert roles == {"key": "REGISTRO_OPERADORA", "tax_id": "CNPJ", "name": "RAZAO_SOCIAL",
                     "state": "UF", "category": "MODALIDADE"}


def test_consolidation_counts(golden):
    _, enriched, _, dim = golden
    audit = reports.match_audit(enriched).first()
    assert (audit.unmatched_rows, audit.total_rows) == (2, 13)
    assert dim.count() == 6
    unmatched = dim.filter(F.col("reg_ans") == "999").first()
    assert (unmatched.cnpj, unmatched.razao_social, unmatched.uf, unmatched.modalidade) == (None, None, "ND", "ND")


def test_expense_stats(golden):
    _, enriched, _, _ = golden
    got = [tuple(r) for r in reports.expense_stats(ledger.consolidated_view(enriched)).collect()]
    assert got == [
        ("BETA", "RJ", Decimal("12000.00"), 4000.0, 1000.0, 3),
        ("ALFA", "SP", Decimal("6000.00"), 1500.0, 1080.12, 4),
        ("GAMA", "SP", Decimal("3000.00"), 1500.0, 707.11, 2),
        ("EPSILON", "BA", Decimal("700.00"), 700.0, 0.0, 1),
    ]


def test_top_growth(golden):
    *_, facts, dim = golden
    got = [tuple(r) for r in reports.top_growth(facts, dim).collect()]
    assert got == [
        (None, Decimal("2000.00"), Decimal("8000.00"), 300.0),
        ("ALFA", Decimal("2000.00"), Decimal("3000.00"), 50.0),
        ("BETA", Decimal("4000.00"), Decimal("3000.00"), -25.0),
    ]


def test_top_regions(golden):
    *_, facts, dim = golden
    got = [tuple(r) for r in reports.top_regions(facts, dim).collect()]
    assert got == [
        ("RJ", Decimal("12000.00"), 4000.0, 12000.0),
        ("SP", Decimal("9000.00"), 1500.0, 4500.0),
        ("BA", Decimal("700.00"), 700.0, 700.0),
    ]


def test_count_above_average(golden):
    *_, facts, _ = golden
    assert reports.count_above_average(facts).first()[0] == 1
    means = {r.trimestre: r.mean_total for r in reports.period_means(reports.entity_period_totals(facts)).collect()}
    assert means == {"1T2025": 2250.0, "2T2025": 1750.0, "3T2025": 4000.0}


def test_count_above_average_edge_cases(spark):
    empty = spark.createDataFrame([], "reg_ans string, trimestre string, ano int, valor_despesa decimal(18,2), descricao string")
    assert reports.count_above_average(empty).first()[0] == 0
    equal = spark.createDataFrame(
        [(k, q, 2025, Decimal("10.00"), "EVENTOS") for k in ("1", "2") for q in ("1T2025", "2T2025")],
        empty.schema)
    assert reports.count_above_average(equal).first()[0] == 0


def test_lookup_preserves_rows_and_ignores_registry(golden, spark):
    """The lookup never drops or multiplies lines; (key, period, value) do not depend on the registry."""
    build, enriched, *_ = golden
    lines = ledger_df(spark, LEDGER)
    empty_registry = build.registry.limit(0)
    without = etl.consolidate_lines(lines, empty_registry, materialized=False)
    cols = ["reg_ans", "trimestre", "valor_despesa"]
    assert sorted(map(tuple, enriched.select(cols).collect()), key=str) == \
        sorted(map(tuple, without.select(cols).collect()), key=str)
    audit = reports.match_audit(without).first()
    assert audit.unmatched_rows == audit.total_rows == 13


def test_results_do_not_depend_on_partitioning(golden, spark):
    build, *_ = golden
    lines = ledger_df(spark, LEDGER)
    a = reports.expense_stats(ledger.consolidated_view(etl.consolidate_lines(lines.repartition(1), build.registry)))
    b = reports.expense_stats(ledger.consolidated_view(etl.consolidate_lines(lines.repartition(7), build.registry)))
    assert a.collect() == b.collect()
