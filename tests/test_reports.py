"""Reports and audits on a few consolidated lines whose results were worked out by hand.

All operators and amounts are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from balancete.operators import registry, reports
from balancete.plans import jobs

SCHEMA = ("reg_ans string, cnpj string, razao_social string, uf string, modalidade string, trimestre string, "
          "ano string, valor_despesa decimal(18,2), descricao string, matched boolean")
OPERATORS = {"1": ("11222333000181", "ALFA", "SP", "Cooperativa"), "2": ("00000000000191", "BETA", "SP", "Autogestão"),
             "3": ("11222333000180", "ALFA", "SP", "Cooperativa"), "9": (None, None, "ND", "ND"), None: (None, None, "ND", "ND")}
AMOUNTS = [("1", "1T2025", 1000), ("1", "1T2025", 1000), ("1", "2T2025", 3000), ("1", "3T2025", 5000),
           ("2", "1T2025", 4000), ("2", "3T2025", 5000), ("3", "3T2025", 10), ("9", "1T2025", 7), ("9", "2T2025", -7),
           ("9", None, 1), (None, "2T2025", 50)]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(r, *OPERATORS[r], q, q and q[2:], D(v), "EVENTOS", r in ("1", "2", "3")) for r, q, v in AMOUNTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def totals(lines):
    return reports.entity_period_totals(lines)


@pytest.fixture(scope="module")
def dim(lines):
    return lines.select("reg_ans", "cnpj", "razao_social", "uf", "modalidade").distinct()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_keys_without_registry_entry(lines):
    assert rows(reports.unmatched_keys(lines)) == [("9", 3, D(1), 2), (None, 1, D(50), 1)]


def test_coverage_per_quarter(lines):
    assert rows(reports.period_coverage(lines)) == sorted([
        ("1T2025", 4, 3, 2, 1, D(6007)), ("2T2025", 3, 2, 1, 2, D(3043)), ("3T2025", 3, 3, 3, 0, D(10010)),
        (None, 1, 1, 0, 1, D(1))], key=str)


def test_growth_from_each_quarter_to_the_next(totals):
    assert rows(reports.quarter_over_quarter_growth(totals)) == [
        ("1", "2T2025", "1T2025", D(2000), D(3000), 50.0), ("1", "3T2025", "2T2025", D(3000), D(5000), 66.67),
        ("9", "2T2025", "1T2025", D(7), D(-7), -200.0)]  # operator 2 filed nothing in the second quarter


def test_operators_in_one_of_two_quarters(totals):
    assert rows(reports.growth_dropouts(totals)) == [
        ("3", False, True, None, D(10)), ("9", True, False, D(7), None)]


def test_fastest_growth_in_each_state(totals, dim):
    assert rows(reports.top_growth_by_state(totals, dim)) == [("SP", 1, "1", "ALFA", 150.0), ("SP", 2, "2", "BETA", 25.0)]


def test_statistics_over_quarterly_totals(totals):
    got = {r["reg_ans"]: r for r in reports.entity_quarterly_stats(totals).collect()}
    assert tuple(got["2"])[1:4] == (2, D(9000), 4500) and got["2"]["stddev_per_period"] == pytest.approx(500 * 2 ** 0.5)
    assert tuple(got["3"])[1:] == (1, D(10), 10, 0, D(10), D(10)) and got["9"]["periods"] == 2


def test_share_of_a_quarter(totals):
    got = {(r["reg_ans"], r["trimestre"]): r["share"] for r in reports.market_share_by_period(totals).collect()}
    assert got["1", "3T2025"] == pytest.approx(5000 / 10010) and got["2", "1T2025"] == pytest.approx(4000 / 6007)
    assert len(got) == 9


def test_states_and_categories_per_quarter(lines, totals, dim):
    assert rows(reports.state_period_totals_from_totals(totals, dim)) == [
        ("SP", "1T2025", D(6000), 2), ("SP", "2T2025", D(3000), 1), ("SP", "3T2025", D(10010), 3)]
    got = rows(reports.category_period_totals(lines))
    assert ("Cooperativa", "3T2025", D(5010), 2, 2) in got and ("ND", "2T2025", D(43), 2, 1) in got


def test_names_shared_in_a_state_and_largest_groups(lines, dim):
    assert rows(reports.namesake_groups(dim)) == [("ALFA", "SP", 2)]
    top = reports.top_expense_groups(reports.expense_stats(lines), 1).collect()
    assert [(r["razao_social"], r["total_despesas"], r["qtd_lancamentos"]) for r in top] == [("ALFA", D(10010), 5)]


def test_approximations_are_exact_on_few_rows(lines):
    assert rows(reports.approx_entities_by_state(lines)) == [("ND", 1), ("SP", 3)]
    assert rows(reports.approx_amount_quantiles(lines.filter("trimestre = '1T2025'"))) == [("1T2025", 1000.0, 4000.0, 4000.0)]


def test_regions_rendered_as_money(spark):
    table = spark.createDataFrame([("SP", D("1234567.5"), 12.345)],
                                  "uf string, total_despesas decimal(28,2), media_por_operadora double")
    assert rows(reports.region_report_formatted(table))[0][:2] == ("SP", "R$ 1,234,567.50")


def test_valid_and_invalid_tax_ids(dim):
    assert dict(rows(registry.tax_id_summary(registry.validate_tax_ids(dim.filter("cnpj IS NOT NULL"))))) == {True: 2, False: 1}


def test_statistics_of_valid_companies(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    valid = [r["reg_ans"] for r in jobs.validate_tax_ids(spark, root).filter("valid").collect()]
    lines = jobs._consolidated(spark, root)
    assert rows(jobs.valid_company_stats(spark, root)) == rows(reports.expense_stats(lines.filter(lines.reg_ans.isin(valid))))


def test_the_whole_chain_reads_archives_and_lines(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    steps = {r["step"]: r["rows"] for r in jobs.refresh_all(spark, root, scratch_dir).collect()}
    assert steps["consolidate_landed_lines"] == jobs.clean_ledger_lines(spark, root).filter("is_claim").count()
    assert steps["consolidate_expenses"] == spark.read.parquet(f"{scratch_dir}/archives/kept_rows_per_member").agg(
        {"kept_rows": "sum"}).first()[0] > 0
    assert steps["archive_rejects"] == jobs.archive_rejects(spark, root).count()
    assert (steps["top_growth"], steps["top_regions"], steps["count_above_average"]) == (
        jobs.top_growth(spark, root).count(), jobs.top_regions(spark, root).count(), 1)
