"""Operator versions, changes and the as-registered lookup, on registry snapshots made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from balancete.plans import jobs
from inputs import LEDGER_SCHEMA, T0

SCHEMA = "file_url string, reference_date date, fetched_at timestamp, content binary"
Q = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31), dt.date(2025, 3, 31)]


def snapshot(url: str, day: dt.date, rows: list, header="REGISTRO;CNPJ;RAZAO;UF;MODALIDADE", fetched=T0):
    text = "\r\n".join([header, *[";".join(r) for r in rows]])
    return url, day, fetched, bytearray(text.encode("latin-1"))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    top = str(tmp_path_factory.mktemp("snapshots"))
    a = ("0001", "11.111", "ALFA", "SP", "Coop")
    files = [
        snapshot("u/1.csv", Q[0], [a[:4], ("2", "22", "BETA", "RJ")], "REGISTRO;CNPJ;RAZAO;UF"),  # no category yet
        snapshot("u/2.csv", Q[1], [("1", "11111", "ALFA", "SP", "Coop")]),                       # 2 is absent
        snapshot("u/3_old.csv", Q[2], [("1", "99", "WRONG", "AC", "x")]),
        snapshot("u/3_v2.csv", Q[2], [("1", "0", "first line", "", ""), a, ("2", "22", "BETA", "RJ", "Auto")],
                 fetched=T0 + dt.timedelta(days=1)),  # published again; operator 1 is on it twice
        snapshot("u/4.csv", Q[3], [("1", "11111", "ALFA", "MG", "Coop"), ("2", "22", "BETA", "RJ", "Auto")]),
        snapshot("u/5.csv", Q[4], [a, ("2", "22", "BETA", "", "Auto")]),
        snapshot("u/fields.csv", Q[4], [("REGISTRO", "number")], "CAMPO;DESCRICAO", T0 + dt.timedelta(days=9)),
    ]
    spark.createDataFrame(files, SCHEMA).write.parquet(f"{top}/registry_snapshots.parquet")
    lines = [(f"{y}_{q}T{y}", "f.csv", i, "", reg, "411", "EVENTOS", "0", "10,00", T0)
             for i, (reg, q, y) in enumerate([("01", 4, 2023), ("1", 1, 2024), ("1", 2, 2024), ("2", 2, 2024),
                                              ("1", 4, 2024), ("1", 1, 2026), ("2", 1, 2026), (None, 1, 2024)])]
    lines += [lines[1], ("2024_1S2024", "g.csv", 1, "", "1", "411", "EVENTOS", "0", "1", T0)]
    spark.createDataFrame(lines, LEDGER_SCHEMA).write.parquet(f"{top}/ledger_lines.parquet")
    return top


def test_versions_end_with_absence_and_begin_with_a_return(spark, root):
    found = sorted(jobs.versioned_operator_dimension(spark, root).collect(), key=lambda r: (r["reg_ans"], r["valid_from"]))
    assert [tuple(r) for r in found] == [
        ("1", "11111", "ALFA", "SP", "ND", Q[0], Q[1]), ("1", "11111", "ALFA", "SP", "Coop", Q[1], Q[3]),
        ("1", "11111", "ALFA", "MG", "Coop", Q[3], Q[4]), ("1", "11111", "ALFA", "SP", "Coop", Q[4], None),
        ("2", "22", "BETA", "RJ", "ND", Q[0], Q[1]), ("2", "22", "BETA", "RJ", "Auto", Q[2], Q[4]),
        ("2", "22", "BETA", None, "Auto", Q[4], None)]


def test_changes_pass_over_absence_and_missing_columns(spark, root):
    found = sorted(map(tuple, jobs.registry_history_changes(spark, root).collect()))
    assert found == [("1", "uf", "MG", "SP", Q[4], "u/5.csv"), ("1", "uf", "SP", "MG", Q[3], "u/4.csv"),
                     ("2", "uf", "RJ", None, Q[4], "u/5.csv")]


def test_lines_take_the_version_in_force_at_quarter_end(spark, root):
    found = Counter((r["reg_ans"], r["trimestre"], r["uf"], r["modalidade"], r["cnpj"], r["valid_from"])
                    for r in jobs.consolidate_as_registered(spark, root).collect())
    assert found == Counter({
        ("1", "4T2023", "ND", "ND", None, None): 1, ("1", "1T2024", "SP", "ND", "11111", Q[0]): 2,
        ("1", "2T2024", "SP", "Coop", "11111", Q[1]): 1, ("2", "2T2024", "ND", "ND", None, None): 1,
        ("1", "4T2024", "MG", "Coop", "11111", Q[3]): 1, ("1", "1T2026", "SP", "Coop", "11111", Q[4]): 1,
        ("2", "1T2026", None, "Auto", "22", Q[4]): 1, (None, "1T2024", "ND", "ND", None, None): 1,
        ("1", "1S2024", "ND", "ND", None, None): 1})
    assert all(r["valor_despesa"] in (Decimal(10), Decimal(1)) for r in jobs.consolidate_as_registered(spark, root).collect())


def test_filings_are_on_time_late_or_missing(spark, root):
    found = {(r["trimestre"], r["reg_ans"]): (r["registered"], r["lines"], r["status"])
             for r in jobs.filing_compliance(spark, root).collect()}
    assert found == {  # every line landed on 2025-12-01; one was landed twice
        ("4T2023", "1"): (False, 1, "late"), ("1T2024", "1"): (True, 1, "late"), ("1T2024", "2"): (True, 0, "missing"),
        ("2T2024", "1"): (True, 1, "late"), ("2T2024", "2"): (False, 1, "late"), ("4T2024", "1"): (True, 1, "late"),
        ("4T2024", "2"): (True, 0, "missing"), ("1T2026", "1"): (True, 1, "on_time"), ("1T2026", "2"): (True, 1, "on_time")}


def test_versions_on_a_snapshot_day_are_that_snapshot(spark, data_dir):
    """On the sample tables: periods never overlap, and each old value of a change is the new one before it."""
    top = f"{data_dir}/sf0.001"
    versions = jobs.versioned_operator_dimension(spark, top).collect()
    by_operator = {}
    for v in sorted(versions, key=lambda v: v["valid_from"]):
        by_operator.setdefault(v["reg_ans"], []).append(v)
    for own in by_operator.values():
        assert all(a["valid_to"] and a["valid_to"] <= b["valid_from"] for a, b in zip(own, own[1:]))
    followed = {}
    for c in sorted(jobs.registry_history_changes(spark, top).collect(), key=lambda c: c["reference_date"]):
        before = followed.get((c["reg_ans"], c["attribute"]))
        assert before is None or before == (c["old_value"],)
        followed[c["reg_ans"], c["attribute"]] = (c["new_value"],)
    assert versions and followed
