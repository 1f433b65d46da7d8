"""Quality gate, roll-forward, claim projection and chart of accounts, on ledger lines made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from balancete.operators import accounts, development, soundness
from balancete.operators.ledger import clean_ledger_lines
from balancete.plans import jobs
from balancete.sources import tables
from inputs import LEDGER_SCHEMA, T0

VALID, INVALID = "11222333000181", "11222333000180"


def lines_df(spark, rows):
    """rows: dicts that differ from a sound claim line; each gets its own line number unless it names one."""
    sound = {"folder": "2025_1T2025", "file_name": "a.csv", "data": "2025-03-31", "reg_ans": "1", "cd_conta_contabil": "411",
             "descricao": "EVENTOS", "vl_saldo_inicial": "0", "vl_saldo_final": "1,00", "loaded_at": T0}
    full = [{"line_no": i, **sound, **row} for i, row in enumerate(rows)]
    names = [part.split()[0] for part in LEDGER_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], LEDGER_SCHEMA)


def test_each_unsound_line_names_all_its_faults(spark):
    cases = [({}, []), ({"data": " 31/01/2025 "}, []), ({"vl_saldo_final": "-5"}, []),
             ({"reg_ans": None}, ["no_operator"]), ({"reg_ans": " 000 "}, ["no_operator"]),
             ({"reg_ans": "9"}, ["unknown_operator"]), ({"reg_ans": "02"}, ["invalid_tax_id"]), ({"reg_ans": "3"}, ["invalid_tax_id"]),
             ({"vl_saldo_final": "N/D", "data": None}, ["bad_amount", "bad_date"]), ({"data": "30/02/2025"}, ["bad_date"]),
             ({"data": "2025-3-31"}, ["bad_date"]), ({"data": "2025-04-01"}, ["date_outside_period"]),
             ({"folder": "2024_1T2025"}, ["bad_period"]), ({"folder": "x"}, ["bad_period"]),
             ({"folder": "2025_5T2025", "data": "?"}, ["bad_period", "bad_date"])]
    registry = spark.createDataFrame([("1", VALID), ("2", INVALID), ("3", None)], "reg_ans string, cnpj string")
    lines = lines_df(spark, [row for row, _ in cases])
    checked = soundness.with_faults(lines.union(lines), registry)
    bad = {r["line_no"]: (r["faults"], r["copies"]) for r in soundness.quarantined_lines(checked).collect()}
    assert bad == {i: (faults, 2) for i, (_, faults) in enumerate(cases) if faults}
    sound = soundness.sound_lines(checked)
    assert sound.columns == lines.columns and sorted(r["line_no"] for r in sound.collect()) == [0, 1, 2]


def test_gate_splits_every_landed_line(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    found = jobs.quarantine_ledger_lines(spark, root, scratch_dir)
    key = ["folder", "file_name", "line_no"]
    every = spark.read.parquet(f"{root}/ledger_lines.parquet").select(key).distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/sound").count() + found.select(key).distinct().count() == every
    assert found.count() == found.select(*key, "reason").distinct().count() > 0


def test_balances_roll_from_quarter_to_quarter(spark, scratch_dir):
    def line(folder, opening, closing, **more):
        return {"folder": folder, "vl_saldo_inicial": opening, "vl_saldo_final": closing, "descricao": "CAIXA", **more}

    rows = [line("2024_4T2024", "1", "10", line_no=0), line("2024_4T2024", "1", "10", line_no=0),  # landed twice
            line("2025_1T2025", "4", "5"), line("2025_1T2025", "5,50", "x", cd_conta_contabil=" 411 "),
            line("2025_3T2025", "7", "8"), line("2025_extra", "1", "2"),
            line("2025_1T2025", "2", "3", reg_ans=None, cd_conta_contabil=" "),
            line("2025_2T2025", "4", "4", reg_ans=None, cd_conta_contabil=None),
            line("2025_3T2025", "1", "1", reg_ans="2"), line("2025_3T2025_retificado", "2", "6", reg_ans="2")]
    lines_df(spark, rows).write.parquet(f"{scratch_dir}/ledger_lines.parquet")
    found = {(r[0], r[1], r[2]): tuple(None if v is None else float(v) for v in r[3:])
             for r in jobs.balance_rollforward(spark, scratch_dir).collect()}
    assert found == {
        ("1", "411", "4T2024"): (1, 9, 10, None, None), ("1", "411", "1T2025"): (9.5, -4.5, 5, 10, -0.5),
        ("1", "411", "3T2025"): (7, 1, 8, None, None), ("1", "411", "extra"): (1, 1, 2, None, None),
        (None, None, "1T2025"): (2, 1, 3, None, None), (None, None, "2T2025"): (4, 0, 4, 3, 1),
        ("2", "411", "3T2025"): (2, 4, 6, None, None)}


def projected(spark, rows, now):
    cleaned = clean_ledger_lines(lines_df(spark, rows), keep=("loaded_at",))
    return {(r["trimestre"], r["lag"]): (r["observed"], r["total"]) for r in development.projected_totals(cleaned, now).collect()}


def test_recent_quarters_are_projected_by_the_growth_of_earlier_ones(spark):
    def line(quarter, amount, year, month, **more):
        return {"folder": f"2025_{quarter}", "vl_saldo_final": amount, "loaded_at": dt.datetime(year, month, 5), **more}

    rows = [line("1T2025", "100", 2025, 2), line("1T2025", "50", 2025, 4), line("1T2025", "30", 2025, 9),
            line("2T2025", "200", 2025, 5), line("2T2025", "40", 2025, 7, line_no=90), line("2T2025", "40", 2025, 8, line_no=90),
            line("3T2025", "60", 2025, 7), line("3T2025", "999", 2025, 10), line("other", "5", 2025, 7)]
    found = projected(spark, rows, "3T2025")
    first, second = (150 + 240) / (100 + 200), 180 / 150
    want = {("1T2025", 0): (True, 100), ("1T2025", 1): (True, 150), ("1T2025", 2): (True, 180),
            ("2T2025", 0): (True, 200), ("2T2025", 1): (True, 240), ("2T2025", 2): (False, 240 * second),
            ("3T2025", 0): (True, 60), ("3T2025", 1): (False, 60 * first), ("3T2025", 2): (False, 60 * first * second)}
    assert found == {k: (seen, pytest.approx(total)) for k, (seen, total) in want.items()}


def test_growth_from_nothing_projects_nothing(spark):
    rows = [{"folder": "2025_1T2025", "vl_saldo_final": "9", "loaded_at": dt.datetime(2025, 4, 1)},
            {"folder": "2025_2T2025", "vl_saldo_final": "7", "loaded_at": dt.datetime(2025, 4, 1)}]
    assert projected(spark, rows, "2T2025") == {("1T2025", 0): (True, 0), ("1T2025", 1): (True, 9),
                                                ("2T2025", 0): (True, 7), ("2T2025", 1): (False, None)}


def test_accounts_have_readable_names_and_a_place_in_the_hierarchy(spark):
    broken = "Assistência à saúde".encode().decode("latin-1")
    texts = [("4", "b"), ("4", "a "), ("41", None), ("41", " "), (" 4111 ", broken), ("4111", "ASSISTÊNCIA À SAÚDE"), ("4111", "Eventos"),
             ("4112", "sinistros €"), ("5", "São"), (None, "x"), ("", "x"), ("52x", "é")]
    lines = lines_df(spark, [{"cd_conta_contabil": code, "descricao": text} for code, text in texts])
    found = accounts.chart_of_accounts(accounts.described_accounts(lines.union(lines)))
    assert sorted(map(tuple, found.collect())) == [
        ("4", "A", None, 1, False, 2, 0), ("41", None, "4", 2, False, 2, 0),
        ("4111", "ASSISTÊNCIA À SAÚDE", "41", 3, True, 3, 1), ("4112", "SINISTROS €", "41", 3, True, 1, 1),
        ("5", "SÃO", None, 1, False, 1, 0), ("52x", "É", "5", 2, True, 1, 0)]


def test_chart_covers_every_account_of_the_ledger(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = jobs.chart_of_accounts(spark, root)
    kept = jobs.claim_account_totals(spark, root).select("cd_conta_contabil").filter("cd_conta_contabil <> ''").distinct()
    assert found.filter("claim_lines > 0").count() == kept.count() > 0
    assert found.agg({"lines": "sum"}).first()[0] > 0


def test_tasks_that_look_for_copies_grow_in_number_with_the_ledger(spark, scratch_dir, monkeypatch):
    lines = lines_df(spark, [{} for _ in range(60)])
    lines.union(lines.filter("line_no < 5")).write.parquet(f"{scratch_dir}/ledger_lines.parquet")
    monkeypatch.setattr(tables, "LINES_PER_TASK", 5)
    assert tables.ledger_lines_together(spark, scratch_dir).rdd.getNumPartitions() == 13
    found = jobs.duplicate_ledger_lines(spark, scratch_dir)
    assert found.rdd.getNumPartitions() == 13
    assert sorted((r["line_no"], r["copies"]) for r in found.collect()) == [(i, 2) for i in range(5)]


def test_checked_lines_stay_where_their_copies_are(spark, scratch_dir, capsys):
    lines_df(spark, [{"reg_ans": None}]).write.parquet(f"{scratch_dir}/ledger_lines.parquet")
    registry = spark.createDataFrame([("1", VALID)], "reg_ans string, cnpj string")
    checked = soundness.with_faults(tables.ledger_lines_together(spark, scratch_dir), F.broadcast(registry))
    for split in (soundness.sound_lines(checked), soundness.quarantined_lines(checked)):
        split.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
