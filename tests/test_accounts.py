"""Account-code reports and restated filings against plain versions, on ledger lines made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

from balancete.plans import jobs
from inputs import LEDGER_SCHEMA, T0


def ledger(spark, folder: str, rows: list) -> str:
    """rows: (folder, reg_ans, account, description, amount)."""
    full = [(f, "a.csv", i, "", reg, code, text, "0", amount, T0) for i, (f, reg, code, text, amount) in enumerate(rows)]
    spark.createDataFrame(full, LEDGER_SCHEMA).write.parquet(f"{folder}/ledger_lines.parquet")
    return folder


def test_hierarchy_totals_match_a_plain_version(spark, scratch_dir):
    draw = random.Random(4)
    codes = [None, "", " ", "4", "41", "411", " 4111", "4112 ", "42", "421", "5", "51", "9" * 9]
    rows = [(f"2025_{draw.choice(['1T2025', '2T2025'])}", draw.choice([None, "1", "002", "3"]), draw.choice(codes),
             draw.choice(["EVENTOS", "Sinistro", "Receita"]), str(draw.randrange(-50, 500))) for _ in range(150)]
    found = {(r["trimestre"], r["conta"]): (r["nivel"], r["total"], r["lines"])
             for r in jobs.account_hierarchy_totals(spark, ledger(spark, scratch_dir, rows)).collect()}
    claims = [(f.split("_")[1], (reg or "-").lstrip("0"), (code or "").strip() or None, Decimal(amount))
              for f, reg, code, text, amount in rows if text != "Receita"]
    total, lines = Counter(), Counter()
    for quarter, reg, code, amount in claims:
        if code and any(q == quarter and r == reg and c and c != code and c.startswith(code) for q, r, c, _ in claims):
            continue
        for key in [code[:n] for n in range(1, len(code) + 1)] if code else [None]:
            total[quarter, key] += amount
            lines[quarter, key] += 1
    assert found == {k: (len(k[1] or ""), total[k], n) for k, n in lines.items()}


def test_restated_quarters_show_both_totals(spark, scratch_dir):
    rows = [("2024_4T2024", "1", "4", "EVENTOS", "10,00"), ("2024_4T2024_complementar", "1", "4", "EVENTOS", "5,00"),
            ("2024_4T2024_x_Retificado", "01", "4", "EVENTOS", "12,00"), ("2024_4T2024", "2", "4", "EVENTOS", "1,00"),
            ("2024_4T2024_retificado", None, "4", "SINISTRO", "-3,00"), ("2024_4T2024_retificado", "2", "4", "OUTROS", "9")]
    found = jobs.restatement_impact(spark, ledger(spark, scratch_dir, rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("1", "4T2024", 2, 1, Decimal(15), Decimal(12), Decimal(-3)),
        (None, "4T2024", 0, 1, Decimal(0), Decimal(-3), Decimal(-3))], key=str)


def test_rectified_filings_replace_earlier_ones(spark, scratch_dir):
    from balancete.operators import ledger as ledger_ops
    from balancete.functions.periods import folder_is_rectified

    rows = [("2024_4T2024", "1", "4", "EVENTOS", "10"), ("2024_4T2024_complementar", "1", "4", "EVENTOS", "5"),
            ("2024_4T2024_retificado", "01", "4", "EVENTOS", "12"), ("2024_4T2024", "2", "4", "EVENTOS", "1"),
            ("2024_4T2024_retificado", "2", "4", "RECEITA", "9"), ("2024_4T2024", None, "4", "EVENTOS", "7"),
            ("2024_4T2024_retificado", None, "4", "EVENTOS", "8"), ("2024_3T2024", "1", "4", "EVENTOS", "3")]
    lines = ledger_ops.clean_ledger_lines(spark.read.parquet(ledger(spark, scratch_dir, rows) + "/ledger_lines.parquet"))
    lines = lines.withColumn("restated", folder_is_rectified("folder"))
    refiled = lines.filter("restated and reg_key <> ''").select("reg_key", "trimestre").distinct()
    kept = ledger_ops.in_force(lines, refiled).filter("is_claim")
    assert sorted(int(r["valor"]) for r in kept.collect()) == [3, 7, 8, 12]


def test_claims_in_force_count_no_line_twice(spark, data_dir):
    top = f"{data_dir}/sf0.001"
    found, every = jobs.consolidate_in_force(spark, top), jobs.consolidate_landed_lines(spark, top)
    assert found.columns == every.columns and 0 < found.count() < every.count()
    assert found.exceptAll(every).isEmpty()
