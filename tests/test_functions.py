"""Column expressions: money, keys, tax ids, periods, currency and URLs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.functions.money import format_brl, parse_amount, round_half_even_2
from balancete.functions.periods import folder_period, folder_year, quarter_end
from balancete.functions.taxid import cnpj_is_valid
from balancete.functions.text import clean_tax_id, contains_any_upper, normalize_key
from balancete.functions.urls import resolve_url

# Amounts, tax ids and URLs below are made up for the test (the tax ids are
# common check-digit examples, not registered companies).
MONEY_CASES = [
    (None, "0.00", False),
    ("", "0.00", False),
    ("abc", "0.00", False),
    ("R$ 10,00", "0.00", False),
    ("(10,00)", "0.00", False),
    ("1234", "1234.00", True),
    ("1234.56", "1234.56", True),
    ("1.234,56", "1234.56", True),
    ("-1.234,56", "-1234.56", True),
    ("  10,5 ", "10.50", True),
    ("1.234", "1.23", True),
    ("1,234.56", "1.23", True),
    ("+1.5", "15.00", True),
    ("1e3", "1000.00", True),
    ("1.234.567", "1234567.00", True),
    ("10-", "0.00", False),
    ("inf", "0.00", False),
    ("-", "0.00", False),
    ("N/D", "0.00", False),
    ("0,005", "0.01", True),
    ("-0,005", "-0.01", True),
    ("12,345", "12.35", True),
    ("10000000000000000", "0.00", False),
    ("9999999999999999,99", "9999999999999999.99", True),
    ("0", "0.00", True),
    ("-0,00", "0.00", True),
]


def test_parse_amount_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(MONEY_CASES)], "i int, v string")
    out = {r["i"]: r for r in df.select("i", parse_amount(F.col("v")).alias("p")).select("i", "p.*").collect()}
    for i, (raw, value, ok) in enumerate(MONEY_CASES):
        assert out[i]["valor"] == Decimal(value), raw
        assert out[i]["amount_ok"] is ok, raw


def test_brazilian_rendering_parses_back(spark):
    values = [Decimal("0.01"), Decimal("-1234567.89"), Decimal("999999999999.99"), Decimal("10"), Decimal("-0.5")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    # Render as 1.234.567,89 (swap the separators of format_number), then parse.
    br = F.translate(F.format_number(F.col("v"), 2), ",.", ".,")
    got = [r[0] for r in df.select(parse_amount(br).getField("valor")).collect()]
    assert got == values


def test_keys_and_tax_ids(spark):
    df = spark.createDataFrame(
        [("\t00120", "11.222.333/0001-81"), ("000", "ISENTO"), (None, None), ("  7 ", " ")],
        "k string, c string")
    rows = df.select(normalize_key("k").alias("k"), clean_tax_id("c").alias("c")).collect()
    assert [r["k"] for r in rows] == ["120", "", None, "7"]
    assert [r["c"] for r in rows] == ["11222333000181", "ISENTO", None, None]


@pytest.mark.parametrize("cnpj,valid", [
    ("11222333000181", True), ("00000000000191", True), ("11444777000161", True),
    ("11222333000180", False), ("00000000000000", False), ("191", False), ("ISENTO", False),
    (None, False), ("112223330001811", False), ("1122233300018a", False),
])
def test_cnpj_check_digits(spark, cnpj, valid):
    got = spark.createDataFrame([(cnpj,)], "c string").select(cnpj_is_valid(F.col("c"))).first()[0]
    assert got is valid


def test_claim_keywords(spark):
    df = spark.createDataFrame([("eventos",), ("Sinistro",), ("RECEITAS EVENTUAIS",), (None,)], "d string")
    assert [r[0] for r in df.select(contains_any_upper("d")).collect()] == [True, True, False, False]


def test_periods_from_folder(spark):
    df = spark.createDataFrame([("2025_3T2025",), ("2025",), ("2025_3T_v2",), ("x_1T2024",)], "f string")
    rows = df.select(folder_year("f").alias("y"), folder_period("f").alias("p")).collect()
    assert [(r.y, r.p) for r in rows] == [(2025, "3T2025"), (2025, None), (2025, "3T"), (None, "1T2024")]
    ends = spark.createDataFrame([("4T2024",), ("1T2025",)], "t string").select(
        F.date_format(quarter_end("t"), "yyyy-MM-dd HH:mm").alias("e")).collect()
    assert [r.e for r in ends] == ["2025-01-01 00:00", "2025-04-01 00:00"]


def test_currency_and_rounding(spark):
    df = spark.createDataFrame([(1234567.5,), (-1234.5,), (0.125,), (1.015,)], "x double")
    assert [r[0] for r in df.select(format_brl("x")).collect()][:2] == ["R$ 1,234,567.50", "R$ -1,234.50"]
    assert [r[0] for r in df.select(round_half_even_2(F.col("x"))).collect()][2:] == [0.12, 1.01]


RFC_BASE = "http://a/b/c/d;p?q"
RFC_CASES = [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"),
    ("/g", "http://a/g"), ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"),
    ("#s", "http://a/b/c/d;p?q#s"), ("g#s", "http://a/b/c/g#s"), (";x", "http://a/b/c/;x"),
    ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("./", "http://a/b/c/"), ("..", "http://a/b/"),
    ("../", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../", "http://a/"),
    ("../../g", "http://a/g"), ("../../../g", "http://a/g"), ("/./g", "http://a/g"), ("/../g", "http://a/g"),
    ("g.", "http://a/b/c/g."), (".g", "http://a/b/c/.g"), ("g..", "http://a/b/c/g.."), ("..g", "http://a/b/c/..g"),
    ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"),
    ("g/../h", "http://a/b/c/h"),
]


def test_resolve_url_rfc3986_examples(spark):
    df = spark.createDataFrame([(RFC_BASE, h) for h, _ in RFC_CASES], "b string, h string")
    got = [r[0] for r in df.select(resolve_url("b", "h")).collect()]
    assert got == [want for _, want in RFC_CASES]


def test_percent_change_rounds_exact_halves_away_from_zero(spark):
    from balancete.operators.reports import percent_change

    rows = [("2000.00", "2000.10", 0.01), ("2000.00", "1999.90", -0.01), ("-2000.00", "-1999.90", -0.01),
            ("100.00", "150.00", 50.0), ("0.00", "5.00", None), ("2000.00", "2000.09", 0.0)]
    df = spark.createDataFrame(rows, "a string, b string, want double").selectExpr(
        "cast(a as decimal(28,2)) a", "cast(b as decimal(28,2)) b", "want")
    assert all(r["got"] == r["want"] for r in df.withColumn("got", percent_change("a", "b")).collect())


def test_very_long_anchor_is_read(spark):
    from balancete.sources.html import extract_links

    page = [("http://example.org/", 200, "<a href=" + "x" * 100_000 + ">long</a>")]
    links = extract_links(spark.createDataFrame(page, "page_url string, status int, html string")).collect()
    assert [len(r["href"]) for r in links] == [100_000]
