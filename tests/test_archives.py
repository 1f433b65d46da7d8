"""ZIP archives: choice per folder, charset per member, CSV dialect, rejects.

Archive contents are invented for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from balancete.plans import etl
from balancete.sources import archives
from inputs import raw_df, zip_bytes

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def _csv(lines, encoding="utf-8", eol="\n"):
    return eol.join(lines).encode(encoding) + eol.encode(encoding)


def build_raw(spark):
    utf8 = _csv([HEADER, "2025-01-01;000101;41;EVENTOS ÇÃO;0;1.500,00"])
    latin = _csv([" data ; reg_ans ;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL; VL_SALDO_FINAL ",
                  "2025-01-01;202;41;SINISTROS AÇÃO;0;10,00"], encoding="latin-1", eol="\r\n")
    # One UTF-8 line and one Latin-1 line: the whole member is read as Latin-1.
    mixed = HEADER.encode() + b"\n" + "x;1;41;EVENTO Ç;0;1\n".encode("utf-8") + "x;2;41;EVENTO Ç;0;2\n".encode("latin-1")
    tricky = (
        "﻿" + HEADER + "\n"
        '2025;303;41;"EVENTOS; ""A"" \nB";0;"3,00"\n'  # quoted separator, doubled quote, quoted newline
        "\n"  # blank line, skipped
        "2025;404;41;EVENTOS\n"  # short row: padded with nulls
        "2025;505;41;EVENTOS;0;5,00;EXTRA\n"  # long row: dropped
        "2025;606;41;EVENTOS;0;6,00\n"
    ).encode("utf-8")
    no_final = _csv(["DATA;REG_ANS;DESCRICAO;VL_SALDO", "x;1;EVENTOS;1"])
    return raw_df(spark, {
        "raw/b1/2025_1T2025/a.zip": zip_bytes({"A.CSV": utf8, "notes.txt": b"x", "anexos/inner.csv": utf8}),
        "raw/b1/2025_1T2025/b.zip": zip_bytes({"B.csv": utf8}),
        "raw/b1/2025_2T2025/q.ZIP": zip_bytes({"latin.csv": latin, "mixed.csv": mixed}),
        "raw/b1/2025_3T2025_extra/t.zip": zip_bytes({"tricky.csv": tricky, "old.csv": no_final}),
        "raw/b1/2025_4T2025/broken.zip": zip_bytes({"x.csv": utf8})[:40],
        "raw/b1/leia.txt": b"loose file",
        "raw/b1/docs/notas.pdf": b"%PDF",
    })


def test_select_archives(spark):
    chosen = {r.folder: r for r in archives.select_archives(build_raw(spark)).collect()}
    assert set(chosen) == {"raw/b1/2025_1T2025", "raw/b1/2025_2T2025", "raw/b1/2025_3T2025_extra", "raw/b1/2025_4T2025"}
    assert chosen["raw/b1/2025_1T2025"].archive_path == "raw/b1/2025_1T2025/a.zip"
    assert (chosen["raw/b1/2025_3T2025_extra"].ano, chosen["raw/b1/2025_3T2025_extra"].trimestre) == (2025, "3T2025")


def test_unpack_records_rejects_and_inventory(spark):
    raw = build_raw(spark)
    parsed = etl.durable(etl.unpack_chosen_archives(raw))
    recs = archives.landed_records(parsed)
    by_member = {}
    for r in recs.collect():
        by_member.setdefault(r.member, []).append(r)
    assert set(by_member) == {"A.CSV", "latin.csv", "mixed.csv", "tricky.csv"}
    assert by_member["A.CSV"][0].descricao == "EVENTOS ÇÃO"
    assert by_member["latin.csv"][0].descricao == "SINISTROS AÇÃO"
    assert by_member["latin.csv"][0].vl_saldo_final == "10,00"
    # The UTF-8 line of a Latin-1 member is decoded as Latin-1 too.
    assert [r.descricao for r in sorted(by_member["mixed.csv"], key=lambda r: r.record_no)] == ["EVENTO Ã\x87", "EVENTO Ç"]
    tricky = {r.record_no: r for r in by_member["tricky.csv"]}
    assert sorted(tricky) == [1, 2, 4]  # the long record 3 is dropped, numbering keeps it
    assert tricky[1].descricao == 'EVENTOS; "A" \nB'
    assert tricky[1].data == "2025"
    assert (tricky[2].vl_saldo_inicial, tricky[2].vl_saldo_final) == (None, None)
    rejects = {(r.archive_path, r.member, r.reason) for r in archives.rejects(parsed).collect()}
    assert rejects == {
        ("raw/b1/2025_4T2025/broken.zip", None, "unreadable_archive"),
        ("raw/b1/2025_3T2025_extra/t.zip", "old.csv", "missing_columns"),
    }
    inv = {r.member: r for r in archives.member_inventory(parsed).collect()}
    assert inv["mixed.csv"].encoding == "ISO-8859-1" and inv["A.CSV"].encoding == "UTF-8"
    assert (inv["tricky.csv"].records, inv["tricky.csv"].dropped) == (3, 1)
    assert (inv["old.csv"].has_required, inv["old.csv"].records) == (False, 0)
    # Rejected members contribute no records.
    assert recs.filter(F.col("member") == "old.csv").count() == 0


def test_archive_rows_match_line_input(spark):
    """Records unpacked from a ZIP consolidate like the same lines given as a table."""
    from balancete.operators import ledger

    raw = build_raw(spark)
    recs = archives.landed_records(etl.unpack_chosen_archives(raw))
    from_zip = ledger.clean_records(recs)
    lines = recs.select(
        F.concat_ws("_", F.col("ano").cast("string"), F.col("trimestre")).alias("folder"),
        F.col("member").alias("file_name"), F.col("record_no").alias("line_no"),
        "data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final")
    from_lines = ledger.clean_ledger_lines(lines)
    cols = ["reg_key", "ano", "trimestre", "valor", "amount_ok", "descricao", "is_claim"]
    assert sorted(map(tuple, from_zip.select(cols).collect()), key=str) == \
        sorted(map(tuple, from_lines.select(cols).collect()), key=str)


def test_reconcile_periods_against_brute_force(spark):
    """Per-quarter reconciliation equals counting both sides by hand."""
    from decimal import Decimal

    from balancete.operators import reports

    schema = "trimestre string, valor_despesa decimal(18,2)"
    a = spark.createDataFrame([("1T2025", Decimal("1.00")), ("1T2025", Decimal("2.00")), (None, Decimal("5.00"))], schema)
    b = spark.createDataFrame([("1T2025", Decimal("1.00")), ("2T2025", Decimal("4.00")), (None, Decimal("5.00"))], schema)
    got = {r.trimestre: tuple(r)[1:] for r in reports.reconcile_periods(a, b).collect()}
    assert got == {
        "1T2025": (2, Decimal("3.00"), 1, Decimal("1.00"), -1, Decimal("-2.00")),
        "2T2025": (0, Decimal("0.00"), 1, Decimal("4.00"), 1, Decimal("4.00")),
        None: (1, Decimal("5.00"), 1, Decimal("5.00"), 0, Decimal("0.00")),
    }


def test_only_line_feeds_end_a_record():
    import io

    from balancete.sources.delimited import iter_records

    text = b'A;B\r\n1\r2;x\r\n\n"q\r\nr";"s\rt"\nlast\r;y\r'
    assert list(iter_records(lambda: io.BytesIO(text), "utf-8")) == [
        ["A", "B"], ["1\r2", "x"], ["q\r\nr", "s\rt"], ["last\r", "y\r"]]
