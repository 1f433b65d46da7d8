"""Builders for small input tables shaped like the landed tables.

All rows built here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

LEDGER_SCHEMA = (
    "folder string, file_name string, line_no bigint, data string, reg_ans string, "
    "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string, "
    "loaded_at timestamp"
)
PAGES_SCHEMA = "page_url string, fetched_at timestamp, status int, html string"
REGISTRY_SCHEMA = "file_url string, fetched_at timestamp, content binary"
RAW_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"

T0 = dt.datetime(2025, 12, 1, 12, 0, 0)
REGISTRY_PAGE = "https://portal.example/pda/operadoras_ativas/"


def ledger_df(spark, rows):
    """rows: (folder, reg_ans, descricao, vl_saldo_final[, loaded_at])."""
    out = []
    for i, r in enumerate(rows, start=2):
        folder, reg, desc, value = r[:4]
        loaded = r[4] if len(r) > 4 else T0
        out.append((folder, folder.split("_")[1] + ".csv", i, "2025-01-01", reg, "411", desc, "0", value, loaded))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def listing_page(links):
    anchors = "\n".join(f'<tr><td><a href="{h}">{h}</a></td></tr>' for h in links)
    return f"<html><body><table>{anchors}</table></body></html>"


def pages_df(spark, pages):
    """pages: {url: [links]} or {url: (status, html)}."""
    rows = []
    for url, spec in pages.items():
        if isinstance(spec, tuple):
            rows.append((url, T0, spec[0], spec[1]))
        else:
            rows.append((url, T0, 200, listing_page(spec)))
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def registry_df(spark, files):
    """files: {file_url: bytes}."""
    return spark.createDataFrame([(u, T0, bytearray(b)) for u, b in files.items()], REGISTRY_SCHEMA)


def zip_bytes(members):
    """members: {name: bytes}; returns the bytes of a ZIP holding them."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def raw_df(spark, files):
    """files: {path: bytes}."""
    return spark.createDataFrame(
        [(p, T0, len(b), bytearray(b)) for p, b in files.items()], RAW_SCHEMA)
