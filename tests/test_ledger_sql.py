"""Jobs that read only ledger lines agree with the SQL of ``plans.ledger_sql`` run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from balancete.plans import jobs, ledger_sql

PAIRS = {
    "clean_ledger_lines": ledger_sql.CLEAN_LEDGER_LINES_SQL,
    "kept_rows_per_file": ledger_sql.KEPT_ROWS_PER_FILE_SQL,
    "amount_parse_audit": ledger_sql.AMOUNT_PARSE_AUDIT_SQL,
    "duplicate_ledger_lines": ledger_sql.DUPLICATE_LEDGER_LINES_SQL,
    "period_folder_audit": ledger_sql.PERIOD_FOLDER_AUDIT_SQL,
    "late_row_report": ledger_sql.LATE_ROW_REPORT_SQL,
    "claim_account_totals": ledger_sql.CLAIM_ACCOUNT_TOTALS_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    return v


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ledger_lines AS SELECT * FROM '{root}/ledger_lines.parquet'")
    want = Counter(tuple(_norm(v) for v in row) for row in con.execute(PAIRS[name]).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, root).collect())
    assert got == want
