"""Plain SQL (DuckDB dialect) stating what the jobs that read only ``ledger_lines`` return.

Each constant states in plain SQL what the matching job in ``jobs.py`` returns,
over a view named ``ledger_lines``; the test suite runs both and compares. The
Spark jobs do not use these strings.
"""

# Unicode White_Space characters, as an RE2 character class.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _cleaned(extra: str = "") -> str:
    """Cleaned ledger lines, with ``extra`` (a leading-comma column list) carried through."""
    return rf"""
WITH t AS (
  SELECT *,
         regexp_replace(reg_ans, '^{_WS}+|{_WS}+$', '', 'g') AS k,
         regexp_replace(vl_saldo_final, '^{_WS}+|{_WS}+$', '', 'g') AS v,
         regexp_replace(descricao, '^{_WS}+|{_WS}+$', '', 'g') AS d,
         string_split(folder, '_') AS pieces
  FROM ledger_lines
), p AS (
  SELECT *,
         replace(replace(v, '.', ''), ',', '.') AS br,
         CASE WHEN regexp_full_match(v, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(v AS DECIMAL(18,2))
              WHEN regexp_full_match(replace(replace(v, '.', ''), ',', '.'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(replace(replace(v, '.', ''), ',', '.') AS DECIMAL(18,2))
         END AS parsed
  FROM t
)
SELECT folder, file_name, line_no,
       regexp_replace(k, '^0+', '') AS reg_key,
       TRY_CAST(pieces[1] AS INTEGER) AS ano,
       CASE WHEN len(pieces) >= 2 THEN pieces[2] END AS trimestre,
       coalesce(parsed, 0::DECIMAL(18,2)) AS valor,
       parsed IS NOT NULL AS amount_ok,
       d AS descricao,
       coalesce(contains(upper(d), 'EVENTO') OR contains(upper(d), 'SINISTRO'), false) AS is_claim
       {extra}
FROM p
"""


CLEAN_LEDGER_LINES_SQL = _cleaned()

KEPT_ROWS_PER_FILE_SQL = f"""
WITH c AS ({CLEAN_LEDGER_LINES_SQL})
SELECT folder, file_name, count(*) AS lines, count(*) FILTER (WHERE is_claim) AS kept_rows
FROM c GROUP BY folder, file_name
"""

AMOUNT_PARSE_AUDIT_SQL = f"""
WITH c AS ({CLEAN_LEDGER_LINES_SQL})
SELECT folder, file_name, count(*) AS lines,
       count(*) FILTER (WHERE NOT amount_ok) AS failed,
       count(*) FILTER (WHERE NOT amount_ok AND is_claim) AS failed_claim
FROM c GROUP BY folder, file_name
"""

DUPLICATE_LEDGER_LINES_SQL = """
SELECT folder, file_name, line_no, count(*) AS copies
FROM ledger_lines
GROUP BY folder, file_name, line_no, data, reg_ans, cd_conta_contabil, descricao,
         vl_saldo_inicial, vl_saldo_final, loaded_at
HAVING count(*) >= 2
"""

PERIOD_FOLDER_AUDIT_SQL = """
WITH f AS (
  SELECT folder, count(DISTINCT file_name) AS files, count(*) AS lines,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM ledger_lines GROUP BY folder
), p AS (
  SELECT *, string_split(folder, '_') AS pieces FROM f
), q AS (
  SELECT *, TRY_CAST(pieces[1] AS INTEGER) AS ano,
         CASE WHEN len(pieces) >= 2 THEN pieces[2] END AS trimestre
  FROM p
)
SELECT folder, ano, trimestre, len(pieces) > 2 AS suffixed,
       coalesce(regexp_full_match(trimestre, '[1-4]T[0-9]{4}')
                AND TRY_CAST(substr(trimestre, 3, 4) AS INTEGER) = ano, false) AS label_ok,
       files, lines, first_loaded_at, last_loaded_at
FROM q
"""

LATE_ROW_REPORT_SQL = f"""
WITH c AS ({_cleaned(", loaded_at")}),
q AS (
  SELECT *, CAST(substr(trimestre, 1, 1) AS INTEGER) AS n, CAST(substr(trimestre, 3, 4) AS INTEGER) AS y
  FROM c WHERE regexp_full_match(trimestre, '[1-4]T[0-9]{{4}}')
), e AS (
  SELECT *, make_timestamptz(CASE WHEN n = 4 THEN y + 1 ELSE y END,
                             CASE WHEN n = 4 THEN 1 ELSE n * 3 + 1 END, 1, 0, 0, 0, 'UTC') AS quarter_end
  FROM q
)
SELECT trimestre, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at > quarter_end + INTERVAL 90 DAY) AS late_lines,
       max(loaded_at) AS last_loaded_at
FROM e GROUP BY trimestre
"""

CLAIM_ACCOUNT_TOTALS_SQL = f"""
WITH c AS ({_cleaned(", regexp_replace(cd_conta_contabil, '^" + _WS + "+|" + _WS + "+$', '', 'g') AS cd_conta_contabil")})
SELECT cd_conta_contabil, trimestre, count(*) AS lines, sum(valor)::DECIMAL(28,2) AS total,
       count(DISTINCT reg_key) AS operators
FROM c WHERE is_claim
GROUP BY cd_conta_contabil, trimestre
"""
