"""Ledger line cleaning and consolidation into claim-expense rows.

Every step here is a narrow (per-row) transformation or a lookup join against
the operator registry, so a ledger of any size flows through without a shuffle
when the registry is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import parse_amount
from ..functions.periods import folder_period, folder_year
from ..functions.text import contains_any_upper, normalize_key, strip_unicode

CONSOLIDATED_COLUMNS = (
    "reg_ans", "cnpj", "razao_social", "uf", "modalidade", "trimestre", "ano", "valor_despesa", "descricao",
)
FACT_COLUMNS = ("reg_ans", "trimestre", "ano", "valor_despesa", "descricao")
NOT_AVAILABLE = "ND"


def clean_ledger_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise one landed ledger line per row, repeats included.

    Output columns: ``folder, file_name, line_no, reg_key, ano, trimestre, valor,
    amount_ok, descricao, is_claim`` plus any ``keep`` columns of the input.

    * ``reg_key``: registration trimmed of Unicode white space, leading zeros removed.
    * ``ano``/``trimestre``: first and second '_' pieces of the download folder.
    * ``valor``/``amount_ok``: closing balance parsed as money (see ``parse_amount``).
    * ``is_claim``: the description names a claim account ('EVENTO' or 'SINISTRO').
    """
    amount = parse_amount(F.col("vl_saldo_final"))
    descricao = strip_unicode(F.col("descricao"))
    return lines.select(
        "folder", "file_name", "line_no",
        normalize_key(F.col("reg_ans")).alias("reg_key"),
        folder_year("folder").alias("ano"),
        folder_period("folder").alias("trimestre"),
        amount.getField("valor").alias("valor"),
        amount.getField("amount_ok").alias("amount_ok"),
        descricao.alias("descricao"),
        contains_any_upper(descricao).alias("is_claim"),
        *keep,
    )


def clean_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean unpacked archive records (which already carry ano and trimestre).

    Same rules as :func:`clean_ledger_lines`; output ``reg_key, ano, trimestre,
    valor, amount_ok, descricao, is_claim`` plus ``keep``.
    """
    amount = parse_amount(F.col("vl_saldo_final"))
    descricao = strip_unicode(F.col("descricao"))
    return records.select(
        normalize_key(F.col("reg_ans")).alias("reg_key"),
        "ano", "trimestre",
        amount.getField("valor").alias("valor"),
        amount.getField("amount_ok").alias("amount_ok"),
        descricao.alias("descricao"),
        contains_any_upper(descricao).alias("is_claim"),
        *keep,
    )


def claim_lines(cleaned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep claim-expense lines as ``reg_ans, trimestre, ano, valor_despesa, descricao``."""
    return cleaned.filter(F.col("is_claim")).select(
        F.col("reg_key").alias("reg_ans"), "trimestre", "ano",
        F.col("valor").alias("valor_despesa"), "descricao", *keep,
    )


def in_force(lines: DataFrame, refiled: DataFrame) -> DataFrame:
    """Cleaned lines (with ``restated``) without those that a rectified filing has replaced.

    ``refiled`` has ``reg_key, trimestre`` of every quarter that was filed again, neither
    null nor empty; of these quarters only the restated lines stay.
    """
    pairs = refiled.select(F.col("reg_key").alias("_key"), F.col("trimestre").alias("_quarter"))
    replaced = ~lines["restated"] & (lines["reg_key"] == pairs["_key"]) & (lines["trimestre"] == pairs["_quarter"])
    return lines.join(pairs, replaced, "left_anti")


def enrich_with_registry(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach registry attributes to every line by its normalised key.

    A left lookup on a registry that holds one row per key: it never drops or
    multiplies lines. Matched keys take the registry's values, nulls included;
    unmatched and null keys get null cnpj and name and 'ND' state and category.
    Adds a boolean ``matched`` column. The caller decides whether ``registry``
    is broadcast (see ``plans.sizing.lookup_side``).
    """
    reg = registry.select(
        F.col("reg_ans").alias("_reg_key"),
        F.col("cnpj").alias("_cnpj"), F.col("razao_social").alias("_razao_social"),
        F.col("uf").alias("_uf"), F.col("modalidade").alias("_modalidade"),
        F.lit(True).alias("_matched"),
    )
    joined = lines.join(reg, lines["reg_ans"] == reg["_reg_key"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    others = [c for c in lines.columns if c not in CONSOLIDATED_COLUMNS]
    return joined.select(
        "reg_ans",
        F.when(matched, F.col("_cnpj")).alias("cnpj"),
        F.when(matched, F.col("_razao_social")).alias("razao_social"),
        F.when(matched, F.col("_uf")).otherwise(F.lit(NOT_AVAILABLE)).alias("uf"),
        F.when(matched, F.col("_modalidade")).otherwise(F.lit(NOT_AVAILABLE)).alias("modalidade"),
        "trimestre", "ano", "valor_despesa", "descricao",
        matched.alias("matched"),
        *others,
    )


def consolidated_view(enriched: DataFrame) -> DataFrame:
    """The nine exported consolidated columns, in order."""
    return enriched.select(*CONSOLIDATED_COLUMNS)


def fact_rows(consolidated: DataFrame) -> DataFrame:
    """Expense fact rows: one per consolidated line, no deduplication, no surrogate id."""
    return consolidated.select(*FACT_COLUMNS)


def dimension_rows(consolidated: DataFrame) -> DataFrame:
    """One operator row per distinct ``reg_ans`` found in the consolidated lines.

    A key's lines all carry the same attributes (they come from one registry
    row), so the distinct (key, attributes) pairs are one row per key. Null
    keys form one row. The distinct is a hash aggregation, partial per task, so
    a hot key costs one row per task.
    """
    return consolidated.select("reg_ans", "cnpj", "razao_social", "uf", "modalidade").distinct()
