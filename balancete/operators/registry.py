"""Operator registry: column roles, clean rows, deduplication and snapshot comparison.

Registry files change layout between releases, so columns are found by role
from each file's own header: the leftmost header that fits a role wins. Roles
are resolved per record with array expressions, so files with different
layouts are handled in one pass without collecting headers to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.taxid import cnpj_is_valid
from ..functions.text import clean_tax_id, empty_to_null, normalize_key

ROLES = ("key", "tax_id", "name", "state", "category")
NOT_AVAILABLE = "ND"


def _role_predicate(role: str):
    """Header-name test for a role; names are already trimmed and upper-cased."""
    if role == "key":
        return lambda h: h.contains("REGISTRO") & ~h.contains("DATA")
    if role == "tax_id":
        return lambda h: h.contains("CNPJ")
    if role == "name":
        return lambda h: h.contains("RAZAO") | h.contains("NOME")
    if role == "state":
        return lambda h: (h == "UF") | h.contains("ESTADO")
    if role == "category":
        return lambda h: h.contains("MODALIDADE")
    raise ValueError(f"unknown role {role!r}")


def role_index(header: Column, role: str) -> Column:
    """1-based position of the leftmost header fitting ``role``; null when none does."""
    pred = _role_predicate(role)
    positions = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1))),
        lambda i: F.coalesce(pred(F.try_element_at(header, i)), F.lit(False)),
    )
    return F.try_element_at(positions, F.lit(1))


def column_roles(records: DataFrame) -> DataFrame:
    """Which normalised header fills each role, per file (``file_url, role, header``)."""
    headers = records.filter(F.col("record_no") == 0).select(F.col("source").alias("file_url"), "header")
    roles = F.array(*[
        F.struct(F.lit(r).alias("role"), F.try_element_at(F.col("header"), role_index(F.col("header"), r)).alias("header"))
        for r in ROLES
    ])
    return headers.select("file_url", F.explode(roles).alias("r")).select("file_url", "r.role", "r.header")


def registry_rows(records: DataFrame) -> DataFrame:
    """Parsed registry data rows before deduplication.

    Output: ``source, record_no, reg_ans, cnpj, razao_social, uf, modalidade``.
    Records with more fields than the header are dropped; short ones read as
    nulls. Rows whose key cell is empty or missing are dropped. Without a state
    or category header those columns are 'ND'.
    """
    h, fields = F.col("header"), F.col("fields")

    def cell(role: str) -> Column:
        return F.try_element_at(fields, role_index(h, role))

    def optional(role: str) -> Column:
        return F.when(role_index(h, role).isNull(), F.lit(NOT_AVAILABLE)).otherwise(empty_to_null(cell(role)))

    key_cell = cell("key")
    return (
        records.filter((F.col("record_no") > 0) & (F.size(fields) <= F.size(h)))
        .select(
            "source", "record_no",
            key_cell.alias("key_cell"),
            normalize_key(key_cell).alias("reg_ans"),
            clean_tax_id(cell("tax_id")).alias("cnpj"),
            empty_to_null(cell("name")).alias("razao_social"),
            optional("state").alias("uf"),
            optional("category").alias("modalidade"),
        )
        .filter(F.col("key_cell").isNotNull() & (F.col("key_cell") != ""))
        .drop("key_cell")
    )


def dedupe_last(rows: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``reg_ans`` (and ``per`` columns): the last in file order wins, with all its values."""
    last = F.max_by(
        F.struct("cnpj", "razao_social", "uf", "modalidade"), F.struct("source", "record_no")
    ).alias("w")
    return rows.groupBy("reg_ans", *per).agg(last).select(
        "reg_ans", "w.cnpj", "w.razao_social", "w.uf", "w.modalidade", *per)


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Keys on two or more registry rows, with the entry that deduplication keeps."""
    kept = F.max_by(F.struct("razao_social", "uf"), F.struct("source", "record_no")).alias("k")
    return (
        rows.groupBy("reg_ans")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("razao_social").alias("names"), kept)
        .filter(F.col("rows") >= 2)
        .select("reg_ans", "rows", "names",
                F.col("k.razao_social").alias("kept_razao_social"), F.col("k.uf").alias("kept_uf"))
    )


def validate_tax_ids(registry: DataFrame) -> DataFrame:
    """``reg_ans, cnpj, valid`` for every registry row (modulo-11 check digits)."""
    return registry.select("reg_ans", "cnpj", cnpj_is_valid(F.col("cnpj")).alias("valid"))


def tax_id_summary(validated: DataFrame) -> DataFrame:
    """How many registry rows have a valid or an invalid tax id."""
    return validated.groupBy("valid").agg(F.count(F.lit(1)).alias("operators"))


def snapshot_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Operators added, removed, changed (tax id or state) or the same between snapshots."""
    p = previous.select("reg_ans", F.col("cnpj").alias("old_cnpj"), F.col("uf").alias("old_uf"), F.lit(True).alias("_p"))
    c = current.select("reg_ans", F.col("cnpj").alias("new_cnpj"), F.col("uf").alias("new_uf"), F.lit(True).alias("_c"))
    j = p.join(c, p["reg_ans"].eqNullSafe(c["reg_ans"]), "full_outer")
    key = F.coalesce(p["reg_ans"], c["reg_ans"])
    in_p, in_c = F.col("_p").isNotNull(), F.col("_c").isNotNull()
    same = F.col("old_cnpj").eqNullSafe(F.col("new_cnpj")) & F.col("old_uf").eqNullSafe(F.col("new_uf"))
    change = (
        F.when(in_c & ~in_p, "added").when(in_p & ~in_c, "removed").when(same, "same").otherwise("changed")
    )
    return j.select(key.alias("reg_ans"), change.alias("change"), "old_cnpj", "new_cnpj", "old_uf", "new_uf")


def upsert_dimension(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Dimension after upserting ``current`` into ``previous``.

    Keys in ``current`` take its values and are active; keys only in
    ``previous`` keep their values and become inactive.
    """
    attrs = ["cnpj", "razao_social", "uf", "modalidade"]
    cur = current.select("reg_ans", *[F.col(a).alias(f"c_{a}") for a in attrs], F.lit(True).alias("_c"))
    prev = previous.select("reg_ans", *[F.col(a).alias(f"p_{a}") for a in attrs])
    j = prev.join(cur, prev["reg_ans"].eqNullSafe(cur["reg_ans"]), "full_outer")
    in_c = F.col("_c").isNotNull()
    return j.select(
        F.coalesce(cur["reg_ans"], prev["reg_ans"]).alias("reg_ans"),
        *[F.when(in_c, F.col(f"c_{a}")).otherwise(F.col(f"p_{a}")).alias(a) for a in attrs],
        in_c.alias("active"),
    )
