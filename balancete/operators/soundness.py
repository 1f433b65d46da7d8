"""Quality gate for landed ledger lines: what is wrong with each, before anything is computed from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import quarter_index, quarter_year
from ..functions.taxid import cnpj_is_valid
from ..functions.text import strip_unicode
from .ledger import clean_ledger_lines

LINE = ["folder", "file_name", "line_no"]


def statement_date(col: Column | str) -> Column:
    """An existing date written ``yyyy-mm-dd`` or ``dd/mm/yyyy``, white space around it aside; else null."""
    text = strip_unicode(col)
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso.try_cast("date"))


def with_faults(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Landed lines as they are, with ``faults``: the names of all rules that a line breaks.

    ``registry`` has one row per ``reg_ans``; the caller decides whether it is broadcast.

    * ``no_operator``, ``unknown_operator``, ``invalid_tax_id``: no key, a key that the
      registry lacks, or an operator whose tax id fails its check digits.
    * ``bad_amount``: the closing balance cannot be read as money.
    * ``bad_period``: the folder names no quarter, or one of another year than its own.
    * ``bad_date``, ``date_outside_period``: no readable statement date, or one outside the quarter.
    """
    known = registry.select(F.col("reg_ans").alias("_known"), cnpj_is_valid("cnpj").alias("_valid"))
    cleaned = clean_ledger_lines(lines, keep=("data", F.struct(*lines.columns).alias("_line")))
    rows = cleaned.join(known, cleaned["reg_key"] == known["_known"], "left")
    named = F.coalesce(F.col("reg_key") != "", F.lit(False))
    period_ok = F.coalesce(quarter_year("trimestre") == F.col("ano"), F.lit(False))
    date = statement_date("data")
    rules = {
        "no_operator": ~named,
        "unknown_operator": named & F.col("_known").isNull(),
        "invalid_tax_id": named & ~F.col("_valid"),
        "bad_amount": ~F.col("amount_ok"),
        "bad_period": ~period_ok,
        "bad_date": date.isNull(),
        "date_outside_period": period_ok & (F.year(date) * 4 + F.quarter(date) - 1 != quarter_index("trimestre")),
    }
    faults = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    # The columns that name a line are taken as they are, so Spark knows that copies already stand together.
    return rows.select(*[c if c in LINE else F.col("_line")[c].alias(c) for c in lines.columns], faults.alias("faults"))


def sound_lines(checked: DataFrame) -> DataFrame:
    """Lines that break no rule, each once however often it was landed."""
    return checked.filter(F.size("faults") == 0).drop("faults").dropDuplicates(LINE)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """Lines that break a rule, each once, with their ``faults`` and number of ``copies``."""
    others = [c for c in checked.columns if c not in LINE]
    return checked.filter(F.size("faults") > 0).groupBy(*LINE).agg(
        F.first(F.struct(*others)).alias("_rest"), F.count(F.lit(1)).alias("copies")).select(*LINE, "_rest.*", "copies")
