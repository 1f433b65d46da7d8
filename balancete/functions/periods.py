"""Period labels.

A filing's period comes from its download folder ``<yyyy>_<period>[_suffix]``
(for example ``2025_3T2025`` or ``2024_4T2024_retificado``), never from row
data. Labels such as ``3T2025`` are opaque text for grouping; the helpers here
parse them only where calendar order is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed quarter label: quarter digit 1-4, 'T', four-digit year.
QUARTER_LABEL = r"^([1-4])T([0-9]{4})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def folder_year(folder: Column | str) -> Column:
    """First '_' piece of the folder as an integer, null when it is not one."""
    return F.try_element_at(F.split(_c(folder), "_"), F.lit(1)).try_cast("int")


def folder_period(folder: Column | str) -> Column:
    """Second '_' piece of the folder, null when there is none."""
    return F.try_element_at(F.split(_c(folder), "_"), F.lit(2))


def folder_is_suffixed(folder: Column | str) -> Column:
    """True when the folder name has more than two '_' pieces."""
    return F.size(F.split(_c(folder), "_")) > 2


def folder_is_rectified(folder: Column | str) -> Column:
    """True when a piece after the period says that the folder holds a rectified filing."""
    extra = F.slice(F.split(_c(folder), "_"), 3, 1 << 30)
    return F.exists(extra, lambda piece: F.lower(piece) == "retificado")


def quarter_number(label: Column | str) -> Column:
    """Quarter 1-4 of a well-formed label, else null."""
    c = _c(label)
    return F.when(c.rlike(QUARTER_LABEL), F.regexp_extract(c, QUARTER_LABEL, 1).cast("int"))


def quarter_year(label: Column | str) -> Column:
    """Year of a well-formed label, else null."""
    c = _c(label)
    return F.when(c.rlike(QUARTER_LABEL), F.regexp_extract(c, QUARTER_LABEL, 2).cast("int"))


def quarter_index(label: Column | str) -> Column:
    """Consecutive quarter number (year * 4 + quarter - 1); null for other labels."""
    return quarter_year(label) * 4 + quarter_number(label) - 1


def label_from_index(idx: Column) -> Column:
    """Inverse of :func:`quarter_index`: ``8100`` -> ``'1T2025'``."""
    return F.concat(
        (F.pmod(idx, F.lit(4)) + 1).cast("string"), F.lit("T"),
        F.lpad(F.floor(idx / 4).cast("string"), 4, "0"),
    )


def quarter_end(label: Column | str) -> Column:
    """Midnight UTC of the first day after the quarter, as a timestamp."""
    q = quarter_number(label)
    y = quarter_year(label)
    end_year = F.when(q == 4, y + 1).otherwise(y)
    end_month = F.when(q == 4, F.lit(1)).otherwise(q * 3 + 1)
    return F.make_timestamp(end_year, end_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def quarter_last_day(label: Column | str) -> Column:
    """Last day of a well-formed label's quarter, as a date; null for other labels."""
    return F.last_day(F.make_date(quarter_year(label), quarter_number(label) * 3, F.lit(1)))
