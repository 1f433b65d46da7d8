"""Company tax id (CNPJ) check-digit validation, as a native Spark expression.

A CNPJ has 12 base digits and two check digits. Each check digit is computed
over the digits before it with weights 2, 3, ..., 9, 2, 3, ... assigned from
the rightmost digit leftwards; with ``r`` the weighted sum modulo 11 the digit
is 0 when ``r < 2`` and ``11 - r`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _check_digit(cnpj: Column, length: int) -> Column:
    # Weighted sum over digits 1..length; position i (1-based) has weight
    # 2 + ((length - i) mod 8).
    idx = F.sequence(F.lit(1), F.lit(length))
    weighted = F.aggregate(
        idx,
        F.lit(0),
        lambda acc, i: acc
        + F.substring(cnpj, i, 1).cast("int") * (F.lit(2) + F.pmod(F.lit(length) - i, F.lit(8))),
    )
    r = F.pmod(weighted, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def cnpj_is_valid(col: Column | str) -> Column:
    """True for a 14-digit CNPJ, not all one digit, whose two check digits hold.

    Null, shorter, longer or non-digit values give false, never an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    well_formed = F.coalesce(c.rlike(r"^[0-9]{14}$"), F.lit(False))
    not_repeated = ~c.rlike(r"^([0-9])\1{13}$")
    first_ok = _check_digit(c, 12) == F.substring(c, 13, 1).cast("int")
    second_ok = _check_digit(c, 13) == F.substring(c, 14, 1).cast("int")
    return F.when(well_formed, not_repeated & first_ok & second_ok).otherwise(F.lit(False))
