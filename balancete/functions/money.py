"""Money parsing and display.

Closing balances arrive as text in two national styles, chosen per file:
dot-decimal (``1234.56``) and Brazilian (``1.234,56``). The parse is a pair of
regular-expression guards followed by an exact string-to-decimal cast, so it
rounds once, half away from zero, straight from the written digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_unicode

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Optionally negative digits with at most one '.', read as dot-decimal as is.
_PLAIN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# After the Brazilian rewrite: optional sign, one decimal point, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(col: Column | str) -> Column:
    """Parse a balance; returns ``struct<valor decimal(18,2), amount_ok boolean>``.

    Rule: trim Unicode white space. Text matching ``-?digits[.digits]`` is read
    as dot-decimal. Otherwise every '.' is deleted and ',' becomes the decimal
    point (``1.234,56`` -> ``1234.56``), and the result must be a number with
    optional sign and exponent. Null, empty, unreadable, non-finite values and
    magnitudes of 10^16 or more give 0.00 with ``amount_ok = false``.
    """
    text = strip_unicode(col)
    # try_cast rounds HALF_UP from the exact digits and gives null on overflow
    # (|x| >= 10^16 does not fit decimal(18,2)).
    brazilian = F.translate(text, ",.", ".")
    parsed = (
        F.when(text.rlike(_PLAIN), text.try_cast(MONEY))
        .when(brazilian.rlike(_NUMBER), brazilian.try_cast(MONEY))
    )
    return F.struct(
        F.coalesce(parsed, F.lit(0).cast(MONEY)).alias("valor"),
        parsed.isNotNull().alias("amount_ok"),
    )


def format_brl(col: Column | str) -> Column:
    """Render money as ``R$ 1,234,567.50`` (sign after the symbol: ``R$ -1,234.50``).

    The value is rounded to cents half away from zero before formatting.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("R$ "), F.format_number(F.round(c, 2), 2))


def to_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def round_half_even_2(col: Column) -> Column:
    """Round a double to 2 places, ties to even on the scaled value."""
    return F.rint(col * 100) / 100
