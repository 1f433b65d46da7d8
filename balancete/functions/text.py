"""Text clean-up expressions for identifiers and descriptions.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage
codegen on the executors; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space (U+2000-U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space. Spark's plain trim() removes only ASCII spaces.
WHITE_SPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Words that mark a claim-expense account in the ledger description.
CLAIM_KEYWORDS = ("EVENTO", "SINISTRO")


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE_CHARS))


def normalize_key(col: Column | str) -> Column:
    """Operator registration key: trimmed, then without leading zeros.

    ``' 000123'`` and ``'123'`` give ``'123'``; all zeros give ``''``; null stays null.
    """
    return F.ltrim(strip_unicode(col), F.lit("0"))


def clean_tax_id(col: Column | str) -> Column:
    """Company tax id: its digits; if it has none, the trimmed text; empty gives null."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.coalesce(F.nullif(digits, F.lit("")), F.nullif(strip_unicode(col), F.lit("")))


def readable(col: Column | str) -> Column:
    """Text whose UTF-8 bytes were once read as Latin-1 set right (``MÃ©dico`` -> ``Médico``); other text as it is."""
    c = _c(col)
    narrow = F.when(~c.rlike(r"[^\x00-\xFF]"), c)
    return F.coalesce(F.try_validate_utf8(F.encode(narrow, "ISO-8859-1").cast("string")), c)


def empty_to_null(col: Column | str) -> Column:
    return F.nullif(_c(col), F.lit(""))


def contains_any_upper(col: Column | str, words=CLAIM_KEYWORDS) -> Column:
    """True when the upper-cased text contains any of ``words``; null gives false."""
    up = F.upper(_c(col))
    cond = None
    for w in words:
        hit = up.contains(w)
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
