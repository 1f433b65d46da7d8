"""How every operator here cuts a text into words: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def text_key(text: Column) -> Column:
    """A 64-bit key that tells apart different texts filed under one document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())
