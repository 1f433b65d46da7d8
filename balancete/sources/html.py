"""Anchor links of fetched directory-index pages.

The page HTML is already a column, so links are pulled out with regular
expressions on the executors: comments and raw-text elements (script, style,
title, textarea) are removed first, then every ``<a ...>`` start tag is taken in
document order and its ``href`` value read. Only values holding a character
reference ('&amp;', '&#47;', ...) go through a vectorised Arrow UDF, which
decodes them with the standard library's HTML unescaping.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Comments (an unclosed one runs to the end) and raw-text elements hold no tags.
_NOT_MARKUP = (
    r"(?is)<!--.*?(-->|$)"
    r"|<script\b[^>]*>.*?(</script\s*>|$)"
    r"|<style\b[^>]*>.*?(</style\s*>|$)"
    r"|<title\b[^>]*>.*?(</title\s*>|$)"
    r"|<textarea\b[^>]*>.*?(</textarea\s*>|$)"
)
# An <a> start tag, attributes included (quoted values may hold '>').
_ANCHOR = r"""(?is)<a(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# The href attribute's value: double-quoted, single-quoted or bare. Other attributes before it are
# stepped over whole, so that their values are not searched.
_HREF = (
    r"""(?is)^<a(?:[\s/]*+(?!href\s*=)[^\s/>="']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?+)*+"""
    r"""[\s/]*+href\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""
)


@F.pandas_udf(StringType())
def _unescape(values: pd.Series) -> pd.Series:
    import html as _html

    return values.map(lambda v: None if v is None else _html.unescape(v))


def extract_links(pages: DataFrame, only_ok: bool = True) -> DataFrame:
    """One row per ``<a>`` element with an href, in document order.

    Input columns: ``page_url``, ``html`` and (when ``only_ok``) ``status``.
    Output: ``page_url string, pos int, href string`` with ``pos`` 1-based per page
    among the anchors that have an href. Duplicate links are kept.
    """
    from ..session import ship_package

    ship_package(pages.sparkSession)
    if only_ok:
        pages = pages.filter(F.col("status") == 200)
    clean = F.regexp_replace(F.col("html"), _NOT_MARKUP, " ")
    tags = F.regexp_extract_all(clean, F.lit(_ANCHOR), 0)
    with_href = F.filter(tags, lambda t: t.rlike(_HREF))
    exploded = pages.select(
        "page_url", F.posexplode(with_href).alias("pos0", "tag")
    )
    value = F.regexp_extract(F.col("tag"), _HREF, 1)
    quoted = value.startswith('"') | value.startswith("'")
    raw = F.when(quoted, value.substr(F.lit(2), F.length(value) - 2)).otherwise(value)
    href = F.when(raw.contains("&"), _unescape(raw)).otherwise(raw)
    return exploded.select(
        "page_url", (F.col("pos0") + 1).cast("int").alias("pos"), href.alias("href")
    )
