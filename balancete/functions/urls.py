"""Resolve links found on a page against that page's URL (RFC 3986, section 5.2).

Everything is a Spark expression: the dot-segment removal is a fold over the
path segments with ``aggregate``, so no Python runs per link.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# scheme, authority, path, query, fragment of an absolute URL.
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*:)(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def remove_dot_segments(path: Column) -> Column:
    """Drop '.' and '..' segments of a path, keeping a trailing '/' where one ends it."""
    segments = F.split(path, "/")
    n = F.size(segments)
    idx = F.sequence(F.lit(1), n)

    def step(acc, i):
        seg = F.element_at(segments, i)
        is_last = i == n
        # '..' pops the last kept segment, but never the root of an absolute path.
        can_pop = (F.size(acc) > 1) | ((F.size(acc) == 1) & (F.element_at(acc, 1) != ""))
        popped = F.when(can_pop, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        trailing = F.array(F.lit(""))
        return (
            F.when(seg == ".", F.when(is_last, F.concat(acc, trailing)).otherwise(acc))
            .when(seg == "..", F.when(is_last, F.concat(popped, trailing)).otherwise(popped))
            .otherwise(F.concat(acc, F.array(seg)))
        )

    folded = F.aggregate(idx, F.array().cast("array<string>"), step)
    # An absolute path keeps its leading '/', which is the empty first segment.
    joined = F.array_join(folded, "/")
    return F.when(path.startswith("/") & ~joined.startswith("/"), F.concat(F.lit("/"), joined)).otherwise(joined)


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """Resolve ``href`` against the absolute URL ``base``.

    Absolute references stay as written; ``//host`` keeps the scheme; ``/x``
    replaces the path; ``?q`` keeps the path and replaces the query; ``#f``
    keeps the page and sets the fragment; other references replace the last
    path segment, and '.' and '..' segments are removed. No percent-encoding
    or case change is applied.
    """
    b, h = _c(base), _c(href)
    scheme = F.regexp_extract(b, _URL, 1)
    authority = F.regexp_extract(b, _URL, 2)
    bpath = F.regexp_extract(b, _URL, 3)
    bquery = F.regexp_extract(b, _URL, 4)

    rpath = F.regexp_extract(h, r"^([^?#]*)", 1)
    rrest = F.substring(h, F.length(rpath) + 1, 1 << 30)

    base_dir = F.when(
        (authority != "") & (bpath == ""), F.lit("/")
    ).otherwise(F.regexp_extract(bpath, r"^(.*/)?", 1))
    merged = F.concat(base_dir, rpath)

    return (
        F.when(h.isNull() | b.isNull(), F.lit(None).cast("string"))
        .when(h.rlike(_SCHEME), h)
        .when(h.startswith("//"), F.concat(scheme, h))
        .when(h.startswith("/"), F.concat(scheme, authority, remove_dot_segments(rpath), rrest))
        .when(h.startswith("?"), F.concat(scheme, authority, bpath, h))
        .when(h.startswith("#"), F.concat(scheme, authority, bpath, bquery, h))
        .when(h == "", F.concat(scheme, authority, bpath, bquery))
        .otherwise(F.concat(scheme, authority, remove_dot_segments(merged), rrest))
    )
