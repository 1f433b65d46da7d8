"""Finding secrets in text, and linking the parts of credentials that are split up.

Three patterns are reported wherever they occur: assignments to a secret name,
access key ids and long hexadecimal strings. Other parts mean little alone: a
password under a vaguer name or a random-looking string (a weak secret), a
user name or key id (an identifier), a service address (an endpoint). They are
placed on the text's character line and joined by interval: a weak secret is
reported, with the identifiers and endpoints beside it, only when no more than
``SCOPE`` characters lie between it and one of these. A long hexadecimal string
may as well be a checksum or a revision, so beside an address alone it links
nothing. The join runs over sorted positions, from each part to the nearest end
before and the nearest start after it, so a text with many parts yields no pairs.

All steps are DataFrame functions. Null and empty texts have no spans.
Positions count code points, the end is exclusive. Repeated rows get the same
result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

SCOPE = 200

# Kind: pattern, group that holds the value, shortest value, shortest match.
BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 0),
    "access": (r"(AKIA[A-Z0-9]+)", 0, 20),
    "hex": (r"([0-9a-f]+)", 0, 24),
}
WEAK = {
    "secret": (r"""(?:(?<![A-Za-z0-9])(?i:pass|pwd|auth|private_?key)["']?\x20*[:=]\x20*["']?(?=([^\x20\x09-\x0D"']{6,}))[^\x20\x09-\x0D"']++"""
               r"""|(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*+[0-9])(?![0-9a-f]++(?![A-Za-z0-9+/]))[A-Za-z0-9+/]{32,}+)""", 0, 6),
    "identifier": (r"""(?<![A-Za-z0-9])(?i:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 3, 0),
    "endpoint": (r"""((?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+)""", 0, 10),
}
# Which parts make a weak one worth reporting.
COMPLEMENTS = {
    "secret": ("identifier", "endpoint", "access"),
    "identifier": ("secret", "assign", "hex"),
    "endpoint": ("secret", "assign"),
}
_SPAN = "array<struct<start:int,kind:string,end:int>>"


def spans(text: Column, kind: str, pattern: str, value: int, match: int) -> Column:
    """Where ``pattern`` matches, leftmost first and without overlap; matches that are too short are dropped.

    One pass cuts the text into what lies before each match and the match; a
    running sum of their lengths gives the positions.
    """
    step = r"(?s)(.*?)(?:(" + pattern + r")|\z)"
    before, whole, inner = (F.regexp_extract_all(text, F.lit(step), F.lit(i)) for i in (1, 2, 3))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["before"])
        end = start + F.length(part["whole"])
        long_enough = (F.length(part["inner"]) >= value) & (F.length(part["whole"]) >= max(match, 1))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(acc["found"], span))
                        .otherwise(acc["found"]).alias("found"))

    parts = F.arrays_zip(before.alias("before"), whole.alias("whole"), inner.alias("inner"))
    found = F.aggregate(parts, begin, add, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _linked(parts: DataFrame) -> DataFrame:
    """Per text the weak parts that have their complement within SCOPE: row, linked."""
    in_text = Window.partitionBy("row").orderBy("start", "end")
    before = in_text.rowsBetween(Window.unboundedPreceding, 0)
    after = in_text.rowsBetween(0, Window.unboundedFollowing)

    def beside(kind: str) -> Column:
        """Whether a part that completes one of ``kind`` lies within SCOPE."""
        other = F.col("kind").isin(*COMPLEMENTS[kind])
        return F.coalesce((F.max(F.when(other, F.col("end"))).over(before) >= F.col("start") - SCOPE), F.lit(False)) | \
            F.coalesce((F.min(F.when(other, F.col("start"))).over(after) <= F.col("end") + SCOPE), F.lit(False))

    for kind in WEAK:
        parts = parts.withColumn(f"by_{kind}", beside(kind))
    linked = parts.filter(" or ".join(f"(kind = '{kind}' and by_{kind})" for kind in WEAK))
    return linked.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def find_credentials(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The id, ``base`` and ``linked`` spans (start, kind, end) of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = {kind: spans(text, kind, *rule) for kind, rule in {**BASE, **WEAK}.items()}
    located = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"),
                          F.concat(*[found[k] for k in BASE]).alias("base"),
                          F.concat(*[found[k] for k in WEAK]).alias("weak"))
    located = stored(located, "credential-parts")
    parts = (located.filter(F.size("weak") > 0)
             .select("row", F.explode(F.concat("base", "weak")).alias("p")).select("row", "p.*"))
    return (located.join(_linked(parts), "row", "left")
            .select(id_col, "base", F.coalesce("linked", F.array().cast(_SPAN)).alias("linked")))


def listed(found: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by start and then kind."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate([*BASE, *WEAK]) for x in (k, i)])
    order = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
