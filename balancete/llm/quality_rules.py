"""Quality rules with thresholds learned from the corpus instead of fixed cutoffs.

Each document is measured (mean word length, symbols per word, share of
repeated lines, share of words inside repeated three-word windows). For every
language and source a mergeable quantile sketch of each measure is built from
the documents that pass the base rules; its quartiles give a fence on both
sides (``quartile -/+ reach * spread``). The fences are joined back to the
documents, and one outside any fence is rejected. A measure that hardly varies
in a group keeps a minimum spread, so clean documents are not cut merely for
being the outermost of a uniform group.

All steps are DataFrame functions. Null and empty texts have no words and are
rejected; null languages and sources form groups of their own; repeated rows
are judged each by itself; extra columns pass through ``filter_documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import stored
from .words import words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SKETCH_SIZE = 800
REACH = 3.0

# Measure: (numerator, denominator, smallest spread its quartiles are given).
MEASURES = {
    "word_length": ("word_chars", "n_words", 0.5),
    "symbol_ratio": ("n_symbols", "n_words", 0.1),
    "line_repeats": ("n_dup_lines", "n_lines", 0.15),
    "word_repeats": ("n_repeat_words", "n_words", 0.15),
}


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` names it inside lambdas."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """A hash of each window of three words, in text order."""
    window = lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
    return _let(words, lambda ws: F.slice(window(ws), F.lit(1), F.greatest(F.size(ws) - 2, F.lit(0))))


def _repeated_words(hashes: Column) -> Column:
    """Number of words inside windows that occur twice or more."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def starts(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.array_sort(F.transform(twice, lambda x: x["at"]))

    begin = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last"))
    return F.aggregate(_let(placed, starts), begin, step, lambda acc: acc["n"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words (long) to every document."""
    value = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        repeats = _let(_window_hashes(words), lambda hs: F.when(
            F.size(F.array_distinct(hs)) == F.size(hs), 0).otherwise(_repeated_words(hs)))
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        repeats.alias("n_repeat_words"))

    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines = _let(lines, lambda ls: F.struct(F.size(ls).alias("n_lines"),
                                            (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines")))
    out = docs.withColumns({"_w": _let(words_of(F.col(text)), counts), "_l": lines})
    columns = {
        "n_words": F.col("_w.n_words"), "word_chars": F.col("_w.word_chars"),
        "n_symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.col("_l.n_lines"), "n_dup_lines": F.col("_l.n_dup_lines"),
        "n_repeat_words": F.col("_w.n_repeat_words"),
    }
    return out.withColumns({k: v.cast("long") for k, v in columns.items()}).drop("_w", "_l")


def base_failed(min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    """Whether a measured document is too short or mostly repeats itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _value(name: str) -> Column:
    over, under, _ = MEASURES[name]
    return F.col(over) / F.greatest(F.col(under), F.lit(1)).cast("double")


def fences(measured: DataFrame, by: tuple[str, ...] = ("lang", "source"), reach: float = REACH) -> DataFrame:
    """One row per group with the lowest and highest value each measure may have."""
    sound = lambda m: F.when(~base_failed(), _value(m))
    sketches = (measured.groupBy(*by)
                .agg(*[F.kll_sketch_agg_double(sound(m), SKETCH_SIZE).alias(m) for m in MEASURES],
                     F.count_if(~base_failed()).alias("n")).filter("n > 0"))
    limits = []
    for name, (_, _, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
        spread = reach * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"_{name}_low"), (high + spread).alias(f"_{name}_high")]
    return sketches.select(*[F.col(c).alias(f"_by_{c}") for c in by], *limits)


def judge(measured: DataFrame, limits: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    joined = measured.join(limits, same, "left")
    inside = F.lit(True)
    for name in MEASURES:
        inside &= _value(name).between(F.col(f"_{name}_low"), F.col(f"_{name}_high"))
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(False))))
            .drop(*limits.columns))


def filter_documents(docs: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The documents that pass, with their own columns only."""
    inner = docs.select(*[F.col(c).alias(c) for c in by], F.struct("*").alias("_doc"), F.col("text"))
    # Written once, so that every text is measured once for the fences and the verdict.
    measured = stored(measure(inner).drop("text"), "quality-documents")
    return judge(measured, fences(measured, by), by).filter("kept").select("_doc.*")
