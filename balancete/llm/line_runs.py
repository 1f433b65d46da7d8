"""Removing runs of lines that already occurred earlier, by prefix doubling over line ids.

The corpus is read as one long sequence of line ids. Suffixes are ranked by their
first 1, 2, 4, ... lines: a suffix's rank over 2n lines is formed from its rank
over n lines and that of the suffix n lines further on. Two such ranks cover any
length in between. Each suffix is compared at the depth where its first lines hold
``min_words`` words (and, so that short lines at the end of a run are not lost,
where its last ones do). Suffixes with equal rank there are one interval of the
suffix array, whose common prefix is long enough to count. The first of them, in
the order of document id and line, is the copy that stays; each later one marks its
lines as repeated. Every line of a longer repeated run lies in such a mark, so
overlapping marks join to maximal runs, and lines that only stood apart before are
never marked.

Blank lines are no part of the sequence; those inside a run go with it. Rows that
repeat the same id and text count as one document and get the same result. Null
and blank texts are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .words import GAP, text_key

MIN_WORDS = 5
COMMON = 5000  # line runs that may be so frequent that they are looked up in place


def line_sequence(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per line that holds a word: doc, line (its number in the text), at (in the sequence), rank, words.

    ``doc`` is the id together with a key of the text, so different texts under one id stay apart.
    """
    doc = F.struct(F.col(id_col).alias("id"), text_key(F.col("text")).alias("text"))
    lines = docs.select(doc.alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
    words = F.size(F.array_remove(F.split("value", GAP), ""))
    lines = lines.select("doc", "line", F.xxhash64("value").alias("rank"), words.alias("words")).filter("words > 0")
    in_text = Window.partitionBy("doc").orderBy("line")
    lines = lines.withColumn("_last", F.lag("line").over(in_text)).filter("_last is null or _last < line")
    return lines.drop("_last").withColumn("at", F.row_number().over(in_text))


def counted_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words or more that begin or end at each line: doc, at, length, rank."""
    lines = lines.withColumn("end", F.sum("words").over(Window.partitionBy("doc").orderBy("at")))
    in_text = Window.partitionBy("doc").orderBy("end")
    ranks = ["rank"]
    while 2 ** len(ranks) <= min_words:
        half = 2 ** (len(ranks) - 1)
        ranks.append(f"rank{2 * half}")
        lines = lines.withColumn(ranks[-1], F.xxhash64(ranks[-2], F.lead(ranks[-2], half).over(in_text)))

    def ranked(length: int, start: int) -> Column:
        """Rank of the run of ``length`` lines that begins ``start`` lines from here."""
        level = length.bit_length() - 1
        return F.xxhash64(F.lit(length), *[F.lead(ranks[level], at).over(in_text)
                                           for at in (start, start + length - 2 ** level)])

    def runs(frame: Window, backwards: bool) -> DataFrame:
        length, held = F.count(F.lit(1)).over(frame), F.sum("words").over(frame)
        choice = F.coalesce(*[F.when(F.col("length") == n, ranked(n, 1 - n if backwards else 0))
                              for n in range(1, min_words + 1)])
        found = lines.withColumn("length", length).withColumn("held", held).withColumn("run", choice)
        # Most runs that end here are also the shortest from where they begin.
        fit = F.col("held") - (F.col("words") if backwards else 0) >= min_words
        at = F.col("at") - (F.col("length") - 1 if backwards else 0)
        return found.filter(fit).select("doc", at.alias("at"), "length", F.col("run").alias("rank"))

    # Each line has a word, so a frame over the word count holds as many lines as the run needs.
    forwards = Window.partitionBy("doc").orderBy("begin").rangeBetween(0, min_words - 1)
    lines = lines.withColumn("begin", F.col("end") - F.col("words"))
    return runs(forwards, False).unionByName(runs(in_text.rangeBetween(1 - min_words, 0), True))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that occurred before: doc, first_line, last_line, n_lines, n_words."""
    lines = stored(line_sequence(docs, id_col), "line-sequence")
    suffixes = stored(counted_runs(lines, min_words), "line-suffixes")
    place = F.struct("doc", "at")
    intervals = suffixes.groupBy("rank").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                             F.count(F.lit(1)).alias("n")).filter("first < last")
    intervals = stored(intervals.select("rank", "first", "n"), "line-intervals")
    # At most COMMON ranks can each hold that share of all suffixes: they are broadcast, and only the others shuffled.
    many = F.col("n") > suffixes.count() / COMMON
    common = suffixes.join(F.broadcast(intervals.filter(many)), "rank", "left")
    others = common.filter("n is null").select(*suffixes.columns).join(intervals.filter(~many), "rank")
    marks = common.filter("n is not null").unionByName(others).filter(place > F.col("first")).groupBy("doc", "at").agg(
        F.max(F.col("at") + F.col("length")).alias("end"))
    in_text = Window.partitionBy("doc").orderBy("at")
    covered = (lines.join(marks, ["doc", "at"], "left")
               .withColumn("repeated", F.coalesce(F.max("end").over(in_text) > F.col("at"), F.lit(False)))
               .withColumn("run", F.sum(F.when(F.col("repeated"), 0).otherwise(1)).over(in_text))
               .filter("repeated"))
    return covered.groupBy("doc", "run").agg(
        F.min("line").alias("first_line"), F.max("line").alias("last_line"),
        F.count(F.lit(1)).alias("n_lines"), F.sum("words").alias("n_words")).drop("run")


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without the later copies of repeated runs.

    Adds ``n_removed`` (lines taken out; it takes the place of a column of that
    name). A document of which nothing is left keeps its row, with an empty text.
    """
    runs = repeated_runs(docs, id_col, min_words)
    cuts = runs.groupBy("doc").agg(F.collect_list(F.struct("first_line", "last_line")).alias("cuts"),
                                   F.sum("n_lines").alias("n_removed"))
    cuts = stored(cuts, "line-cuts")
    doc = F.struct(F.col(id_col).alias("id"), text_key(F.col("text")).alias("text"))
    # The documents' own columns travel in one struct, so that none of their names can clash.
    joined = docs.select(doc.alias("doc"), F.struct(*docs.columns).alias("row")).join(cuts, "doc", "left")
    # Line numbers to drop, as an array, so that each line is looked up and not compared with every run.
    dropped = F.flatten(F.transform("cuts", lambda c: F.sequence(c["first_line"], c["last_line"])))
    text = F.col("row")["text"]
    joined = joined.withColumn("lines", F.when(F.col("n_removed") > 0, F.split(text, "\n")))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), dropped)
    kept = F.array_join(F.transform(numbers, lambda i: F.get(F.col("lines"), i)), "\n")
    changed = F.when(F.col("n_removed") > 0, kept).otherwise(text)
    return joined.select(*[changed.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"],
                         F.coalesce("n_removed", F.lit(0)).alias("n_removed"))
