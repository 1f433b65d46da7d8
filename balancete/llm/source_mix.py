"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a word budget by weight; a source never gives more than
``max_epochs`` times its own size, and what it cannot give is reshared among
the others by weight. Within a source, whole epochs come first; the fraction
left is filled in the order of exponential keys (Efraimidis-Spirakis: a
uniform draw's ``-ln(u) / quality``), so better documents come earlier.

Keys are hashes of the document id, so reruns agree. No source is sorted as a
whole: words are summed per source and key range, the range in which the
budget runs out is found from these sums, and only that range (about 1/4096 of
the source) is ordered. The result of the search is one row per source, joined
back to the documents.

Texts without words take no part (taken 0). A null source is one of its own,
last in order. Rows repeated under one id and source share one key; if the
budget runs out among them, each gives the same share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .words import words_of

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
RANGES = 4096


def measure(docs: DataFrame, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add _size (words), _key (smaller is sampled earlier) and _range (of the key) to documents."""
    symbols = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]"))
    out = docs.withColumn("_size", F.size(words_of(F.col("text"))).cast("long"))
    quality = F.greatest(F.col("_size"), F.lit(1)) / (F.greatest(F.col("_size"), F.lit(1)) + symbols)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 1) / F.lit(2.0 ** 53)
    out = out.withColumn("_key", -F.log(draw) / quality)
    return out.withColumn("_range", F.least(F.floor((1 - F.exp(-F.col("_key"))) * RANGES), F.lit(RANGES - 1)))


def targets(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
            max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size and the words it should give.

    Sources are capped in order of ``cap / weight``. Going up that order, a
    source is capped as long as an even share of what is left reaches its cap;
    the first that is not fixes the share per weight for all after it.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (measured.groupBy("source").agg(F.sum("_size").alias("source_size"))
               .withColumn("_w", F.get(cycle, (F.row_number().over(ordered) - 1) % len(weights))))
    everything, rising = Window.partitionBy(), Window.orderBy("_at", F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    sources = (sources.withColumn("_cap", F.col("source_size") * float(max_epochs))
               .withColumn("_at", F.col("_cap") / F.col("_w"))
               .withColumn("_total", share * F.sum("source_size").over(everything))
               .withColumn("_weights", F.sum("_w").over(everything))
               .withColumn("_even", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                           / (F.col("_weights") - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
               .withColumn("_capped", F.col("_at") <= F.col("_even"))
               .withColumn("_even", F.min(F.when(~F.col("_capped"), F.struct("_at", "_even"))).over(everything)["_even"]))
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.least("_cap", F.col("_even") * F.col("_w")))
    return sources.select("source", "source_size", target.alias("target"))


def sampling_plan(measured: DataFrame, goals: DataFrame) -> DataFrame:
    """One row per source: whole epochs, and the key at which the fractional epoch ends.

    ``_cut_key``/``_cut_id`` name the document in which the budget runs out;
    it gives ``_cut_part`` of its words.
    """
    goals = goals.withColumn("_words", F.round("target").cast("long"))
    goals = goals.withColumn("_epochs", F.expr("if(source_size > 0, _words div source_size, 0)"))
    goals = goals.withColumn("_rest", F.col("_words") - F.col("_epochs") * F.col("source_size"))
    ranges = measured.filter("_size > 0").groupBy("source", "_range").agg(F.sum("_size").alias("_in_range"))
    upto = Window.partitionBy("source").orderBy("_range")
    ranges = ranges.withColumn("_before", F.sum("_in_range").over(upto) - F.col("_in_range"))
    last = (ranges.alias("r").join(goals.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source")))
            .filter((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_in_range") >= F.col("_rest")))
            .select(F.col("g.source").alias("_s"), F.col("_range").alias("_r"), "_before", "_rest"))
    inside = (measured.filter("_size > 0")
              .join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
              .groupBy("_s", "_key", "_id", "_before", "_rest").agg(F.sum("_size").alias("_unit")))
    running = F.sum("_unit").over(Window.partitionBy("_s").orderBy("_key", "_id")) + F.col("_before")
    cut = (inside.withColumn("_upto", running)
           .filter((F.col("_upto") >= F.col("_rest")) & (F.col("_upto") - F.col("_unit") < F.col("_rest")))
           .select("_s", F.col("_key").alias("_cut_key"), F.col("_id").alias("_cut_id"), F.col("_unit"),
                   (F.col("_rest") - F.col("_upto") + F.col("_unit")).alias("_given")))
    return (goals.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left")
            .select(F.col("source").alias("_s"), "source_size", "target", "_epochs", "_cut_key", "_cut_id",
                    "_unit", "_given"))


def _taken() -> Column:
    earlier = (F.col("_key") < F.col("_cut_key")) | (
        (F.col("_key") == F.col("_cut_key")) & (F.col("_id") < F.col("_cut_id")))
    at_cut = (F.col("_key") == F.col("_cut_key")) & F.col("_id").eqNullSafe(F.col("_cut_id"))
    part = (F.when(earlier, F.col("_size"))
            .when(at_cut, F.expr("_size * _given div _unit")).otherwise(0))
    return (F.col("_epochs") * F.col("_size") + F.when(F.col("_size") > 0, part).otherwise(0)).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", store: bool = True, **goals) -> DataFrame:
    """Add size, source_size, target and taken (words the mix takes) to every document.

    They take the place of columns of these names.
    ``store`` keeps the measured documents in the checkpoint folder so that
    texts are read once; leave it off where the documents are wide.
    """
    measured = measure(docs.drop("size", "source_size", "target", "taken"), id_col).withColumn("_id", F.col(id_col))
    if store:
        measured = stored(measured.drop("text"), "source-mix-sizes")
    plan = stored(sampling_plan(measured, targets(measured, **goals)), "source-mix-plan")
    joined = measured.join(plan, F.col("source").eqNullSafe(F.col("_s")))
    return joined.withColumns({"size": F.col("_size"), "taken": _taken()}).drop(
        "_s", "_size", "_key", "_range", "_id", "_epochs", "_cut_key", "_cut_id", "_unit", "_given")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the one at the cut whole, with its own columns."""
    inner = docs.select("doc_id", "source", "text", F.struct("*").alias("_doc"))
    mixed = mix(inner, store=False).filter("taken > 0")
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return mixed.select("_doc", F.explode(F.sequence(F.lit(1), copies))).select("_doc.*")
