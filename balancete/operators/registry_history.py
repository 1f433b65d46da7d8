"""The operator registry through time: versions with validity periods, and a log of changes.

Input are dated snapshots of the whole registry. A snapshot says nothing about
the days between it and the next one, so a value counts as in force from the day
of the first snapshot that shows it until the day of the first that does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import registry

ATTRIBUTES = ("cnpj", "razao_social", "uf", "modalidade")
# Attributes whose changes are logged, with the role of the header they come from.
LOGGED = {"cnpj": "tax_id", "uf": "state", "modalidade": "category"}


def chosen_snapshots(files: DataFrame, roles: DataFrame) -> DataFrame:
    """One registry file per reference date, numbered in order of the dates.

    ``files`` has ``file_url, reference_date, fetched_at``; ``roles`` is the outcome of
    :func:`registry.column_roles` for them. Files without a key, tax id or name column are no
    registry; of several for one date the last fetched counts. Output: ``file_url,
    reference_date, next_date, place`` and a boolean ``has_<attribute>`` per logged attribute.
    """
    found = roles.groupBy("file_url").agg(F.collect_set(F.when(F.col("header").isNotNull(), F.col("role"))).alias("roles"))
    fit = F.forall(F.array(F.lit("key"), F.lit("tax_id"), F.lit("name")), lambda r: F.array_contains("roles", r))
    last = F.max_by(F.struct("file_url", "roles"), F.struct("fetched_at", "file_url")).alias("f")
    dated = files.join(found.filter(fit), "file_url").groupBy("reference_date").agg(last)
    in_order = Window.orderBy("reference_date")  # one row per snapshot of the registry: a few per year
    return dated.select(
        "f.file_url", "reference_date", F.lead("reference_date").over(in_order).alias("next_date"),
        F.row_number().over(in_order).alias("place"),
        *[F.array_contains("f.roles", role).alias(f"has_{a}") for a, role in LOGGED.items()])


def snapshot_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Registry rows of the chosen snapshots, the last row per operator in each, with the snapshot's columns."""
    own = rows.join(F.broadcast(chosen.select(F.col("file_url").alias("source"))), "source", "left_semi")
    kept = registry.dedupe_last(own, per=("source",)).withColumnRenamed("source", "file_url")
    return kept.join(F.broadcast(chosen), "file_url")


def versions(snapshots: DataFrame) -> DataFrame:
    """Every version of an operator's data with the period it was in force (``valid_to`` excluded, null if it still is).

    A version is an unbroken run of snapshots that list the operator with the same
    attributes; a missing snapshot entry ends it, a return starts a new one.
    """
    in_time = Window.partitionBy("reg_ans").orderBy("place")
    goes_on = F.lag("place").over(in_time) == F.col("place") - 1
    for a in ATTRIBUTES:
        goes_on = goes_on & F.lag(a).over(in_time).eqNullSafe(F.col(a))
    starts = snapshots.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = starts.withColumn("version", F.sum("starts").over(in_time))
    return numbered.groupBy("reg_ans", "version", *ATTRIBUTES).agg(
        F.min("reference_date").alias("valid_from"), F.max_by("next_date", "place").alias("valid_to"),
    ).select("reg_ans", *ATTRIBUTES, "valid_from", "valid_to")


def changes(snapshots: DataFrame) -> DataFrame:
    """Every change of a logged attribute: old and new value, and the snapshot that introduced the new one.

    Each attribute is followed through the snapshots that list the operator and have a column for
    it, so neither absence nor a missing column is a change.
    """
    values = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("new_value"), F.col(f"has_{a}").alias("given")) for a in LOGGED])
    followed = snapshots.select("reg_ans", "place", "reference_date", "file_url", F.explode(values).alias("v")).filter(
        "v.given").select("reg_ans", "v.attribute", "v.new_value", "place", "reference_date", "file_url")
    in_time = Window.partitionBy("reg_ans", "attribute").orderBy("place")
    before = followed.withColumn("old_value", F.lag("new_value").over(in_time)).withColumn(
        "first", F.row_number().over(in_time) == 1)
    return before.filter(~F.col("first") & ~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "reg_ans", "attribute", "old_value", "new_value", "reference_date", "file_url")


def in_force(day: Column) -> Column:
    """Whether a version (``valid_from``, ``valid_to``) is in force on ``day``."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))


def enrich_as_registered(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach to every line what the registry showed for its operator on the last day of the line's quarter.

    An operator's periods never overlap, so a line meets at most one version and none is dropped or
    multiplied. Lines without one (no quarter label, or not registered then) get null tax id, name
    and ``valid_from`` and 'ND' state and category.
    """
    from ..functions.periods import quarter_last_day

    held = dimension.select(F.col("reg_ans").alias("_key"), *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES],
                            "valid_from", "valid_to")
    joined = lines.join(held, (lines["reg_ans"] == held["_key"]) & in_force(quarter_last_day(lines["trimestre"])), "left")
    known = F.col("valid_from").isNotNull()
    return joined.select(
        "reg_ans", "_cnpj", "_razao_social", F.when(known, F.col("_uf")).otherwise(registry.NOT_AVAILABLE).alias("uf"),
        F.when(known, F.col("_modalidade")).otherwise(registry.NOT_AVAILABLE).alias("modalidade"),
        "trimestre", "ano", "valor_despesa", "descricao", "valid_from",
    ).withColumnsRenamed({"_cnpj": "cnpj", "_razao_social": "razao_social"})


def registered_quarters(dimension: DataFrame, quarters: DataFrame) -> DataFrame:
    """``trimestre, reg_ans`` for each of ``quarters`` (column ``trimestre``) and operator registered on its last day."""
    from ..functions.periods import label_from_index, quarter_index

    last = quarters.agg(F.max(quarter_index("trimestre"))).first()[0]

    def index(day: str) -> Column:
        return F.year(day) * 4 + F.quarter(day) - 1

    # A period spans whole quarters: from the one its first day lies in to the one before its end.
    until = F.coalesce(index("valid_to") - 1, F.lit(last))
    spans = dimension.withColumn("first", index("valid_from")).withColumn("until", until).filter("first <= until")
    spans = spans.select("reg_ans", F.explode(F.sequence("first", "until")).alias("index")).select(
        "reg_ans", label_from_index(F.col("index")).alias("trimestre"))
    return spans.join(quarters, "trimestre", "left_semi").select("trimestre", "reg_ans")


def compliance(filed: DataFrame, registered: DataFrame, grace_days: int) -> DataFrame:
    """Per quarter and operator: whether it was registered, its lines, the first landing, and on_time, late or missing.

    ``filed`` has ``trimestre, reg_ans, lines, first_loaded_at``, one row per quarter and operator.
    """
    from ..functions.periods import quarter_end

    known = registered.withColumn("registered", F.lit(True))
    deadline = quarter_end("trimestre") + F.make_interval(days=F.lit(grace_days))
    status = (F.when(F.col("lines").isNull(), "missing").when(F.col("first_loaded_at") > deadline, "late")
              .otherwise("on_time"))
    return known.join(filed, ["trimestre", "reg_ans"], "full_outer").select(
        "trimestre", "reg_ans", F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"), "first_loaded_at", status.alias("status"))
