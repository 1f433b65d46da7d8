"""How a quarter's claim total grows while late filings land, and where it will end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import QUARTER_LABEL, quarter_end, quarter_index


def quarter_index_of(moment: Column | str) -> Column:
    """Consecutive number of the calendar quarter (UTC) in which a timestamp lies."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
    return F.year(day) * 4 + F.quarter(day) - 1


def projected_totals(claims: DataFrame, now: str) -> DataFrame:
    """Claim total per quarter after each further quarter of filings, projected beyond ``now``.

    ``claims`` has ``folder, file_name, line_no, trimestre, valor, loaded_at``. Lines are
    taken once, at their first landing, and only if landed by the end of ``now``.

    The totals form a triangle: old quarters were seen at every lag, recent ones only at
    the first few. What is missing is filled in by the chain-ladder method: a total grows
    from one lag to the next by the factor at which all quarters seen at both have grown.
    Null where these totals were zero.
    """
    landed = claims.filter(F.col("trimestre").rlike(QUARTER_LABEL) & (F.col("loaded_at") < quarter_end(F.lit(now))))
    lines = landed.groupBy("folder", "file_name", "line_no", "trimestre").agg(
        F.min("loaded_at").alias("loaded_at"), F.min("valor").alias("valor"))
    lag = F.greatest(quarter_index_of("loaded_at") - quarter_index("trimestre"), F.lit(0))
    added = lines.groupBy("trimestre", lag.alias("lag")).agg(F.sum("valor").alias("added"))

    # From here on there is one row per quarter and lag.
    greatest = F.max(F.max("lag")).over(Window.partitionBy())
    grid = added.groupBy("trimestre").agg(greatest.alias("last")).select(
        "trimestre", F.explode(F.sequence(F.lit(0), "last")).alias("lag"))
    so_far = Window.partitionBy("trimestre").orderBy("lag")
    seen = (F.col("lag") == 0) | (quarter_index("trimestre") + F.col("lag") <= quarter_index(F.lit(now)))
    totals = (grid.join(added, ["trimestre", "lag"], "left")
              .withColumn("total", F.sum(F.coalesce("added", F.lit(0))).over(so_far).cast("decimal(28,2)"))
              .withColumn("before", F.lag("total").over(so_far)).withColumn("observed", seen))
    at_lag = Window.partitionBy("lag")
    growth = F.sum(F.when(F.col("observed"), F.col("total"))).over(at_lag).cast("double") / F.nullif(
        F.sum(F.when(F.col("observed"), F.col("before"))).over(at_lag).cast("double"), F.lit(0.0))
    ahead = totals.withColumn("growth", growth).withColumn("projected", ~F.col("observed"))
    unknown = F.max(F.col("projected") & F.col("growth").isNull()).over(so_far)
    factor = F.coalesce(F.product(F.when(F.col("projected"), F.col("growth"))).over(so_far), F.lit(1.0))
    return ahead.select("trimestre", "lag", "observed",
                        F.when(~unknown, F.col("total").cast("double") * factor).alias("total"))
