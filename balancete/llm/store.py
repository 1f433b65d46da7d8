"""Intermediate tables, written once to the shared checkpoint folder and read back from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..plans.sizing import work_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the written table.

    Later steps neither recompute it nor depend on the executors that made it, so
    the shuffle files of its making go as soon as it is written.
    """
    path, conf = f"{work_dir(df.sparkSession, name)}/table", df.sparkSession.conf
    before = conf.get(_CLEAN_UP, None)
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_CLEAN_UP) if before is None else conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
