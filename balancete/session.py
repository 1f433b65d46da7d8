"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins and shuffle partition counts from measured
sizes, splits skewed join partitions and reads small shuffles locally. The
session time zone is UTC because load times and quarter ends are UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archive bytes cross into Python tasks a few at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "balancete", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Steps that run Python inside tasks (archive unpacking, registry parsing,
    HTML unescaping) pickle functions by reference to this package. When the
    package is not installed on the executors, a zip of it is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    out_dir = tempfile.mkdtemp(prefix="balancete-pyfiles-")
    archive = os.path.join(out_dir, "balancete.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
