"""Reading the landed input tables.

The ETL starts from four Parquet tables kept side by side in one folder:

* ``ledger_lines``   - one row per data line of a quarterly ledger CSV, as text
* ``raw_zone``       - the raw download area as a binary-file listing (ZIPs)
* ``registry_files`` - downloaded operator-registry CSV files
* ``listing_pages``  - fetched directory-index pages of the open-data portal

Reports over time also read ``registry_snapshots``, the registry files as
published at the end of each quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES = "ledger_lines"
RAW_ZONE = "raw_zone"
REGISTRY_FILES = "registry_files"
LISTING_PAGES = "listing_pages"
REGISTRY_SNAPSHOTS = "registry_snapshots"

LINE_KEY = ("folder", "file_name", "line_no")
LINES_PER_TASK = 500_000  # some 150 MB in memory


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed ledger lines; spread over all cores when the file has few row groups."""
    from ..plans.sizing import spread

    return spread(read_table(spark, root, LEDGER_LINES))


def ledger_lines_together(spark: SparkSession, root: str) -> DataFrame:
    """The landed ledger lines with all copies of a line in one task, for jobs that count or drop copies.

    There are as many tasks as the number of lines asks for, so what a task must
    sort or hash at once does not grow with the table.
    """
    lines = read_table(spark, root, LEDGER_LINES)
    tasks = max(spark.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    return lines.repartition(tasks, *LINE_KEY)


def raw_zone(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_ZONE)


def registry_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRY_FILES)


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTING_PAGES)


def registry_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRY_SNAPSHOTS)


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                      schema=None) -> DataFrame:
    """Stream an input table: new Parquet files named ``<name>*.parquet`` in ``root``, oldest first.

    A table stored as a folder of part files of that name is read as well.

    Without ``schema`` it is taken from the existing ``<root>/<name>.parquet``.
    """
    schema = schema or read_table(spark, root, name).schema
    reader = (spark.readStream.schema(schema)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
