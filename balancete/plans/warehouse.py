"""The star schema: operator dimension, expense facts and statistics summary.

Tables are Parquet tables in a catalog database. Loading replaces each table
in full (``INSERT OVERWRITE``), so reloading is idempotent; no keys are
enforced. Facts are partitioned by ``ano`` and ``trimestre`` so quarter filters
prune partitions.

Facts and the operator dimension can also be kept in a folder of their own, into
which late filings and new registry snapshots are merged run by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.registry import upsert_dimension
from . import stored_table
from .sizing import durable

DIMENSION_DDL = "reg_ans STRING, cnpj STRING, razao_social STRING, uf STRING, modalidade STRING"
FACTS_DDL = "reg_ans STRING, valor_despesa DECIMAL(18,2), descricao STRING, ano INT, trimestre STRING"
STATS_DDL = (
    "razao_social STRING, uf STRING, total_despesas DECIMAL(28,2), media_trimestral DOUBLE, "
    "desvio_padrao DOUBLE, qtd_lancamentos BIGINT"
)
REGISTRY_DIMENSION_DDL = DIMENSION_DDL + ", active BOOLEAN"

FACT_COLUMNS = ("reg_ans", "trimestre", "ano", "valor_despesa", "descricao")


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the three tables when absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.operadoras ({DIMENSION_DDL}) USING parquet")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.despesas ({FACTS_DDL}) USING parquet PARTITIONED BY (ano, trimestre)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.despesas_agregadas ({STATS_DDL}) USING parquet")


def _replace(df: DataFrame, table: str) -> int:
    """Replace ``table`` in full with ``df`` (matched by column name); returns rows written."""
    spark = df.sparkSession
    target = [f.name for f in spark.table(table).schema.fields]
    obs = Observation(f"rows_{table.replace('.', '_')}")
    df.select(*target).observe(obs, F.count(F.lit(1)).alias("rows")).write.option(
        "partitionOverwriteMode", "static").insertInto(table, overwrite=True)
    return int(obs.get["rows"])


def load_star_schema(dimension: DataFrame, facts: DataFrame, stats: DataFrame,
                     database: str, location: str) -> DataFrame:
    """Load ``operadoras``, ``despesas`` and ``despesas_agregadas``; one row per table with rows written."""
    spark = dimension.sparkSession
    create_tables(spark, database, location)
    counts = [
        ("operadoras", _replace(dimension, f"{database}.operadoras")),
        ("despesas", _replace(facts, f"{database}.despesas")),
        ("despesas_agregadas", _replace(stats, f"{database}.despesas_agregadas")),
    ]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def merge_late_filings(folder: str, late: DataFrame) -> None:
    """Upsert late fact rows: each (reg_ans, trimestre) in ``late`` replaces that pair's rows in the stored table.

    Only the quarters that ``late`` touches are written again. Pairs are compared
    null-safely. Merging the same rows twice gives the same table.
    """
    spark = late.sparkSession
    late = durable(late.select(*FACT_COLUMNS))
    part = stored_table.part_of(F.col("trimestre"))
    quarters = late.select(part.alias("part")).distinct()
    pairs = late.select("reg_ans", "trimestre").distinct()
    touched = read_facts(spark, folder, quarters)
    kept = touched.join(
        pairs,
        touched["reg_ans"].eqNullSafe(pairs["reg_ans"]) & touched["trimestre"].eqNullSafe(pairs["trimestre"]),
        "left_anti",
    )
    stored_table.replace_parts(kept.unionByName(late), part, folder, quarters)


def store_facts(folder: str, facts: DataFrame) -> None:
    """Start a stored fact table, one part per quarter."""
    stored_table.replace_parts(facts.select(*FACT_COLUMNS), stored_table.part_of(F.col("trimestre")), folder)


def read_facts(spark: SparkSession, folder: str, quarters: DataFrame | None = None) -> DataFrame:
    return stored_table.read(spark, folder, FACTS_DDL, quarters).select(*FACT_COLUMNS)


def upsert_registry_dimension(folder: str, current: DataFrame) -> None:
    """Merge a registry snapshot into the stored operator dimension.

    Keys in ``current`` take its values and become active; stored keys absent
    from it keep their values and become inactive.
    """
    merged = upsert_dimension(read_dimension(current.sparkSession, folder).drop("active"), current)
    stored_table.replace_parts(merged, stored_table.part_of(), folder)


def store_dimension(folder: str, snapshot: DataFrame) -> None:
    """Start a stored operator dimension from a first snapshot (all active)."""
    rows = snapshot.select("reg_ans", "cnpj", "razao_social", "uf", "modalidade", F.lit(True).alias("active"))
    stored_table.replace_parts(rows, stored_table.part_of(), folder)


def read_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table.read(spark, folder, REGISTRY_DIMENSION_DDL)
