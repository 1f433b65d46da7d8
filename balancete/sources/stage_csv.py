"""The consolidated stage CSV: export and read back.

The stage file is ';'-separated UTF-8 with an upper-case header; a field is
quoted with '"' only when it holds ';', '"' or a line break, and quotes inside
are doubled. Unmatched operators carry 'N/A' as tax id and name; other nulls
are empty fields. Amounts are plain decimals with two places.

Each export is a new version folder under the stage folder, and a one-line
record in ``_versions`` names it; readers take the latest version. An export
therefore replaces the earlier one for every reader without deleting files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGE_COLUMNS = (
    "REG_ANS", "CNPJ", "RAZAO_SOCIAL", "UF", "MODALIDADE", "TRIMESTRE", "ANO", "VALOR_DESPESA", "DESCRICAO",
)
NOT_MATCHED = "N/A"

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def stage_rows(enriched: DataFrame) -> DataFrame:
    """Consolidated rows (with ``matched``) as the nine text columns of the stage file."""
    unmatched = ~F.col("matched")
    return enriched.select(
        F.col("reg_ans").alias("REG_ANS"),
        F.when(unmatched, F.lit(NOT_MATCHED)).otherwise(F.col("cnpj")).alias("CNPJ"),
        F.when(unmatched, F.lit(NOT_MATCHED)).otherwise(F.col("razao_social")).alias("RAZAO_SOCIAL"),
        F.col("uf").alias("UF"),
        F.col("modalidade").alias("MODALIDADE"),
        F.col("trimestre").alias("TRIMESTRE"),
        F.col("ano").cast("string").alias("ANO"),
        F.col("valor_despesa").cast("decimal(18,2)").cast("string").alias("VALOR_DESPESA"),
        F.col("descricao").alias("DESCRICAO"),
    )


def publish_csv(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` in the stage file's CSV format as a new version below ``folder``; returns its folder.

    An empty input still produces a file holding just the header.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{folder.rstrip('/')}/{version}"
    rows.write.options(**_WRITE_OPTIONS).mode("errorifexists").csv(path)
    rows.sparkSession.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").text(
        f"{folder.rstrip('/')}/_versions")
    return path


def export_stage_csv(enriched: DataFrame, stage_dir: str) -> str:
    """Write a new version of the stage CSV and publish it; returns the version folder."""
    return publish_csv(stage_rows(enriched), stage_dir)


def latest_version(spark: SparkSession, stage_dir: str) -> str:
    """Folder of the most recently published stage version."""
    versions = spark.read.text(f"{stage_dir.rstrip('/')}/_versions")
    latest = versions.agg(F.max("value").alias("v")).first()["v"]
    if latest is None:
        raise FileNotFoundError(f"no stage CSV published under {stage_dir}")
    return f"{stage_dir.rstrip('/')}/{latest}"


def read_stage_text(spark: SparkSession, path: str) -> DataFrame:
    """The written records as text, without type conversion; empty fields read as ''."""
    schema = ", ".join(f"{c} string" for c in STAGE_COLUMNS)
    df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    # A CSV field is text: the reader's null for an empty field is the empty string here.
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STAGE_COLUMNS])


def read_stage_typed(spark: SparkSession, path: str) -> DataFrame:
    """The stage CSV as typed consolidated rows: 'N/A' and empty fields become null."""
    schema = (
        "REG_ANS string, CNPJ string, RAZAO_SOCIAL string, UF string, MODALIDADE string, "
        "TRIMESTRE string, ANO int, VALOR_DESPESA decimal(18,2), DESCRICAO string"
    )
    df = spark.read.schema(schema).options(**_READ_OPTIONS).option("nullValue", "").csv(path)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.nullif(c, F.lit(NOT_MATCHED))
        cols.append(c.alias(f.name.lower()))
    return df.select(*cols)
