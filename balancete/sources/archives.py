"""The raw download area: choosing archives and unpacking their ledger CSVs.

``raw_zone`` lists the downloaded files (path, modification time, length and
bytes). Each period folder ``<yyyy>_<period>[_suffix]`` normally holds one
quarterly ZIP; the ETL reads one archive per folder, the smallest path.

Unpacking is the only step that needs Python on the executors: an archive is
opened with ``zipfile`` inside a ``mapInArrow`` task, every top-level CSV member
is streamed twice (charset check, then records) and records leave the task in
bounded Arrow batches, so no member is ever held whole in memory and an archive
is never split across tasks (a deflate stream cannot be split).
"""

from __future__ import annotations

import io
import zipfile
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import folder_period, folder_year
from ..functions.text import contains_any_upper
from .delimited import (
    LEDGER_COLUMNS,
    LEDGER_REQUIRED,
    BatchBuilder,
    detect_encoding,
    iter_records,
    normalize_header,
)

# What the unpacking task emits: one 'unreadable' row per archive that is not a
# readable ZIP, one 'member' row per top-level CSV member and one 'record' row
# per non-blank data record of every such member.
PARSED_SCHEMA = (
    "archive_path string, folder string, ano int, trimestre string, member string, "
    "kind string, encoding string, has_required boolean, record_no bigint, "
    "n_fields int, header_fields int, data string, reg_ans string, "
    "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
)

_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError, ValueError)


def archive_candidates(raw_zone: DataFrame) -> DataFrame:
    """Files whose last path piece ends in '.zip' (any case), with their folder."""
    name = F.element_at(F.split("path", "/"), -1)
    folder_path = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return (
        raw_zone.select("path")
        .filter(F.lower(name).endswith(".zip"))
        .select(F.col("path").alias("archive_path"), folder_path.alias("folder_path"))
    )


def with_folder_period(files: DataFrame) -> DataFrame:
    """Add ``folder`` (path without its last piece), ``ano`` and ``trimestre`` to a file listing."""
    folder = F.regexp_extract("archive_path", r"^(.*)/[^/]*$", 1)
    name = F.element_at(F.split(folder, "/"), -1)
    return files.withColumn("folder", folder).withColumn("ano", folder_year(name)).withColumn(
        "trimestre", folder_period(name))


def select_archives(raw_zone: DataFrame) -> DataFrame:
    """One archive per download folder: the folder's smallest ZIP path.

    Output: ``folder string, archive_path string, ano int, trimestre string``
    where ``folder`` is the folder's path and ano/trimestre come from its name.
    Only paths are read; whether an archive is readable plays no part.
    """
    chosen = archive_candidates(raw_zone).groupBy("folder_path").agg(F.min("archive_path").alias("archive_path"))
    name = F.element_at(F.split("folder_path", "/"), -1)
    return chosen.select(
        F.col("folder_path").alias("folder"),
        "archive_path",
        folder_year(name).alias("ano"),
        folder_period(name).alias("trimestre"),
    )


def with_content(chosen: DataFrame, raw_zone: DataFrame, partitions: int | None = None) -> DataFrame:
    """Attach archive bytes to chosen archives and deal archives over ``partitions`` tasks by size.

    With as many partitions as archives every archive has its own task, and the
    largest are started first.
    """
    from ..plans.sizing import task_by_size

    files = raw_zone.withColumnRenamed("path", "archive_path")
    if not partitions:
        return chosen.join(files.select("archive_path", "content"), "archive_path")
    sizes = chosen.join(files.select("archive_path", F.col("length").alias("_length")), "archive_path")
    dealt = sizes.withColumn("_task", task_by_size(F.col("_length"), F.col("archive_path"), partitions)).drop("_length")
    joined = dealt.join(files.select("archive_path", "content"), "archive_path")
    return joined.repartitionById(partitions, "_task").drop("_task")


def _parsed_arrow_schema():
    import pyarrow as pa

    text = pa.string()
    return pa.schema([
        ("archive_path", text), ("folder", text), ("ano", pa.int32()), ("trimestre", text),
        ("member", text), ("kind", text), ("encoding", text), ("has_required", pa.bool_()),
        ("record_no", pa.int64()), ("n_fields", pa.int32()), ("header_fields", pa.int32()),
        ("data", text), ("reg_ans", text), ("cd_conta_contabil", text), ("descricao", text),
        ("vl_saldo_inicial", text), ("vl_saldo_final", text),
    ])


def _unpack_batches(batches):
    out = BatchBuilder(_parsed_arrow_schema())
    for batch in batches:
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            base = {
                "archive_path": cols["archive_path"][i],
                "folder": cols["folder"][i],
                "ano": cols["ano"][i],
                "trimestre": cols["trimestre"][i],
            }
            for row in _unpack_one(cols["content"][i], base):
                if out.add(**row):
                    yield out.flush()
    if len(out):
        yield out.flush()


def _unpack_one(content: bytes, base: dict):
    """Rows for one archive (see PARSED_SCHEMA)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            info for info in archive.infolist()
            if not info.is_dir() and "/" not in info.filename and info.filename.lower().endswith(".csv")
        ]
        # First pass reads every member in full, which also verifies its CRC.
        encodings = {info.filename: detect_encoding(lambda info=info: archive.open(info)) for info in members}
    except _UNREADABLE:
        yield dict(base, kind="unreadable")
        return
    for info in members:
        enc = encodings[info.filename]
        records = iter_records(lambda info=info: archive.open(info), enc)
        header = normalize_header(next(records, []))
        has_required = all(name in header for name in LEDGER_REQUIRED)
        positions = [header.index(c) if c in header else None for c in LEDGER_COLUMNS]
        yield dict(base, member=info.filename, kind="member", encoding=enc,
                   has_required=has_required, header_fields=len(header))
        for record_no, fields in enumerate(records, start=1):
            values = {}
            for col, pos in zip(LEDGER_COLUMNS, positions):
                v = fields[pos] if pos is not None and pos < len(fields) else None
                values[col.lower()] = v if v else None
            yield dict(base, member=info.filename, kind="record", encoding=enc,
                       has_required=has_required, record_no=record_no,
                       n_fields=len(fields), header_fields=len(header), **values)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Unpack archives (``archive_path, folder, ano, trimestre, content``) into PARSED_SCHEMA rows."""
    from ..session import ship_package

    ship_package(archives.sparkSession)
    cols = archives.select("archive_path", "folder", "ano", "trimestre", "content")
    return cols.mapInArrow(_unpack_batches, PARSED_SCHEMA)


def is_landed(parsed: DataFrame) -> F.Column:
    """Data records of members that have the required columns and fit their header."""
    return (F.col("kind") == "record") & F.col("has_required") & (F.col("n_fields") <= F.col("header_fields"))


def landed_records(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The landing table: data records of members that have the required columns.

    Records with more fields than the header are dropped; shorter ones were
    padded with nulls when parsed.
    """
    return parsed.filter(is_landed(parsed)).select(
        "archive_path", "member", "record_no", "ano", "trimestre",
        "data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final", *extra,
    )


def reject_reason(parsed: DataFrame) -> F.Column:
    """Quarantine reason of a parsed row, or null when the row is not a reject."""
    return (
        F.when(F.col("kind") == "unreadable", F.lit("unreadable_archive"))
        .when((F.col("kind") == "member") & ~F.col("has_required"), F.lit("missing_columns"))
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine list: unreadable archives and CSV members lacking required columns."""
    reason = reject_reason(parsed)
    return parsed.filter(reason.isNotNull()).select("archive_path", "member", reason.alias("reason"))


def member_inventory(parsed: DataFrame) -> DataFrame:
    """Per CSV member: charset, required columns present, records landed and records dropped."""
    recs = parsed.filter(F.col("kind") == "record").groupBy("archive_path", "member").agg(
        F.count_if(F.col("n_fields") <= F.col("header_fields")).alias("fit"),
        F.count_if(F.col("n_fields") > F.col("header_fields")).alias("dropped"),
    )
    members = parsed.filter(F.col("kind") == "member").select("archive_path", "member", "encoding", "has_required")
    return members.join(recs, ["archive_path", "member"], "left").select(
        "archive_path", "member", "encoding", "has_required",
        F.when(F.col("has_required"), F.coalesce("fit", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
    )


def kept_rows_per_member(parsed: DataFrame) -> DataFrame:
    """Per CSV member: records landed, and those that name a claim account; members without any appear with 0."""
    landed = is_landed(parsed)
    return parsed.filter(F.col("member").isNotNull()).groupBy("archive_path", "member").agg(
        F.count_if(landed).alias("records"), F.count_if(landed & contains_any_upper("descricao")).alias("kept_rows"))
