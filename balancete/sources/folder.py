"""Taking stock of the raw download folder itself.

Spark's file readers skip names that begin with '_' or '.', read a file as one
value and can't go beyond 2 GB, so the files are opened by their plain names and
read in pieces. The folder may lie on any file system that Arrow can open (local
or mounted paths, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.sizing import task_by_size
from .archives import archive_candidates, with_folder_period

_PIECE = 1 << 22


def _opened(folder: str) -> tuple[pafs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (pafs.LocalFileSystem(), folder) if folder.startswith("/") else pafs.FileSystem.from_uri(folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file at any depth below ``folder``: its path from there and its length. Only names are looked at."""
    system, top = _opened(folder)
    top = top.rstrip("/")
    found = system.get_file_info(pafs.FileSelector(top, recursive=True))
    files = [(f.path[len(top) + 1:], f.size) for f in found if f.type == pafs.FileType.File]
    return spark.createDataFrame(files, "path string, length long")


def _checksums(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _opened(folder)
        for batch in batches:
            sums = []
            for path in batch.column("archive_path").to_pylist():
                total = hashlib.sha256()
                with system.open_input_stream(f"{top.rstrip('/')}/{path}") as stream:
                    while piece := stream.read(_PIECE):
                        total.update(piece)
                sums.append(total.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("archive_path", "ano", "trimestre", "length")] + [pa.array(sums, pa.string())],
                names=["path", "ano", "trimestre", "length", "sha256"])
    return read


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every ZIP file below ``folder``: path, year and period of the folder that holds it, length and SHA-256.

    Files are dealt over the tasks by size, so that no task is left with several large ones.
    """
    from ..session import ship_package

    ship_package(spark)
    files = list_files(spark, folder)
    zips = with_folder_period(archive_candidates(files).join(
        files.withColumnRenamed("path", "archive_path"), "archive_path"))
    tasks = max(1, min(zips.count(), 4 * spark.sparkContext.defaultParallelism))
    dealt = zips.withColumn("task", task_by_size(F.col("length"), F.col("archive_path"), tasks)).repartitionById(tasks, "task")
    return dealt.select("archive_path", "ano", "trimestre", "length").mapInArrow(
        _checksums(folder), "path string, ano int, trimestre string, length long, sha256 string")
