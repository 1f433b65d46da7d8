"""Delimited files held as bytes in a table column (the downloaded registry files).

Each file is decoded by its own charset and split into records inside a
``mapInArrow`` task; records leave the task in bounded Arrow batches. Every
record row carries the file's normalised header so that column roles can be
resolved per file with Spark expressions afterwards.
"""

from __future__ import annotations

import io

from pyspark.sql import DataFrame

from .delimited import BatchBuilder, detect_encoding, iter_records, normalize_header

# record_no 0 is the header record itself (fields = the raw header names).
RECORDS_SCHEMA = (
    "source string, encoding string, record_no bigint, header array<string>, fields array<string>"
)


def _records_arrow_schema():
    import pyarrow as pa

    return pa.schema([
        ("source", pa.string()), ("encoding", pa.string()), ("record_no", pa.int64()),
        ("header", pa.list_(pa.string())), ("fields", pa.list_(pa.string())),
    ])


def _split_batches(batches, header_only: bool):
    out = BatchBuilder(_records_arrow_schema())
    for batch in batches:
        cols = batch.to_pydict()
        for source, content in zip(cols["source"], cols["content"]):
            def opener(content=content):
                return io.BytesIO(content)

            enc = detect_encoding(opener)
            records = iter_records(opener, enc)
            raw_header = next(records, [])
            header = normalize_header(raw_header)
            if out.add(source=source, encoding=enc, record_no=0, header=header, fields=raw_header):
                yield out.flush()
            if header_only:
                continue
            for record_no, fields in enumerate(records, start=1):
                if out.add(source=source, encoding=enc, record_no=record_no, header=header, fields=fields):
                    yield out.flush()
    if len(out):
        yield out.flush()


def split_records(files: DataFrame, header_only: bool = False) -> DataFrame:
    """Records of delimited files given as ``source string, content binary`` rows.

    A file is decoded as UTF-8 when all its bytes are valid UTF-8, else as
    Latin-1. Output follows RECORDS_SCHEMA; ``header`` is trimmed and upper-cased.
    """
    from ..session import ship_package

    ship_package(files.sparkSession)
    return files.select("source", "content").mapInArrow(
        lambda it: _split_batches(it, header_only), RECORDS_SCHEMA
    )
