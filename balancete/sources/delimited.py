"""Quote-aware reading of ';'-separated text files inside Spark tasks.

Spark's CSV reader cannot read text held in a binary column, cannot open ZIP
members, and decodes one charset per read, while these files choose their
charset per file. This module is the small per-file helper that runs inside
``mapInArrow`` tasks: it streams a file's bytes, picks its charset and yields
its records. Everything after that (header roles, projection, cleaning,
joins and aggregates) happens in Spark expressions.

Dialect: ';' separates fields, '"' quotes them (a doubled '"' is a literal
quote; ';' and line breaks may appear inside quotes), LF or CRLF ends a record.
Blank records are skipped. A leading UTF-8 byte-order mark is dropped.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
from collections.abc import Callable, Iterator
from typing import BinaryIO

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
_BOM = b"\xef\xbb\xbf"
_CHUNK = 1 << 20
# Stands for a carriage return that ends no record; decoded text never holds it.
_LONE_CR = "\udc0d"
# Descriptions may carry notes thousands of characters long; allow any field size.
csv.field_size_limit(min(sys.maxsize, 1 << 30))

# Required ledger columns and the columns a landed record keeps, in order.
LEDGER_REQUIRED = ("REG_ANS", "DESCRICAO", "VL_SALDO_FINAL")
LEDGER_COLUMNS = ("DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL")


def _skip_bom(stream: BinaryIO) -> io.BufferedReader:
    buffered = stream if isinstance(stream, io.BufferedReader) else io.BufferedReader(stream)
    if buffered.peek(3)[:3] == _BOM:
        buffered.read(3)
    return buffered


def detect_encoding(open_stream: Callable[[], BinaryIO]) -> str:
    """'UTF-8' when every byte is valid UTF-8, else 'ISO-8859-1'.

    The file is read to its end either way, so a damaged archive member is noticed here.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    with open_stream() as raw:
        stream = _skip_bom(raw)
        try:
            for chunk in iter(lambda: stream.read(_CHUNK), b""):
                decoder.decode(chunk)
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            while stream.read(_CHUNK):
                pass
            return LATIN1
    return UTF8


def iter_records(open_stream: Callable[[], BinaryIO], encoding: str) -> Iterator[list[str]]:
    """Yield every non-blank record of the file as a list of raw field strings."""
    lone = False

    def lines(text: io.TextIOWrapper) -> Iterator[str]:
        nonlocal lone
        for line in text:
            end = 2 if line.endswith("\r\n") else line.endswith("\n")
            if "\r" in (body := line[:len(line) - end]):
                lone, line = True, body.replace("\r", _LONE_CR) + line[len(line) - end:]
            yield line

    with open_stream() as raw:
        text = io.TextIOWrapper(_skip_bom(raw), encoding=encoding, newline="\n")
        for record in csv.reader(lines(text), delimiter=";", quotechar='"', doublequote=True, strict=False):
            if record:
                yield [field.replace(_LONE_CR, "\r") for field in record] if lone else record


def normalize_header(names: list[str]) -> list[str]:
    """Header names trimmed of white space and upper-cased."""
    return [n.strip().upper() for n in names]


class BatchBuilder:
    """Accumulates rows column-wise and emits Arrow record batches of bounded size."""

    def __init__(self, schema, max_rows: int = 8192):
        import pyarrow as pa

        self._pa = pa
        self.schema = schema
        self.max_rows = max_rows
        self._cols: dict[str, list] = {f.name: [] for f in schema}
        self._n = 0

    def add(self, **values) -> bool:
        for name, col in self._cols.items():
            col.append(values.get(name))
        self._n += 1
        return self._n >= self.max_rows

    def flush(self):
        batch = self._pa.RecordBatch.from_pydict(self._cols, schema=self.schema)
        self._cols = {f.name: [] for f in self.schema}
        self._n = 0
        return batch

    def __len__(self) -> int:
        return self._n
