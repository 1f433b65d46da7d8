"""Aligning the tokens of two vocabularies over the same texts.

Both token sequences of a text spell the same bytes, a space and the text. Per
slice of documents the work is a chain of Arrow steps:

1. token lists are flattened, with the document of each token as parent index;
   cumulative sums of token lengths, restarted at each document, give byte ends;
2. a full outer hash join on (document, end) finds the ends both sides have.
   Every distinct end closes one stretch of bytes that lies in exactly one token
   of each side, so the joined rows are the links between overlapping tokens;
   ends found on both sides cut the tokens into groups;
3. ``Table.group_by`` counts each id pair once per document.

Spark merges these partial counts, finds for each first id its most frequent
partner, and brings the counts back to the documents. Frequent pairs, of which
a bounded number is broadcast, are looked up in place; all others are joined by
pair, so no key that most documents hold is ever shuffled.

Null and empty texts, and texts that one vocabulary does not spell exactly, have
no tokens: all numbers are 0 and the digest is ''. Repeated rows count each for
itself. Other columns of the input are not looked at.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored
from .tokens import byte_tokens, piece_tokens, text_slices

FREQUENT = 1 << 17  # id pairs that are broadcast
_SHIFT = 32768      # above every id of the second vocabulary

_ROW = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                  ("n_links", pa.int64()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())),
                  ("times", pa.list_(pa.int64()))])
_ROW_DDL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "pairs array<long>, times array<long>")


class Side:
    """One vocabulary: its encoder, and the bytes, lengths and printed ids of its tokens."""

    def __init__(self, made):
        self.encoder, self.tokens = made
        self.lengths = pa.array([len(t) for t in self.tokens], pa.int64())
        ids = [str(i) for i in range(len(self.tokens))]
        self.printed = pa.array([i + mark for mark in (",", "|", ";", "") for i in ids])


def _nested(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.zeros(0, np.uint32)]).astype(np.int64))


def _ends(ids: pa.ListArray, side: Side, name: str) -> pa.Table:
    """Document, byte end in it and number of each token."""
    doc = pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.take(side.lengths, ids.flatten()))
    # A document's sum restarts from what the documents before it have reached.
    offsets = ids.offsets.to_numpy()
    reached = np.concatenate([[0], total.to_numpy()])[offsets[:-1]]
    return pa.table({"doc": doc, "end": pc.subtract(total, pc.take(pa.array(reached), doc)),
                     name: pa.array(np.arange(len(doc)))})


def align(a: pa.ListArray, b: pa.ListArray, first: Side, second: Side) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Links (doc, a, b as token numbers, both in byte order) and the last token of each group on both sides."""
    links = _ends(a, first, "a").join(_ends(b, second, "b"), ["doc", "end"], join_type="full outer", use_threads=False)
    # Few bytes a slice, so document and end fit one sort key.
    order = pc.sort_indices(pc.add(pc.multiply(links["doc"].cast(pa.int64()), 1 << 40), links["end"]))
    links = links.take(order)
    cut = links.filter(pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"])))
    links = links.set_column(links.column_names.index("a"), "a", pc.fill_null_backward(links["a"].combine_chunks()))
    links = links.set_column(links.column_names.index("b"), "b", pc.fill_null_backward(links["b"].combine_chunks()))
    return links.select(["doc", "a", "b"]), cut["a"].to_numpy(), cut["b"].to_numpy()


def _group_texts(a: pa.ListArray, b: pa.ListArray, a_last: np.ndarray, b_last: np.ndarray, first: Side,
                 second: Side) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2``, by placing every printed id where it belongs."""
    a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    a_at = np.arange(len(a.values)) + np.repeat(b_last + 1 - b_size, a_size)
    b_at = np.arange(len(b.values)) + np.repeat(a_last + 1, b_size)
    a_mark, b_mark = np.zeros(len(a_at), np.int64), np.zeros(len(b_at), np.int64)
    a_mark[a_last], b_mark[b_last] = 1, 2
    b_offsets = b.offsets.to_numpy()
    b_mark[b_offsets[1:][np.diff(b_offsets) > 0] - 1] = 3
    printed = pa.chunked_array([first.printed, second.printed])
    code = np.empty(len(a_at) + len(b_at), np.int64)
    code[a_at] = a.values.to_numpy() + a_mark * len(first.tokens)
    code[b_at] = b.values.to_numpy() + b_mark * len(second.tokens) + len(first.printed)
    offsets = pa.array((a.offsets.to_numpy() + b_offsets).astype(np.int32))
    parts = pa.ListArray.from_arrays(offsets, printed.combine_chunks().take(pa.array(code)))
    return pc.binary_join(parts, "").to_pylist()


def _encoded(texts: list[str | None], first: Side, second: Side) -> tuple[pa.ListArray, pa.ListArray]:
    """Ids of both vocabularies; none where a text is empty or not spelled exactly."""
    rows = []
    for side in (first, second):
        rows.append(side.encoder.batch([t or "" for t in texts]))
    none = np.zeros(0, np.uint32)
    for i, text in enumerate(texts):
        spelled = (" " + (text or "")).encode()
        if not text or any(b"".join([side.tokens[t] for t in ids[i].tolist()]) != spelled
                           for side, ids in zip((first, second), rows, strict=True)):
            rows[0][i] = rows[1][i] = none
    return _nested(rows[0]), _nested(rows[1])


def _per_document(folder: str):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Side(byte_tokens(folder)), Side(piece_tokens(folder))
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield _aligned_rows(part, first, second)
    return look


def _aligned_rows(part: pa.RecordBatch, first: Side, second: Side) -> pa.RecordBatch:
    a, b = _encoded(part.column("text").to_pylist(), first, second)
    links, a_last, b_last = align(a, b, first, second)
    texts = _group_texts(a, b, a_last, b_last, first, second)
    docs = part.num_rows

    def per_doc(parents) -> np.ndarray:
        return np.bincount(np.asarray(parents), minlength=docs)

    pair = pc.add(pc.multiply(pc.take(a.values, links["a"]), _SHIFT), pc.take(b.values, links["b"]))
    held = pa.table({"doc": links["doc"], "pair": pair, "n": pair}).group_by(
        ["doc", "pair"], use_threads=False).aggregate([("n", "count")])
    held = held.take(pc.sort_indices(held["doc"]))
    offsets = pa.array(np.concatenate([[0], np.cumsum(per_doc(held["doc"]))]).astype(np.int32))
    columns = [
        part.column("doc_id"), per_doc(pc.list_parent_indices(a)), per_doc(pc.list_parent_indices(b)),
        per_doc(np.asarray(pc.list_parent_indices(a))[a_last]), per_doc(links["doc"]),
        pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]),
        pa.ListArray.from_arrays(offsets, held["pair"].combine_chunks()),
        pa.ListArray.from_arrays(offsets, held["n_count"].combine_chunks())]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=_ROW)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per id pair, counted within each batch."""
    for batch in batches:
        pairs = batch.column("pairs").flatten()
        counts = pa.table({"pair": pairs, "docs": pairs}).group_by("pair", use_threads=False).aggregate([("docs", "count")])
        yield from counts.select(["pair", "docs_count"]).rename_columns(["pair", "docs"]).combine_chunks().to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, docs and best (no other pair of its first id is in more documents) of every linked id pair."""
    counts = aligned.select("pairs").mapInArrow(_partial_counts, "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs")).withColumn("a", F.expr(f"pair div {_SHIFT}"))
    counts = stored(counts, "alignment-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return stored(counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")),
                  "alignment-best")


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of both vocabularies, groups, links, and how common its links are in all documents.

    ``tokenizer_dir`` holds both vocabularies and defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_per_document(folder), _ROW_DDL)
    # The number tells repeated rows apart; it is fixed by being written.
    aligned = stored(rows.withColumn("row", F.monotonically_increasing_id()), "alignment-rows")
    counts = pair_counts(aligned)
    frequent = stored(counts.orderBy(F.desc("docs"), "pair").limit(FREQUENT), "alignment-frequent")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    looked_up = links.join(F.broadcast(frequent), "pair", "left")
    rare = looked_up.filter("docs is null").select("pair", "row", "times").join(counts, "pair")
    found = looked_up.filter("docs is not null").unionByName(rare)
    sums = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("docs") * F.col("times")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), F.col("groups").alias("groups_sha256"))
