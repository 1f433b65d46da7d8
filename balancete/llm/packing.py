"""Packing tokenized documents into fixed windows with little padding.

Every document is tokenized once, ended by one end id and cut into whole
windows; each whole window is a sequence. What remains of a document is
shorter than a window, and these remainders are combined: a histogram of their
lengths (at most one entry per length) is all the plan needs. Combinations of
two and three lengths that fill a window exactly are enumerated, non-negative
least squares finds how often to repeat each so that together they use up the
histogram, the counts are rounded down, and what they leave is packed greedily,
longest first. The plan is a small table of slots; remainders are numbered per
length without sorting them as a whole and joined to their slot.

A null or empty text is the end id alone. The vocabulary's special string in a
text is its special token. Repeated rows are packed each for
itself. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .tokens import SPLIT, SpacedTokens, byte_vocabulary

WINDOW = 1024
END_ID = 0
SPECIAL = {"<|endoftext|>": 50256}  # the vocabulary's added token

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class Tokenizer:
    """Ids of whole texts in the byte-level vocabulary; its special string is one token wherever it stands."""

    def __init__(self, folder: str):
        import tiktoken

        ranks = byte_vocabulary(folder)
        self.coder = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        begins = np.zeros(len(ranks) + len(SPECIAL), dtype=bool)
        begins[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.spaced = SpacedTokens(lambda text: self.coder.encode(" " + text, allowed_special="all"), begins, tuple(SPECIAL))

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.coder.encode(text, allowed_special="all"), dtype="<u4")

    def batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cut = [t.partition(" ") for t in texts]
        rest = self.spaced.batch([after for _, _, after in cut])
        out = []
        for text, (head, space, _), ids in zip(texts, cut, rest, strict=True):
            if not space or head[-1:].isspace():
                out.append(self.whole(text))
            else:
                out.append(np.concatenate([self.whole(head), ids]))
        return out


def _cut(folder: str, window: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizer(folder)
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                rows = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), coder.batch(texts), strict=True):
                    ids = np.append(ids, END_ID).astype("<u4")
                    rows += [(doc, a, min(window, len(ids) - a), zlib.crc32(ids[a:a + window]), len(ids))
                             for a in range(0, len(ids), window)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return pieces


def fill_counts(histogram: np.ndarray, window: int = WINDOW, steps: int = 400) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with how often to use it; together they use every piece once.

    ``histogram[n]`` is the number of pieces of length n (below ``window``).
    """
    left = histogram.astype(np.int64).copy()
    grid = [(a, b, window - a - b) for a in range(window // 32, window, window // 32)
            for b in range(a, window, 7) if window - a - b >= b]
    combos = [(a, window - a) for a in range(1, window // 2 + 1)] + grid
    lengths = np.array([c + (0,) * (3 - len(c)) for c in combos])
    used = lengths > 0
    # Multiplicative updates keep the repeat counts non-negative and lower the squared error in every step.
    goal = left.astype(float)
    pull = np.where(used, goal[lengths], 0).sum(axis=1)
    times = np.where(used, goal[lengths], np.inf).min(axis=1) / 4 + 1e-9
    for _ in range(steps):
        made = np.bincount(lengths.ravel(), weights=np.where(used, times[:, None], 0).ravel(), minlength=window)
        times *= pull / np.maximum(np.where(used, made[lengths], 0).sum(axis=1), 1e-12)
    plan = []
    for combo, repeat in sorted(zip(combos, times, strict=True), key=lambda x: (-x[1], x[0])):
        most = min(left[n] // combo.count(n) for n in combo)
        if repeat := int(min(np.floor(repeat), most)):
            plan.append((combo, repeat))
            for n in combo:
                left[n] -= repeat
    while left.any():
        combo, room = [], window
        while room and (fits := np.flatnonzero(left[:room + 1])).size:
            fits = fits[left[fits] > [combo.count(n) for n in fits]] if combo else fits
            if not fits.size:
                break
            combo.append(int(fits[-1]))
            room -= combo[-1]
        repeat = int(min(left[n] // combo.count(n) for n in combo))
        plan.append((tuple(combo), repeat))
        for n in combo:
            left[n] -= repeat
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first number, end number, sequence of the first, offset) for pieces numbered per length."""
    rows, taken, sequence = [], {}, 0
    for combo, repeat in plan:
        offset = 0
        for n in combo:
            low = taken.get(n, 0)
            rows.append((n, low, low + repeat, sequence, offset))
            taken[n] = low + repeat
            offset += n
        sequence += repeat
    return rows


def _numbered(pieces: DataFrame, by: str, parts: int = 256) -> DataFrame:
    """Number the rows of each ``by`` value from 0, part by part, so that no value is sorted in one task."""
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts))
    pieces = pieces.withColumn("_part", part)
    before = Window.partitionBy(by).orderBy("_part")
    counts = pieces.groupBy(by, "_part").agg(F.count("*").alias("_n"))
    counts = counts.select(by, "_part", (F.sum("_n").over(before) - F.col("_n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(by, "_part").orderBy("doc_id", "start")) - 1
    return (pieces.withColumn("_in", inside).join(counts, [by, "_part"])
            .withColumn("number", F.col("_before") + F.col("_in")).drop("_part", "_in", "_before"))


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: its place in its document, a checksum of its ids, its sequence and offset there.

    ``tokenizer_dir`` holds the vocabulary and defaults to TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(texts.mapInArrow(_cut(folder, window), _PIECE), "packing-pieces")
    counts = pieces.filter(F.col("length") < window).groupBy("length").count().collect()  # at most one row per length
    histogram = np.zeros(window, dtype=np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    plan = fill_counts(histogram, window)
    slots = spark.createDataFrame(_slots(plan), "length long, low long, high long, sequence long, offset long")
    mixed = sum(repeat for _, repeat in plan)
    short = _numbered(pieces.filter(F.col("length") < window), "length")
    # A bounded table: a few thousand combinations at most, whatever the corpus.
    placed = short.alias("p").join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length"))
                                   & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
    columns = ["doc_id", "start", "p.length", "ids_crc32", "doc_tokens"]
    placed = placed.select(*columns, (F.col("sequence") + F.col("number") - F.col("low")).alias("sequence_id"), "offset")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(4096))
    full = _numbered(pieces.filter(F.col("length") == window).withColumn("_group", part), "_group")
    sizes = full.groupBy("_group").count()
    first = F.sum("count").over(Window.orderBy("_group")) - F.col("count")
    full = full.join(sizes.select("_group", first.alias("_first")), "_group").alias("p")
    full = full.select(*columns, (F.col("_first") + F.col("number") + mixed).alias("sequence_id"),
                       F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full)
