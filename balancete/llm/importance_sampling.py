"""Drawing documents that resemble a target collection, by importance resampling of word runs.

Every run of one to three consecutive words falls into one of ``BUCKETS`` buckets,
by the CRC of its text. How much more frequent a bucket is in the target texts
than in all documents is its gain; a document's weight is the sum of gains over
its runs. Adding noise to the weights (the Gumbel distribution) and taking the
highest sums draws documents in proportion to their weights.

Texts are scanned with an Aho-Corasick automaton over distinct words, each with a
delimiter on both sides. A word's entry carries its CRC and its length, which is
all that is needed to compose the CRC of a run from those of its words, so runs
are never spelled out. Each task grows its dictionary from the texts it reads, up
to ``DICTIONARY`` words; any other word's entry is computed where it stands.

Words are runs of digits, letters a-z (A-Z count as lower case) and characters
beyond ASCII. A null or blank text has no runs and weight 0. Repeated rows count
each for itself. Other columns of the input are not looked at.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored
from .tokens import text_slices

BUCKETS = 10_000
DICTIONARY = 200_000

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def _appended_zeros() -> np.ndarray:
    """For 0 to 255 zero bytes: what appending them makes of a CRC, as four tables over its bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    tables = np.empty((256, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(1, 256):
        tables[n] = (tables[n - 1] >> 8) ^ step[tables[n - 1] & 255]
    return tables


_ZEROS = _appended_zeros()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC of two texts put together, from the CRC of each and the length of the second."""
    left, more = left.copy(), length.copy()
    while len(at := np.flatnonzero(more > 0)):
        n, x = np.minimum(more[at], 255), left[at]
        left[at] = (_ZEROS[n, 0, x & 255] ^ _ZEROS[n, 1, (x >> 8) & 255]
                    ^ _ZEROS[n, 2, (x >> 16) & 255] ^ _ZEROS[n, 3, x >> 24])
        more[at] -= n
    return left ^ right


class WordScanner:
    """Finds the words of a text and the CRC and length of each, by a dictionary that grows with what it sees."""

    def __init__(self, most: int = DICTIONARY):
        self.most = most
        self.words = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.known, self.waiting = 0, {}
        self.crc, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _grow(self) -> None:
        """Take in the waiting words once they are many, so that the automaton is rebuilt only a few times."""
        if len(self.waiting) <= self.known // 2:
            return
        new = list(self.waiting.items())[:self.most - self.known]
        for number, (word, _) in enumerate(new, start=self.known):
            self.words.add_word(f" {word} ", number)
        self.words.make_automaton()
        self.crc = np.concatenate([self.crc, np.array([crc for _, crc in new], np.uint32)])
        self.length = np.concatenate([self.length, np.array([len(word) for word, _ in new], np.int64)])
        self.known, self.waiting = self.known + len(new), {}

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word ends, its CRC and its length; ``text`` is plain and has a space at both ends."""
        gap = np.frombuffer(text, np.uint8) == 32
        starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        crc, length = np.zeros(len(ends), np.uint32), ends - starts
        letters = text.decode("latin-1")  # one character per byte
        open_words = np.ones(len(ends), bool)
        if self.known:
            found = np.fromiter(self.words.iter(letters), dtype=[("end", np.int64), ("word", np.int64)])
            at = np.searchsorted(ends, found["end"])
            crc[at], length[at], open_words[at] = self.crc[found["word"]], self.length[found["word"]], False
        for i in np.flatnonzero(open_words).tolist():
            low, high = starts[i], ends[i]
            crc[i] = value = zlib.crc32(text[low:high])
            if self.known < self.most and high - low < 64:
                self.waiting[letters[low:high]] = value
        self._grow()
        return ends, crc, length


def run_buckets(texts: list[str | None], scanner: WordScanner, buckets: int = BUCKETS) -> tuple[np.ndarray, ...]:
    """Buckets of the runs of all texts, text by text, and for each text its words and runs."""
    plain = [(t or "").encode().translate(_PLAIN) for t in texts]
    ends, crc, length = scanner.scan(b" " + b" ".join(plain) + b" ")
    last = np.cumsum([len(p) + 1 for p in plain])
    doc = np.searchsorted(last, ends)
    runs, there = np.zeros((len(ends), 3), np.uint32), np.zeros((len(ends), 3), bool)
    runs[:, 0], there[:, 0] = crc, True
    one = np.ones(len(ends), np.int64)
    for n in (1, 2):  # a run and the word after it
        if len(ends) > n:
            spaced = joined_crc(runs[:-n, n - 1], np.full(len(ends) - n, _SPACE), one[n:])
            runs[:-n, n] = joined_crc(spaced, crc[n:], length[n:])
            there[:-n, n] = doc[n:] == doc[:-n]
    words = np.bincount(doc, minlength=len(texts))
    return ((runs % np.uint32(buckets))[there].astype(np.uint16), words,
            np.bincount(doc, weights=there.sum(axis=1), minlength=len(texts)).astype(np.int64))


def _bucketed(buckets: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, words, runs = run_buckets(part.column("text").to_pylist(), scanner, buckets)
                offsets = np.concatenate([[0], np.cumsum(2 * runs)]).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words), pa.array(runs), held],
                                                 names=["doc_id", "n_words", "n_features", "buckets"])
    return look


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16)


def _counted(buckets: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, "buckets"):
                total += np.bincount(_numbers(part.column("buckets")), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])
    return look


def _weighed(gains: np.ndarray):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "buckets"):
                runs = part.column("n_features").to_numpy()
                total = np.concatenate([[0], np.cumsum(gains[_numbers(part.column("buckets"))])])
                ends = np.cumsum(runs)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_words"), part.column("n_features"),
                     pa.array(total[ends] - total[ends - runs])], names=["doc_id", "n_words", "n_features", "weight"])
    return look


def bucketed_texts(texts: DataFrame, doc_id: Column, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Per text: doc_id, n_words, n_features and the buckets of its runs, written once."""
    ids = texts.select(doc_id.cast("long").alias("doc_id"), "text")
    return stored(ids.mapInArrow(_bucketed(buckets), "doc_id long, n_words long, n_features long, buckets binary"), name)


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the documents, rounded down."""
    def counts(bucketed: DataFrame) -> list[int]:
        rows = bucketed.select("buckets").mapInArrow(_counted(buckets), "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect()  # at most one row per bucket
        held = {r["bucket"]: r["n"] for r in rows}
        return [held.get(i, 0) for i in range(buckets)]

    s, t = counts(documents), counts(target)
    all_s, all_t = float(sum(s) + buckets), float(sum(t) + buckets)
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t)))
                     for a, b in zip(s, t, strict=True)], np.int64)


def ranked(rows: DataFrame, most: int) -> DataFrame:
    """Adds rank, by falling score and then doc_id, to the ``most`` first rows; null for the others.

    Rows are dealt into ranges of the order, and ranked within each after those before it.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc("doc_id")]
    ranges = stored(rows.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "sampling-ranges")
    sizes = ranges.groupBy("_range").count()
    before = sizes.select("_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    place = (F.col("_before") + inside).alias("rank")
    # One row per range: as small as the number of partitions.
    numbered = ranges.join(F.broadcast(before), "_range").select(*rows.columns, place)
    return numbered.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                      seed: int = 42) -> DataFrame:
    """Every document's n_features, weight, score and, if drawn, its rank.

    ``percent`` of the documents with ``min_words`` words or more are drawn; the same seed draws the same ones.
    """
    found = bucketed_texts(docs, F.col("doc_id"), "sampling-documents")
    gains = bucket_gains(found, bucketed_texts(target, F.lit(0), "sampling-target"))
    weighed = found.mapInArrow(_weighed(gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "sampling-scores")
    fit = F.col("n_words") >= min_words
    rank = ranked(scored.filter(fit), percent * scored.filter(fit).count() // 100)
    return rank.unionByName(scored.filter(~fit).withColumn("rank", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", "rank")
