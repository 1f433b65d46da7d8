"""Documents whose sets of five-word shingles are alike, by an exact similarity join.

Texts with equal sets form one class first, so exact copies cost one set.
Classes that may be alike are brought together by min-hash keys; each such
group is cut into tiles by set size, and only tiles whose sizes allow the
similarity are paired. Within a pair of tiles a hashed bitmap of each set bounds
the overlap from above (``|x| + |y|`` less the differing bits, halved); pairs
that pass are decided exactly on the sorted shingle hashes. Pairs that are
already connected are not compared again, so a tile pair returns at most one
link per document, not all pairs of a group.

The keys take ``BANDS`` draws of ``ROWS`` minima: a pair at the lowest allowed
similarity of 0.8 shares none with a probability below 1e-9.

Null and blank texts have empty sets and are linked with nothing. Rows without
an id keep a null component. Repeated rows of one id are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import components, sorted_groups
from .store import stored
from .textbytes import hashed_words, mixed, shingles

WIDTH = 5
PERCENT = 80
BANDS, ROWS = 40, 4
BITMAP_WORDS = 16
TILE_SHINGLES = 1 << 20

_DRAWS = (mixed(np.arange(BANDS * ROWS, dtype=np.uint64) + np.uint64(0x5851F42D)) | np.uint64(1))[:, None]


def _minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the hash functions."""
    low = np.full(len(_DRAWS), np.iinfo(np.uint64).max)
    for i in range(0, len(values), 1024):
        np.minimum(low, (values[i:i + 1024] * _DRAWS).min(axis=1), out=low)
    return low


def _band_keys(values: np.ndarray) -> np.ndarray:
    low = _minima(values).reshape(BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        total = mixed(total + low[:, i])
    return total.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a digest of the set and its band keys for every text."""
    for batch in batches:
        words, first = hashed_words(batch.column(1))
        sizes, digests, keys = [], [], []
        for a, b in zip(first[:-1], first[1:], strict=True):
            values = np.unique(shingles(words[a:b], WIDTH))
            sizes.append(len(values))
            digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
            keys.append(_band_keys(values) if len(values) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], names=["id", "n", "digest", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of every text, as bytes."""
    for batch in batches:
        words, first = hashed_words(batch.column(1))
        for i in range(0, batch.num_rows, 256):
            values = [np.unique(shingles(words[a:b], WIDTH)).tobytes()
                      for a, b in zip(first[i:i + 256], first[i + 1:i + 257], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, 256), pa.array(values, pa.binary())], names=["id", "shingles"])


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(sets), BITMAP_WORDS * 64), dtype=bool)
    for row, values in zip(out, sets, strict=True):
        row[(values % np.uint64(BITMAP_WORDS * 64)).astype(np.int64)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def links_between(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int = PERCENT) -> list[tuple]:
    """Links that connect all alike documents of two tiles (side 0 and 1; side 2: one tile with itself)."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    sizes, sets, ids, side = sizes[order], [sets[i] for i in order], ids[order], side[order]
    maps, root, found = _bitmaps(sets), np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        # Partners are at least as large as i, and small enough for the overlap to reach the threshold.
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        rest = np.arange(i + 1, end)
        rest = rest[(root[rest] != root[i]) & ((side[rest] != side[i]) | (side[i] == 2))]
        if not len(rest):
            continue
        apart = np.bitwise_count(maps[rest] ^ maps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[rest] + sizes[i]
        most = (both - apart) // 2
        for j in rest[100 * most >= percent * (both - most)]:
            if root[j] == root[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            common = int((sets[j][np.minimum(at, len(sets[j]) - 1)] == sets[i]).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                found.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pair in sorted_groups(batches, "tile"):
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in pair["shingles"]]
        found = links_between(pair["id"].to_numpy(), sets, pair["side"].to_numpy())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])


def _tiles(members: DataFrame) -> DataFrame:
    """Rows (id, tile, side): each pair of tiles of a group whose sizes allow a link, with the documents of both.

    ``members`` has id, n and component. A tile holds one band of sizes (each
    a quarter larger than the last) or a part of one, of about TILE_SHINGLES.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / PERCENT)))
    members = members.withColumn("band", band)
    bands = members.groupBy("component", "band").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("parts"))
    above = bands.select("component", (F.col("band") - 1).alias("band"), F.col("parts").alias("above"))
    below = bands.select("component", (F.col("band") + 1).alias("band"), F.col("parts").alias("below"))
    bands = bands.join(above, ["component", "band"], "left").join(below, ["component", "band"], "left").fillna(0)
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    placed = members.join(bands, ["component", "band"]).withColumn("part", part)
    span = lambda n: F.sequence(F.lit(0).cast("long"), F.greatest(n, F.lit(1)) - 1)
    same = F.transform(span(F.col("parts")), lambda p: F.struct(
        F.xxhash64("component", "band", F.lit(0), F.least("part", p), F.greatest("part", p)).alias("tile"),
        F.when(p == F.col("part"), 2).when(p > F.col("part"), 0).otherwise(1).alias("side")))
    up = F.transform(span(F.col("above")), lambda p: F.struct(
        F.xxhash64("component", "band", F.lit(1), F.col("part"), p).alias("tile"), F.lit(0).alias("side")))
    down = F.transform(span(F.col("below")), lambda p: F.struct(
        F.xxhash64("component", F.col("band") - 1, F.lit(1), p, F.col("part")).alias("tile"), F.lit(1).alias("side")))
    none = F.array().cast("array<struct<tile:bigint,side:int>>")
    pairs = F.concat(same, F.when(F.col("above") > 0, up).otherwise(none),
                     F.when(F.col("below") > 0, down).otherwise(none))
    return placed.select("id", F.explode(pairs).alias("p")).select("id", "p.tile", "p.side")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """id, n_shingles and component_id (smallest id reachable over links) for every document."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    sketched = stored(texts.mapInArrow(_sketch, "id long, n long, digest binary, keys array<long>"), "shingle-sets")
    classes = (sketched.filter("id is not null and n > 0").groupBy("digest")
               .agg(F.min(F.struct("id", "n", "keys")).alias("first")).select("digest", "first.*"))
    classes = stored(classes, "shingle-classes")
    keyed = classes.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("key", "a")
    maybe = components(keyed.join(shared, "key").select("a", F.col("id").alias("b")))
    members = stored(classes.join(maybe, F.col("id") == F.col("node")).select("id", "n", "component"), "shingle-groups")
    sets = texts.join(members.select("id"), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(
        _sets, "id long, shingles binary")
    tiles = _tiles(members).join(sets, "id")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = tiles.repartition(tasks, "tile").sortWithinPartitions("tile").mapInArrow(_compare, "a long, b long")
    linked = components(links).withColumnRenamed("node", "id")
    named = (classes.select("digest", "id").join(linked, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("class_id")))
    return (sketched.select("id", "n", "digest").join(named, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id stays."""
    groups = near_duplicates(docs)
    extra = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(stored(extra, "near-copies"), "doc_id", "left_anti")
