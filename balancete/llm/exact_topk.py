"""Exact top-k search by inner product, with a three-phase uniform threshold.

A vector's components are dealt into ``LISTS`` lists, and its score is the sum
of one partial score per list. Queries and rows travel in blocks of bounded
size. A task holds a group of row blocks and meets the blocks of queries one by
one, twice:

1. each list names its k best rows by partial score; their full scores are
   really reached, and the k-th best of these over all groups is a safe cutoff;
2. a row can reach the cutoff only if it has ``cutoff / LISTS`` or more in at
   least one list, so only such rows are collected;
3. their missing partial scores are resolved and the k best are kept.

Components are scaled and floored to integers, so scores are exact. A vector
that is null or holds a null or non-finite component takes no part; scores must
fit a 64-bit integer. A shorter
vector counts as continued with zeros. Repeated rows are candidates each for
itself; a query leaves out every row with its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .groups import sorted_groups
from .store import stored

LISTS = 2
SCALE = 64.0
BLOCK = 4096
QUERY_BLOCK = 1024
HELD = 16  # row blocks that a task holds at a time

_BLOCKS = "block long, ids binary, vectors binary"
_CUTOFFS = "array<struct<query_id: bigint, cutoff: bigint>>"


def _packed(size: int):
    """Rows of one block number as one pair of byte strings per ``size`` rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "block"):
            for low in range(0, group.num_rows, size):
                part = group.slice(low, size)
                rows = part["vector"].combine_chunks()
                width = np.diff(rows.offsets.to_numpy())
                vectors = np.zeros((len(rows), max(width.max(), 1)))
                vectors[np.arange(vectors.shape[1]) < width[:, None]] = rows.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part["block"][:1].combine_chunks(), pa.array([part["id"].to_numpy().tobytes()]),
                     pa.array([vectors.tobytes()])], names=["block", "ids", "vectors"])
    return pack


def _matrix(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(vectors.as_buffer(), np.float64).reshape(len(ids), -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in double precision where every sum fits, else in 64-bit integers."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0 ** 53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def _lists(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    width = min(queries.shape[1], rows.shape[1])
    return [_product(queries[:, i:width:LISTS], rows[:, i:width:LISTS]) for i in range(LISTS)]


def _facing(look, columns: list[str]):
    """``look`` at every block of queries together with the row blocks of its group, which come first."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            for at, asks, block, ids, vectors, cutoffs in zip(*batch.columns, strict=True):
                if at != group:
                    group, held = at, []
                if asks.as_py():
                    yield pa.RecordBatch.from_arrays(
                        look(block.as_py(), *_matrix(ids, vectors), held, cutoffs.as_py() or []), names=columns)
                else:
                    held.append(_matrix(ids, vectors))
    return meet


def _best(k: int, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def _joined(k: int, parts: list[tuple]) -> tuple[np.ndarray, ...]:
    """Query places, ids and scores found in several row blocks, the k best of each query."""
    query, ids, score = (np.concatenate(column) for column in zip((np.zeros(0, np.int64),) * 3, *parts, strict=True))
    best = _best(k, query, score, ids)
    return query[best], ids[best], score[best]


def _first_phase(k: int, share: int):
    """Scores that each query really reaches in a group: the ``share`` best of those named by the lists."""
    def look(block: int, q_ids: np.ndarray, q: np.ndarray, held: list, _) -> list[pa.Array]:
        parts = []
        for ids, rows in held:
            partial = _lists(q, rows)
            total = sum(partial)
            best = [np.argpartition(-p, min(k, len(ids) - 1), axis=1)[:, :k] for p in partial]
            named = np.sort(np.concatenate(best, axis=1), axis=1)
            once = np.concatenate([np.ones((len(q_ids), 1), bool), named[:, 1:] != named[:, :-1]], axis=1)
            query, at = np.nonzero(once & (ids[named] != q_ids[:, None]))
            at = named[query, at]
            parts.append((query, ids[at], total[query, at].astype(np.int64)))
        query, _, score = _joined(share, parts)
        return [pa.array(np.full(len(query), block)), pa.array(q_ids[query]), pa.array(score)]
    return _facing(look, ["block", "query_id", "score"])


def _second_phase(k: int):
    """The k best rows of each query in a group, of those that can reach its cutoff."""
    def look(_, q_ids: np.ndarray, q: np.ndarray, held: list, cutoffs: list[dict]) -> list[pa.Array]:
        known = {x["query_id"]: x["cutoff"] for x in cutoffs}
        cutoff = np.array([known.get(i, -(1 << 62)) for i in q_ids.tolist()], dtype=np.float64)[:, None]
        parts = []
        for ids, rows in held:
            partial = _lists(q, rows)
            query, at = np.nonzero(np.logical_or.reduce([p * LISTS >= cutoff for p in partial]))
            score = sum(p[query, at] for p in partial)
            keep = (score >= cutoff[query, 0]) & (ids[at] != q_ids[query])
            parts.append(_joined(k, [(query[keep], ids[at[keep]], score[keep].astype(np.int64))]))
        query, ids, score = _joined(k, parts)
        return [pa.array(q_ids[query]), pa.array(ids), pa.array(score)]
    return _facing(look, ["query_id", "vec_id", "score"])


def _ranked(scores: DataFrame, order: list[Column], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows for every row that ``is_query`` selects."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(sound & F.col(id_col).isNotNull())
    rows = usable.select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector"), is_query.alias("query"))
    rows = stored(rows, "topk-vectors")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(part: DataFrame, size: int, name: str) -> DataFrame:
        count = max(1, -(-part.count() // size))
        part = part.select(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block"), "id", "vector")
        part = part.repartition(min(count, tasks), "block").sortWithinPartitions("block")
        return stored(part.mapInArrow(_packed(size), _BLOCKS), name)

    queries = blocks(rows.filter("query"), QUERY_BLOCK, "topk-queries")
    data = blocks(rows, BLOCK, "topk-rows")
    n_blocks = max(1, data.count())
    groups = max(min(tasks, n_blocks), -(-n_blocks // HELD))
    data = data.select(F.pmod("block", F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("asks"), *data.columns,
                       F.lit(None).cast(_CUTOFFS).alias("cutoffs"))

    def facing(asking: DataFrame) -> DataFrame:
        """Every block of queries beside every group of row blocks: the stated query set against all rows.

        Both sides are only dealt out to the groups; neither is sent to the driver or to every task.
        """
        spread = asking.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asks"),
                               "block", "ids", "vectors", "cutoffs")
        return data.union(spread).repartitionById(groups, "group").sortWithinPartitions("group", "asks")

    # The best scores of a query are spread over the groups, so a few of each make a close cutoff.
    share = min(k, 2 + -(-3 * k // groups))
    reached = facing(queries.withColumn("cutoffs", F.lit(None).cast(_CUTOFFS))).mapInArrow(
        _first_phase(k, share), "block long, query_id long, score long")
    cutoffs = (_ranked(reached, [F.desc("score")], k).groupBy("block", "query_id")
               .agg(F.min("score").alias("score"), F.count("*").alias("n")).filter(F.col("n") == k)
               .groupBy("block").agg(F.collect_list(F.struct("query_id", F.col("score").alias("cutoff"))).alias("cutoffs")))
    asking = queries.hint("merge").join(stored(cutoffs, "topk-cutoffs"), "block", "left")
    found = facing(asking).mapInArrow(_second_phase(k), "query_id long, vec_id long, score long")
    return _ranked(found, [F.desc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")
