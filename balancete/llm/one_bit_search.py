"""Nearest neighbours by cosine, found with randomly rotated one-bit codes.

Every distinct vector is scaled to length 1, continued with zeros to ``BITS``
dimensions if it is shorter, and turned by one random rotation. The signs of the
result are its code, and one number, the inner product of the turned vector with
its code, corrects estimates made from it. An estimate of a cosine from a code
errs by an angle whose spread is known, so each estimate has a lower and an
upper bound:

1. codes travel in blocks; each block of queries meets each block of codes, and
   names the rows whose upper bound reaches the k-th best lower bound there;
2. the k-th best lower bound over all blocks leaves few of these;
3. for them the cosine is computed on the original vectors.

Equal vectors share one code. Only the smallest ids of each can be among the
nearest, since ties go to smaller ids, so a vector that very many rows hold costs
no more than any other.

Vectors that are null, empty or zero or hold a null or non-finite component take
no part, nor do rows without an id. A shorter vector counts as continued with
zeros. Repeated rows count once; of different vectors under one id the nearer one
is reported. Other columns of the input are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

BITS = 1024
SPREADS = 1.9   # width of the bounds, in standard deviations of the estimate's error
ROWS = 32768    # codes per block
QUERIES = 1024  # query vectors per block
SALTS = 32

_PAIR = pa.schema([("query", pa.int64()), ("row", pa.int64()), ("low", pa.float32()), ("high", pa.float32())])


def rotation(width: int, bits: int = BITS, seed: int = 7) -> np.ndarray:
    """``width`` orthonormal rows of at least ``bits`` (a multiple of 8) columns: a random rotation of padded vectors."""
    size = max(bits, -(-width // 8) * 8)
    drawn = np.random.default_rng(seed).standard_normal((size, width))
    turned, upper = np.linalg.qr(drawn)
    return np.ascontiguousarray((turned * np.sign(np.diag(upper))).T.astype(np.float32))


def _rows(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, filled with zeros, each scaled by a power of two to avoid overflow."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    _, power = np.frexp(np.abs(out).max(axis=1))
    return np.ldexp(out, -power[:, None])


def _turned(lists: pa.Array, turn: np.ndarray) -> np.ndarray:
    rows = _rows(lists, len(turn))
    return (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32) @ turn


def _codes(turn: np.ndarray):
    """Adds each vector's packed signs and its inner product with them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                part = batch.slice(low, 4096)
                turned = _turned(part.column("vector"), turn)
                packed = np.packbits(turned > 0, axis=1)
                reach = np.abs(turned).sum(axis=1, dtype=np.float64) / np.sqrt(turned.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array([p.tobytes() for p in packed], pa.binary()), pa.array(reach)],
                    names=["row", "code", "reach"])
    return encode


def bounds(queries: np.ndarray, packed: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the cosine of every turned query with every code."""
    size = queries.shape[1]
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    estimate = (queries @ signs.T) / (np.sqrt(size) * reach).astype(np.float32)
    # The error grows with the sine of the angle, so estimate = cos(angle) + wide * sin(angle) at its edge.
    wide = SPREADS * np.sqrt(np.maximum(1 - reach ** 2, 0)) / reach / np.sqrt(max(size - 1, 1))
    cosine, sine = 1 / np.sqrt(1 + wide ** 2), wide / np.sqrt(1 + wide ** 2)
    middle = np.clip(estimate * cosine, -1, 1)
    off = np.sqrt(1 - middle ** 2) * sine
    low = np.where(middle > -cosine, middle * cosine - off, -1)
    high = np.where(middle < cosine, middle * cosine + off, 1)
    return low.astype(np.float32), high.astype(np.float32)


def _promising(turn: np.ndarray, k: int):
    """Per pair of blocks, the rows whose upper bound reaches the k-th best lower bound of their query."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, held = (batch.column(c).slice(i, 1).flatten() for c in ("queries", "codes"))
                ids, rows = asked.field("row").to_numpy(), held.field("row").to_numpy()
                queries = _turned(asked.field("vector"), turn)
                packed = np.frombuffer(b"".join(held.field("code").to_pylist()), np.uint8).reshape(len(rows), -1)
                reach = held.field("reach").to_numpy()
                for q in range(0, len(ids), 128):
                    part = [bounds(queries[q:q + 128], packed[r:r + 8192], reach[r:r + 8192])
                            for r in range(0, len(rows), 8192)]
                    low, high = (np.concatenate(b, axis=1) for b in zip(*part, strict=True))
                    need = -np.partition(-low, k - 1, axis=1)[:, k - 1:k] if len(rows) >= k else -2
                    query, row = np.nonzero(high >= need)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[q + query]), pa.array(rows[row]), pa.array(low[query, row]),
                         pa.array(high[query, row])], schema=_PAIR)
    return look


def _cosines(width: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                part = batch.slice(low, 4096)
                a, b = _rows(part.column("asked"), width), _rows(part.column("vector"), width)
                norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("query"), part.column("row"), pa.array((a * b).sum(axis=1) / norms), part.column("ids")],
                    names=["query", "row", "score", "ids"])
    return look


def _blocks(rows: DataFrame, size: int, least: int, name: str, *columns: str) -> tuple[DataFrame, int]:
    """Rows dealt by a hash into blocks of at most about ``size``, one list of structs per block."""
    count = max(least, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("row"), F.lit(count)).alias("block")
    return stored(rows.groupBy(block).agg(F.collect_list(F.struct("row", *columns)).alias(name)), f"search-{name}"), count


def _numbers(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _first(rows: DataFrame, by: list[str], order: list[Column], most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", place).filter(F.col("place") <= most)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the k nearest rows found for every row ``is_query`` selects."""
    sound = (F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
    rows = vectors.filter(sound).select(
        F.col(id_col).cast("long").alias("row"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    # 128 bits name a vector, so that hot ones travel as keys and not with all their components.
    rows = stored(rows.withColumn("key", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))), "search-rows")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    turn = rotation(width)

    # One row per distinct vector: its smallest ids (one more than k, as a query leaves out itself).
    once = _first(rows.select("key", "row").distinct(), ["key"], [F.asc("row")], k + 1)
    distinct = once.groupBy("key").agg(F.sort_array(F.collect_list("row")).alias("ids")).withColumn("row", F.col("ids")[0])
    asking = rows.filter("asks").select("key").distinct().withColumn("asking", F.lit(True))
    distinct = distinct.join(asking, "key", "left").join(
        rows.select("key", "row", "vector").dropDuplicates(["key", "row"]), ["key", "row"])
    # Different vectors under one id stay apart by a number of their own.
    distinct = stored(distinct.withColumn("row", F.monotonically_increasing_id()), "search-distinct")

    codes = distinct.select("row", "vector").mapInArrow(_codes(turn), "row long, code binary, reach double")
    spark = vectors.sparkSession
    codes, n_blocks = _blocks(codes, ROWS, spark.sparkContext.defaultParallelism, "codes", "code", "reach")
    queries, _ = _blocks(distinct.filter("asking").select("row", "vector"), QUERIES, 1, "queries", "vector")
    # Every block of queries goes to every block of codes: the stated query set against all rows.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = queries.withColumn("block", _numbers(n_blocks)).repartition(tasks, "block").join(codes, "block")
    named = stored(pairs.select("queries", "codes").mapInArrow(
        _promising(turn, k + 1), "query long, row long, low float, high float"), "search-named")

    reached = _first(named, ["query"], [F.desc("low")], k + 1).groupBy("query").agg(
        F.when(F.count("*") > k, F.min("low")).otherwise(-2).alias("need"))
    chosen = named.join(reached, "query").filter("high >= need").select("query", "row")
    asked = distinct.filter("asking").select(F.col("row").alias("query"), F.col("vector").alias("asked"))
    scored = chosen.join(distinct.select("row", "ids", "vector"), "row").join(asked, "query").select(
        "query", "row", "asked", "vector", "ids").mapInArrow(
        _cosines(width), "query long, row long, score double, ids array<long>")
    best = _first(scored, ["query"], [F.desc("score"), F.asc(F.col("ids")[0])], k + 1)
    best = best.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query", "vec_id").agg(
        F.max("score").alias("score"))
    best = _first(best, ["query"], [F.desc("score"), F.asc("vec_id")], k + 1).groupBy("query").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("found"))

    # Back to every asking row; a vector that many of them hold is dealt over SALTS parts.
    found = distinct.select("key", F.col("row").alias("query")).join(best, "query").withColumn("salt", _numbers(SALTS))
    askers = rows.filter("asks").select(F.col("row").alias("query_id"), "key").distinct().withColumn(
        "salt", F.pmod(F.xxhash64("query_id"), F.lit(SALTS)))
    result = askers.join(found, ["key", "salt"]).select("query_id", F.explode("found").alias("f")).select(
        "query_id", "f.vec_id", "f.score").filter("vec_id <> query_id")
    result = result.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _first(result, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score")
