"""Streaming over sorted groups inside a task, and connected components over an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per value of ``key`` from batches sorted by it; only the current group is held."""
    held: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.table(batch)
        keys = table[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if a:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as columns ``a`` and ``b``.

    Returns ``node`` and ``component`` (its smallest node) for every node with an
    edge. Alternates large-star and small-star steps: each node's neighbours are
    tied to the smallest of them, until every tree is a star. All steps are
    shuffled aggregations and joins over the edges; nothing is collected.
    """
    tied = stored(_ordered(edges), "component-edges")
    state = None
    while True:
        both = tied.union(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
        tied = stored(_ordered(small), "component-edges")
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    nodes = tied.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(tied.select("b", "b").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller one; loops go."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
