"""One-bit search against brute force on vectors drawn for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from balancete.llm.one_bit_search import bounds, nearest, rotation

SCHEMA = "vec_id long, embedding array<double>, score string, row int"


def brute(rows: list, k: int) -> dict[int, list]:
    width = max(len(v) for _, v in rows)
    whole = np.array([list(v) + [0.0] * (width - len(v)) for _, v in rows])
    ids = np.array([i for i, _ in rows])
    unit = whole / np.linalg.norm(whole, axis=1)[:, None]
    out = {}
    for i, v in zip(ids, unit, strict=True):
        if i % 10 == 0:
            near = unit @ v
            order = [j for j in np.lexsort((ids, -near.round(12))) if ids[j] != i]
            out[int(i)] = [(int(ids[j]), near[j]) for j in order[:k]]
    return out


def test_search_finds_nearly_all_neighbours(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.standard_normal(24).tolist()) for i in range(1500)]
    rows += [(1500 + i, (np.array(rows[i][1]) * 3 + draw.standard_normal(24) * 0.4).tolist()) for i in range(300)]
    common = draw.standard_normal(24).tolist()
    rows += [(2000 + i, common) for i in range(700)]  # one vector holds a large part of all rows
    rows += [(3000, [1.0, 2.0]), (3001, [1.0, 2.0, 0.0]), (3010, [-1e150] * 24), (3011, [-1e-150] * 24)]
    odd = [(4000, None), (4010, []), (4020, [0.0] * 24), (4030, [float("nan")] * 24), (4040, [None, 1.0]), (None, common)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd + rows[:30]], SCHEMA)
    got = {}
    for r in sorted(nearest(table, F.col("vec_id") % 10 == 0).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute(rows, 5)
    assert set(got) == set(want) and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    assert got[2000] == [(i, got[2000][0][1]) for i in range(2001, 2006)]
    assert got[3010][0][0] == 3011 and got[3000][0][0] == 3001
    places = dict(rows)
    for q in (0, 500, 2010):
        a = np.array(places[q])
        for i, score in got[q]:
            b = np.array(places[i])
            assert abs(score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_bounds_hold_for_nearly_all_pairs():
    draw = np.random.default_rng(6)
    rows = draw.standard_normal((400, 40))
    rows[200:] = rows[:200] + 0.1 * draw.standard_normal((200, 40))
    unit = (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32)
    turned = unit @ rotation(40)
    low, high = bounds(turned, np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]))
    true = unit @ unit.T
    off = ~np.eye(400, dtype=bool)
    assert ((low <= true) & (true <= high))[off].mean() > 0.93
    assert (high - low)[off].mean() < 0.12


def test_few_or_no_vectors(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
    two = spark.createDataFrame([(1, [1.0, 0.0], "", 0), (2, [0.0, 2.0], "", 0)], SCHEMA)
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in nearest(two, F.lit(True)).collect()} == {(1, 1, 2), (2, 1, 1)}
