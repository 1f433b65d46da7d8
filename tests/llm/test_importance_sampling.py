"""Importance sampling against a plain count; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from balancete.llm import importance_sampling
from balancete.llm.importance_sampling import WordScanner, importance_sample, run_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def text(seed: int, words: int, topic: str) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", "And,", f"{topic}{draw.randrange(40)}", f"w{draw.randrange(900)}"])
                    for _ in range(words))


TEXTS = [None, "", " .;- ", "One", "É_é café-café 東京", "z" * 900 + " b c " + "y" * 300,
         *[text(i, 15 + i, "law" if i % 4 else "sea") for i in range(90)], text(500, 9000, "law")]


def runs(t: str | None) -> list[int]:
    lower = (t or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_buckets_do_not_depend_on_the_dictionary():
    plain = [Counter(runs(t)) for t in TEXTS]
    for most in (0, 5, 200_000):
        scanner = WordScanner(most)
        for _ in range(3):  # the dictionary has grown by the second reading
            buckets, _, counts = run_buckets(TEXTS, scanner)
            at = 0
            for want, n in zip(plain, counts.tolist(), strict=True):
                assert Counter(buckets[at:at + n].tolist()) == want
                at += n


def test_weights_and_draw_match_a_plain_version(spark):
    target = [text(1000 + i, 30, "sea") for i in range(20)] + [None, ""]
    rows = [(i, t, 1.5) for i, t in enumerate(TEXTS)]
    rows.append(rows[40])  # one row is repeated
    got = importance_sample(spark.createDataFrame(rows, "doc_id long, text string, score double"),
                            spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    s, t = (Counter(b for x in texts for b in runs(x)) for texts in ([r[1] for r in rows], target))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    want, fit = [], []
    for i, x, _ in rows:
        weight = sum(gain[b] for b in runs(x))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((i, len(runs(x)), weight, score))
        if len(WORD.findall((x or "").lower())) >= 20:
            fit.append((-score, i))
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    drawn = sorted((r["rank"], r["doc_id"]) for r in got if r["rank"])
    assert drawn == [(n, i) for n, (_, i) in enumerate(sorted(fit)[:len(fit) // 5], start=1)]
    on_topic = [r["weight"] for r in got if r["doc_id"] % 4 == 2 and 6 <= r["doc_id"] < 96]
    others = [r["weight"] for r in got if r["doc_id"] % 4 != 2 and 6 <= r["doc_id"] < 96]
    assert sum(on_topic) / len(on_topic) > sum(others) / len(others) + 1000


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(none, none).isEmpty() and importance_sampling.BUCKETS == 10000
