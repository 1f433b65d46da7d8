"""Token alignment against a plain pair-by-pair version, with both vocabularies' own encoders.

The texts are made up for the test and include null, blank and repeated ones, odd
spacing, and strings that only look like special tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

from balancete.llm.token_alignment import align_tokens

TEXTS = [None, "", " ", "plain words and more plain words", "two  spaces \n and\ttabs\r\n", "naïve café 東京 👩‍🔬 résumé",
         "<|endoftext|> <s> text </s><0x41>", "▁marked ▁ words", "x" * 700, "plain words again", "a b 　c",
         " leading and trailing ", "don't stop; we'll go: 12345 6.78", "word " * 3000]


def byte_of() -> dict[str, int]:
    """The byte each printed character of the byte-level vocabulary stands for."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}


def spelled_tokens(text: str) -> tuple[list, list]:
    """Ids and bytes of both vocabularies' tokens, straight from the two libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        entries = {i: t for t, i in json.load(file)["model"]["vocab"].items()}
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_of()
    a = [(i, bytes(letters[c] for c in entries[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    return a, b


def spans(tokens: list) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i, spelled in tokens:
        out.append((i, at, at + len(spelled)))
        at += len(spelled)
    return out


def test_alignment_matches_a_plain_version(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 0)]  # one row is repeated
    expected, links = {}, {}
    for i, text in enumerate(TEXTS):
        a, b = spelled_tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            expected[i], links[i] = (0, 0, 0, 0, ""), []
            continue
        a, b = spans(a), spans(b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            inside = [",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)]
            groups.append("|".join(inside))
        links[i] = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        expected[i] = (len(a), len(b), len(groups), len(links[i]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    held = Counter(pair for i, _, _ in rows for pair in set(links[i]))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, pairs int")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"]) == expected[r["doc_id"]]
        mine = links[r["doc_id"]]
        assert r["count_sum"] == sum(held[p] for p in mine)
        assert r["n_best"] == sum(held[p] == most[p[0]] for p in mine)


def test_rare_pairs_are_counted_like_frequent_ones(spark, monkeypatch):
    from balancete.llm import token_alignment

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS[:9])], "doc_id long, text string")
    whole = align_tokens(docs).collect()
    monkeypatch.setattr(token_alignment, "FREQUENT", 3)
    assert sorted(align_tokens(docs).collect()) == sorted(whole)


def test_no_documents_give_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
