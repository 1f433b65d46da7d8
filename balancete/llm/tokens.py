"""Token ids of many texts, encoding each distinct stretch between spaces once.

For the vocabularies used here a space before a stretch always begins a token,
so stretches can be encoded apart from each other. Where that does not hold (two
spaces in a row, other white space beside a space) a text is encoded as a whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
# How texts are split before byte pairs are merged, as the vocabulary's publisher defines it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"  # stands for a space in the piece vocabulary


class SpacedTokens:
    """Ids of a space followed by a text.

    ``encode`` gives these ids for any text; ``begins`` says for each id whether its token begins with
    a space. Texts or stretches that hold one of ``apart`` are encoded whole. The stretches seen so
    far are kept until there are more than ``keep``.
    """

    def __init__(self, encode: Callable[[str], list[int]], begins: np.ndarray, apart: tuple[str, ...] = (),
                 keep: int = 500_000):
        self.encode, self.begins, self.apart, self.keep = encode, begins, apart, keep
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.first = self.count = np.zeros(0, np.int64)  # where a stretch's ids are; -1 ids: it can't stand alone

    def _learn(self, stretches: list[str]) -> None:
        odd = np.array([not w or w[0].isspace() or w[-1].isspace() or any(s in w for s in self.apart)
                        for w in stretches], dtype=bool)
        sound = " ".join([w for w, bad in zip(stretches, odd, strict=True) if not bad])
        ids = np.array(self.encode(sound) if sound else [], np.uint32)
        begin = np.append(np.flatnonzero(self.begins[ids]), len(ids))
        first, count = np.zeros(len(odd), np.int64), np.full(len(odd), -1)
        first[~odd], count[~odd] = begin[:-1] + len(self.ids), np.diff(begin)
        self.ids = np.concatenate([self.ids, ids])
        self.first, self.count = np.concatenate([self.first, first]), np.concatenate([self.count, count])

    def batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of a space and the text, for each text."""
        if len(self.numbers) > self.keep:
            self._forget()
        known, number = len(self.numbers), self.numbers.setdefault
        codes = [np.array([number(w, len(self.numbers)) for w in t.split(" ")], dtype=np.int64) for t in texts]
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        out = []
        for text, code in zip(texts, codes, strict=True):
            n = self.count[code]
            if n.min() < 0:
                out.append(np.array(self.encode(text), np.uint32))
            else:
                out.append(self.ids[np.repeat(self.first[code] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return out


def byte_vocabulary(folder: str) -> dict[bytes, int]:
    """Bytes and id of every token of the byte-level vocabulary."""
    with open(os.path.join(folder, BYTE_RANKS), "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def byte_tokens(folder: str) -> tuple[SpacedTokens, list[bytes]]:
    """Encoder and token bytes by id of the byte-level vocabulary; its special strings are plain text."""
    import tiktoken

    ranks = byte_vocabulary(folder)
    coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = sorted(ranks, key=ranks.get)
    begins = np.array([t[:1] == b" " for t in tokens])
    return SpacedTokens(lambda text: coder.encode_ordinary(" " + text), begins), tokens


def piece_tokens(folder: str) -> tuple[SpacedTokens, list[bytes]]:
    """Encoder (which adds the space by itself) and token bytes by id of the piece vocabulary."""
    import sentencepiece

    coder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if coder.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
              for i, p in enumerate(pieces)]
    begins = np.array([p.startswith(SPACE_MARK) for p in pieces])
    return SpacedTokens(lambda text: coder.encode(text, num_threads=1), begins, (SPACE_MARK,)), tokens


def text_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``most`` bytes of a text or binary column (or one longer value)."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes + 64) - 1) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        yield batch.slice(low, high - low)
