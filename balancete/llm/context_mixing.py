"""Scoring texts with a byte model that mixes hashed contexts, learned from the corpus.

A text's bytes (lower-cased, closed by one end byte) are predicted bit by bit.
For the word so far, and for the nearest ``LENGTHS`` bytes, hashed
tables hold how often a bit was 0 or 1 after that context; each gives one
prediction. The predictions are combined in the logistic domain by weights that are chosen by
a gate (the bit's place in its byte and which contexts were seen before) and
learned online, in small steps over texts the tables were not counted from. A
last table refines the mixed probability by how it fared. The product over all
bits is a probability of the text.

Spark counts contexts in all training texts. One in ``MIX_SHARE`` of them teaches
the mixing first and is counted afterwards. Tables have a fixed number of slots, so the model that every
task receives is bounded (``SLOTS`` * 2 bytes), whatever the corpus. The words'
own counts, for the unigram score given for comparison, grow with the corpus
and are joined; only words making up at least 1/``COMMON`` of all tokens, of
which there can be no more than ``COMMON``, are sent to the tasks.

Null and empty texts consist of the end alone. Without training texts every
bit has probability 1/2. Repeated rows are scored each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored
from .textbytes import hashed_words, mixed, run_hashes, text_bytes

LENGTHS = (1, 2, 3, 4, 5, 6)  # of the byte contexts
ORDERS = LENGTHS[-1] + 1
SLOTS = 1 << 24
BLOCKS = 256
COMMON = 1 << 20
MIX_SHARE = 32
END = 0xFF  # occurs in no UTF-8 text
CHUNK = 1 << 19
HELD = 1 << 20  # different contexts gathered before they are counted in the table
GATES, BUCKETS = 64, 33
_SHIFT = np.uint64(65 - SLOTS.bit_length())
END_WORD = -1

_SCHEMA_COUNTS = "block int, counts binary"


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What the predictions of each byte depend on, and where texts start.

    The first row packs the byte itself and those before it, from the nearest;
    the second the word so far, as a hash, with the byte itself in the last place.
    """
    data, rows = text_bytes(column)
    start = rows + np.arange(len(rows))
    line = np.full(ORDERS + start[-1], END, np.uint8)
    place = np.ones(start[-1], dtype=bool)
    place[start[1:] - 1] = False
    line[ORDERS:][place] = data
    keys = np.zeros((2, start[-1]), np.uint64)
    for back in range(ORDERS):
        keys[0] = (keys[0] << np.uint64(8)) | line[ORDERS - back:len(line) - back]
    # Contexts don't reach into the text before: its last bytes count as ends.
    for back in range(1, ORDERS):
        for ahead in range(back):
            at = start[:-1] + ahead
            at = at[at < start[1:]]
            keys[0, at] |= np.uint64(0xFF) << np.uint64(8 * (ORDERS - 1 - back))
    own = line[ORDERS:]
    word = np.arange(1, len(own) + 1)
    word[~(_CLOSES[own])] = 0
    word = np.concatenate([[0], np.maximum.accumulate(word)[:-1]])
    keys[1] = (run_hashes(own, word, np.arange(len(own))) & ~np.uint64(0xFF)) | own
    return keys, start


_CLOSES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32, END])


def _near(near: np.ndarray, order: int) -> np.ndarray:
    """A hash of the nearest ``order`` bytes."""
    context = (near & np.uint64((1 << (8 * (ORDERS - 1))) - 1)) >> np.uint64(8 * (ORDERS - 1 - order))
    return mixed(context * np.uint64(8) + np.uint64(order))


def _contexts(keys: np.ndarray) -> list[np.ndarray]:
    """The contexts of each byte: the nearest bytes by length, then the word so far."""
    return [context & ~np.uint64(0xFF) for context in [_near(keys[0], n) for n in LENGTHS] + [keys[1]]]


def _slots(context: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Table slot of a context and the first bits of the byte itself (with a leading 1)."""
    h = (context ^ node) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    return ((h * np.uint64(0xD6E8FEB86659FD93)) >> _SHIFT).view(np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.diff(np.append(first, len(keys)))


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about CHUNK bytes of text each."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + CHUNK, side="right")))
            yield batch.slice(low, high - low)
            low = high


def _count(table: np.ndarray, context: np.ndarray, byte: np.ndarray, times: np.ndarray) -> None:
    context, times = context & ~np.uint64(0xFF), times.astype(np.uint32)
    for bit in range(8):
        at = 2 * _slots(context, np.uint64(1 << bit) | (byte >> np.uint64(8 - bit)))
        np.add.at(table, at + ((byte >> np.uint64(7 - bit)) & np.uint64(1)).view(np.int64), times)


def _squeezed(counts: np.ndarray) -> bytes:
    """The places and values of all counts that are not 0, compressed; see ``_restored``."""
    at = np.flatnonzero(counts)
    # Equal bytes of all numbers stand together, as most numbers are small.
    numbers = np.stack([np.diff(at, prepend=0).astype(np.uint32), counts[at]])
    return len(at).to_bytes(4, "little") + pa.compress(
        np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def _restored(data: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(data[:4].to_pybytes(), "little")
    numbers = np.frombuffer(pa.decompress(data[4:], 8 * n, codec="zstd"), np.uint8).reshape(4, -1)
    gaps, values = np.ascontiguousarray(numbers.T).view(np.uint32).reshape(2, n)
    return np.cumsum(gaps, dtype=np.int64), values


class Gathered:
    """Different keys with their counts, joined over many chunks so that frequent ones are handed on once."""

    def __init__(self, count):
        self.count, self.parts, self.size = count, [], 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(_distinct(keys))
        self.size += len(self.parts[-1][0])
        if self.size > HELD:
            self.hand_on()

    def hand_on(self) -> None:
        if self.size:
            keys, times = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            self.count(keys[first], np.add.reduceat(times[order], first))
        self.parts, self.size = [], 0


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(2 * SLOTS, np.uint32)

    def count_near(near: np.ndarray, times: np.ndarray) -> None:
        for order in LENGTHS:
            # Sorted from the byte itself outwards, equal pairs of byte and context stand together for every length.
            short = near >> np.uint64(8 * (ORDERS - 1 - order))
            first = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]]))
            _count(table, _near(near[first], order), near[first] >> np.uint64(8 * (ORDERS - 1)),
                   np.add.reduceat(times, first))

    near = Gathered(count_near)
    words = Gathered(lambda keys, times: _count(table, keys, keys & np.uint64(0xFF), times))
    for chunk in _chunks(batches, 0):
        keys = _grams(chunk.column(0))[0]
        near.add(keys[0])
        words.add(keys[1])
    near.hand_on()
    words.hand_on()
    blocks = table.reshape(BLOCKS, -1)
    for i in np.flatnonzero(blocks.any(axis=1)):
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([_squeezed(blocks[i])])],
                                         names=["block", "counts"])


def _add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each block."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            at, values = _restored(counts.as_buffer())
            if block not in sums:
                sums[block] = np.zeros(2 * SLOTS // BLOCKS, np.uint32)
            held = sums[block][at]
            sums[block][at] = held + np.minimum(values, ~held)  # a full count stays full
    for block, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([_squeezed(counts)])],
                                         names=["block", "counts"])


def _predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the counts of each block into predictions: log odds, and how sure they are."""
    for batch in batches:
        for block, data in zip(batch.column(0), batch.column(1), strict=True):
            at, values = _restored(data.as_buffer())
            counts = np.zeros(2 * SLOTS // BLOCKS)
            counts[at] = values
            zero, one = counts.reshape(-1, 2).T
            odds = np.log((one + 0.05) / (zero + 0.05)) * (1 - 1 / (zero + one + 1.5))
            odds = np.where((odds == 0) & (one > 0), 1e-3, odds).astype(np.float16)  # 0 stands for a context not seen
            yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int32()), pa.array([odds.tobytes()])],
                                             names=["block", "counts"])


_FLOATS = np.arange(1 << 16, dtype=np.uint16).view(np.float16).astype(np.float32)  # quicker than converting each


class Model:
    """Context tables with the mixing weights and the refining table."""

    def __init__(self, blocks: dict[int, bytes]):
        self.load(blocks)
        self.weights = np.full((len(LENGTHS) + 2, GATES), 0.3, np.float32)
        self.refined = np.zeros((2, GATES * BUCKETS))

    def load(self, blocks: dict[int, bytes]) -> None:
        """Take over the predictions of these blocks of slots; others are not seen."""
        size = SLOTS // BLOCKS
        self.odds = np.zeros(SLOTS, np.float16)
        for block, data in blocks.items():
            self.odds[block * size:(block + 1) * size] = np.frombuffer(data, np.float16)

    def predict(self, keys: np.ndarray) -> Iterator[tuple]:
        """For each bit: the contexts' predictions, the gate, the mixed log odds and the bit itself."""
        contexts, byte = _contexts(keys), keys[1] & np.uint64(0xFF)
        # Neighbours that share a byte and its context are looked up once.
        first = [np.concatenate([[True], (c[1:] != c[:-1]) | (byte[1:] != byte[:-1])]) for c in contexts]
        looked_up = [(c[f], byte[f], np.cumsum(f) - 1) for c, f in zip(contexts, first, strict=True)]
        for bit in range(8):
            inputs = []
            gate = np.full(len(byte), bit, np.uint8)
            for i, (context, own, back) in enumerate(looked_up):
                own = np.uint64(1 << bit) | (own >> np.uint64(8 - bit))
                inputs.append(_FLOATS[self.odds[_slots(context, own)].view(np.uint16)][back])
                if i >= len(contexts) - 3:
                    gate += (inputs[-1] != 0).view(np.uint8) << np.uint8(i - len(contexts) + 6)
            gate = gate.astype(np.int64)
            inputs.append(np.full(len(byte), 0.3, np.float32))
            total = sum(w[gate] * x for w, x in zip(self.weights, inputs, strict=True))
            yield inputs, gate, np.clip(total, -12, 12), ((byte >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)

    def learn(self, keys: np.ndarray, times: np.ndarray, rate: float = 0.1, step: int = 1024) -> None:
        """One online pass: predict, then correct the weights and note the outcome for refinement."""
        for low in range(0, len(times), step):
            n = times[low:low + step].astype(np.float64)
            for inputs, gate, t, y in self.predict(keys[:, low:low + step]):
                error, seen = n * (y - 1 / (1 + np.exp(-t))), np.maximum(np.bincount(gate, n, GATES), 1)
                for w, x in zip(self.weights, inputs, strict=True):
                    w += rate * np.bincount(gate, error * x, GATES) / seen
                at = gate * BUCKETS + _bucket(t)
                self.refined += [np.bincount(at, n * (1 - y), GATES * BUCKETS), np.bincount(at, n * y, GATES * BUCKETS)]

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after its context."""
        # The refined probability starts at the mixed one and moves to what was seen as cases gather.
        cases = self.refined.sum(axis=0) + 200
        share, mixed_share = (self.refined / cases).astype(np.float32).ravel(), (200 / cases).astype(np.float32)
        total = np.ones(keys.shape[1])
        for _, gate, t, y in self.predict(keys):
            at = gate * BUCKETS + _bucket(t)
            p = 1 / (1 + np.exp(np.where(y == 1, -t, t)))  # of the bit that came
            total *= np.maximum(share[at + y * len(cases)] + mixed_share[at] * p, 1e-7)
        return np.log10(total)

    @cached_property
    def remembered(self) -> Memory:
        """Results of ``log10``, which tasks that follow each other in one process share."""
        return Memory()


def _bucket(t: np.ndarray) -> np.ndarray:
    return ((np.clip(t, -8, 8) + 8) * ((BUCKETS - 1) / 16) + 0.5).astype(np.int64)


def _joint(keys: np.ndarray) -> np.ndarray:
    return mixed(keys[0] * np.uint64(0x9E3779B97F4A7C15) + keys[1])


class Memory:
    """Values of the keys seen last, so that frequent contexts are scored once and not at each place."""

    def __init__(self, size: int = 1 << 23):
        self.last = np.uint64(size - 1)  # size is a power of two
        self.known, self.kept = np.zeros(size, np.uint32), np.zeros(size)
        self.owner = np.zeros(CHUNK, np.int32)

    def __call__(self, value, keys: np.ndarray) -> np.ndarray:
        joint = _joint(keys)
        slot, check = (joint & self.last).view(np.int64), (joint >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        out = self.kept[slot]
        new = np.flatnonzero(self.known[slot] != check)
        # One place of each new key stands for all; keys that meet at one owner stand for themselves.
        wanted, own = joint[new], np.arange(len(new), dtype=np.int32)
        owner = (wanted % np.uint64(CHUNK)).view(np.int64)
        self.owner[owner] = own
        chosen = self.owner[owner]
        chosen = np.where(wanted[chosen] == wanted, chosen, own)
        first = np.flatnonzero(chosen == own)
        first = first[np.argsort(keys[0, new[first]])]  # so that neighbours share contexts
        fresh = np.zeros(len(new))
        for low in range(0, len(first), 1 << 15):
            at = first[low:low + (1 << 15)]
            fresh[at] = value(keys[:, new[at]])
        out[new] = fresh[chosen]
        at = new[first]
        self.known[slot[at]], self.kept[slot[at]] = check[at], fresh[first]
        return out


def train(texts: DataFrame, mixing: DataFrame) -> Model:
    """A model counted from ``texts`` whose weights are learned from ``mixing`` (each a single text column)."""
    sc = texts.sparkSession.sparkContext
    # Each task writes a whole table of counts, so many small partitions are counted together.
    def counted(part: DataFrame, tasks: int) -> DataFrame:
        return part.coalesce(tasks).mapInArrow(_count_contexts, _SCHEMA_COUNTS)

    def added(counts: DataFrame) -> DataFrame:
        return stored(counts.repartition(BLOCKS // 4, "block").mapInArrow(_add_tables, _SCHEMA_COUNTS), "context-counts")

    def tables(counts: DataFrame) -> dict[int, bytes]:
        return {row["block"]: bytes(row["counts"])
                for row in stored(counts.mapInArrow(_predictions, _SCHEMA_COUNTS), "context-tables").toLocalIterator()}

    counts = added(counted(texts, 4 * sc.defaultParallelism))
    blocks = tables(counts)
    model, sent = Model(blocks), sc.broadcast(blocks)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, seen = Model(sent.value), 0
        for chunk in _chunks(batches, 0):
            keys = _grams(chunk.column(0))[0]
            _, first, times = np.unique(_joint(keys), return_index=True, return_counts=True)
            local.learn(keys[:, first], times)
            seen += int(times.sum())
        if seen:
            values = np.concatenate([local.weights.ravel() * seen, local.refined.ravel(), [seen]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)],
                                             names=["at", "value"])

    learned = mixing.mapInArrow(learn, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    values = [row["value"] for row in learned.orderBy("at").collect()]  # one row per weight
    sent.destroy()
    if values:
        weights = model.weights.size
        model.weights = (np.reshape(values[:weights], model.weights.shape) / values[-1]).astype(np.float32)
        model.refined = np.reshape(values[weights:-1], model.refined.shape)
        model.load(tables(added(counts.union(counted(mixing, sc.defaultParallelism)))))
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches, 0):
        words, times = _distinct(hashed_words(chunk.column(0))[0]) if chunk.num_rows else ([], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(words.view(np.int64), END_WORD)), pa.array(np.append(times, chunk.num_rows))],
            names=["word", "n"])


def score(docs: DataFrame, id_col: str = "doc_id", folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every text; texts in the held-out fold (crc32 of the id as text) teach the model nothing.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score
    (add-one word unigram), score and bits_per_byte.
    """
    sc = docs.sparkSession.sparkContext
    crc = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    texts = docs.select(F.col(id_col).alias("id"), (crc % folds == held_out).alias("held_out"), "text",
                        (F.floor(crc / folds) % MIX_SHARE == 0).alias("mixing"))
    training = texts.filter("not held_out")
    model = train(training.filter("not mixing").select("text"), training.filter("mixing").select("text"))
    words = stored(training.select("text").mapInArrow(_count_words, "word long, n long")
                   .groupBy("word").agg(F.sum("n").alias("c")), "word-counts")
    totals = words.agg(F.sum("c").alias("n"), F.count("*").alias("v")).first()
    tokens, kinds = totals["n"] or 0, totals["v"]
    common = words.filter(F.col("c") * COMMON >= tokens).toPandas().sort_values("word")
    sent = sc.broadcast((model, common["word"].to_numpy(np.int64), common["c"].to_numpy(np.int64)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, counts = sent.value
        for chunk in _chunks(batches, 2):
            keys, start = _grams(chunk.column(2))
            total = np.add.reduceat(model.remembered(model.log10, keys), start[:-1])
            found, first = hashed_words(chunk.column(2))
            found = found.view(np.int64)
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            is_common = known[at] == found if len(known) else np.zeros(len(found), bool)
            sums = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[first])
            logs = np.zeros(len(found))
            logs[is_common] = np.log10(counts[at[is_common]] + 1)
            part = np.concatenate([[0], np.cumsum(~is_common)])[first]
            rare = pa.ListArray.from_arrays(pa.array(part, pa.int32()), pa.array(found[~is_common]))
            bytes_ = np.diff(start)
            yield pa.RecordBatch.from_arrays(
                [chunk.column(0), chunk.column(1), pa.array(np.diff(first) + 1), pa.array(total), pa.array(bytes_),
                 pa.array(np.array([np.sum(logs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], float)),
                 pa.array(sums(is_common).astype(np.int64)), rare],
                names=["id", "held_out", "n_tokens", "score", "n_bytes", "logs", "known", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    scores = stored(texts.drop("mixing").mapInArrow(
        scored, f"id {kind}, held_out boolean, n_tokens long, score double, n_bytes long, logs double, known long, "
                "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    sent.destroy()
    rare = scores.select("row", F.explode("rare").alias("word"))
    found = (rare.join(words.filter(F.col("c") * COMMON < tokens), "word")
             .groupBy("row").agg(F.sum(F.log10(F.col("c") + 1)).alias("more"), F.count("*").alias("others")))
    end = words.filter(F.col("word") == END_WORD).first()
    end_count = end["c"] if end else 0
    base = (F.col("logs") + F.coalesce("more", F.lit(0.0)) + float(np.log10(end_count + 1))
            - F.col("n_tokens") * float(np.log10(tokens + kinds + 1)))
    n_known = F.col("known") + F.coalesce("others", F.lit(0)) + int(end_count > 0)
    return scores.join(found, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", n_known.alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"))
