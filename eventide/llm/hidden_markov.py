"""A hidden Markov language model: Baum-Welch counts from all tasks train it, a scaled forward pass scores whole texts.

States emit symbols: each frequent word is one, all others share ``GROUPS``
groups by their last two bytes, within which a word has its add-one corpus
frequency. So the states, whose size is fixed, are broadcast, while the word
counts grow with the corpus and stay distributed: the ``KNOWN`` commonest at
most go to the tasks, the others are joined. ``score`` is the exact log10
probability of a text under this model.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored

STATES, SYMBOLS, GROUPS, KNOWN = 8, 8192, 1024, 200_000
END = b""
# Words a task counts before it passes them on, and tokens it trains on at a time.
FLUSH, SLICE, SEGMENT = 1_000_000, 1 << 18, 128
ROUNDS = 17


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _group(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % GROUPS


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, tail, n`` of every token; ``tail`` is the group a word is in if it has no symbol of its own."""
    def batch(counter: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counter, pa.binary()), "tail": pa.array(map(_group, counter), pa.int32()),
                                "n": pa.array(counter.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter: Counter = Counter()
        for b in batches:
            for text in b["text"].to_pylist():
                counter.update(tokens(text))
                if len(counter) > FLUSH:
                    yield batch(counter)
                    counter.clear()
        yield batch(counter)

    return docs.select("text").mapInArrow(count, "word binary, tail int, n long").groupBy("word", "tail").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The commonest words, in order of frequency, and what is known of the groups of the others."""

    index: dict[bytes, int]
    counts: np.ndarray
    symbols: int
    group_sizes: np.ndarray
    total: int
    distinct: int

    def __post_init__(self) -> None:
        """Look up the commonest words' symbols once, as most words in texts are among them."""
        self.known = np.array([i if i < self.symbols else self.symbols + _group(w) for w, i in self.index.items()] + [-1], np.int32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the commonest (-1: none) and its symbol."""
        place = np.fromiter(map(self.index.get, words, repeat(-1)), np.int32, len(words))
        symbol = self.known[place]
        for i in np.flatnonzero(place < 0).tolist():
            symbol[i] = self.symbols + _group(words[i])
        return place, symbol


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The words above a frequency that at most ``KNOWN`` reach; ``SYMBOLS`` of them at most are symbols."""
    spread = sorted(counts.groupBy("n").agg(F.count("word").alias("words")).collect(), reverse=True)
    above = np.cumsum([r["words"] for r in spread])
    least = next((r["n"] + 1 for r, a in zip(spread, above) if a > KNOWN), 1)
    own = next((r["n"] + 1 for r, a in zip(spread, above) if a > SYMBOLS), 1)
    top = sorted(((r["n"], bytes(r["word"])) for r in counts.filter(F.col("n") >= least).collect()), reverse=True)
    groups = np.zeros(GROUPS, np.int64)
    for r in counts.filter(F.col("n") < own).groupBy("tail").agg((F.sum("n") + F.count("n")).alias("size")).collect():
        groups[r["tail"]] = r["size"]
    return Vocabulary({w: i for i, (_, w) in enumerate(top)}, np.array([n for n, _ in top], np.int64), sum(n >= own for n, _ in top),
                      groups, sum(r["n"] * r["words"] for r in spread), int(above[-1]) if len(above) else 0)


@dataclass
class Model:
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # symbols x states

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, emit: np.ndarray) -> Model:
        """Expected counts to probabilities; every symbol keeps a share of its overall frequency in every state."""
        overall = emit.sum(axis=1, keepdims=True) + 1
        emit = emit + 10 * overall / overall.sum()
        return cls((start + 1) / (start + 1).sum(), (step + 1) / (step + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch expectations over sequences that stand one after another in ``symbols``."""
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    # One row for each state, so that numpy works along the many sequences.
    emit = np.ascontiguousarray(model.emit.T)
    seen, forward, told = [], [], []
    for t, n in enumerate(active.tolist()):
        seen.append(symbols[begin[:n] + t])
        likely = emit.take(seen[-1], axis=1)
        a = likely * (model.step.T @ forward[-1][:, :n] if t else model.start[:, None])
        scale = a.sum(axis=0)
        forward.append(np.divide(a, scale, out=a))
        told.append(np.divide(likely, scale, out=likely))
    step, backward = np.zeros_like(model.step), np.ones_like(forward[-1])
    posterior = [forward[-1]]
    for t in range(len(active) - 1, 0, -1):
        n = active[t]
        ahead = np.multiply(backward, told[t], out=told[t])
        step += forward[t - 1][:, :n] @ ahead.T
        backward = np.ones_like(forward[t - 1])
        backward[:, :n] = model.step @ ahead
        posterior.append(forward[t - 1] * backward)
    posterior.reverse()
    every, weight = np.concatenate(seen), np.concatenate(posterior, axis=1)
    return posterior[0].sum(axis=1), step * model.step, np.stack([np.bincount(every, w, len(model.emit)) for w in weight], axis=1)


def _segments(sizes: list[int]) -> np.ndarray:
    """Training sequences: texts cut after every ``SEGMENT`` tokens, so that long ones train side by side."""
    return np.array([min(SEGMENT, n - at) for n in sizes for at in range(0, n, SEGMENT)], np.int64)


def encoded(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """The ``symbols`` of every text."""
    known = docs.sparkSession.sparkContext.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.encode(tokens(t))[1] for t in batch["text"].to_pylist()]
            yield pa.record_batch({"symbols": pa.array(found, pa.list_(pa.int32()))})

    return docs.select("text").mapInArrow(encode, "symbols array<int>")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    part, sizes, total = [], [], 0
    for batch in batches:
        values, lengths = batch["symbols"].flatten().to_numpy(), batch["symbols"].value_lengths().to_numpy()
        for end, n in zip(np.cumsum(lengths, dtype=np.int64).tolist(), lengths.tolist()):
            part.append(values[end - n:end])
            sizes.append(n)
            total += n
            if total > SLICE:
                yield np.concatenate(part), _segments(sizes)
                part, sizes, total = [], [], 0
    if part:
        yield np.concatenate(part), _segments(sizes)


def _flat(counts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    values = np.concatenate([c.ravel() for c in counts])
    at = np.flatnonzero(values)
    return pa.record_batch({"at": at, "value": values[at]})


def _collected(rows: DataFrame, m: int) -> Model:
    values = np.zeros(STATES + STATES * STATES + m * STATES)
    for r in rows.groupBy("at").agg(F.sum("value").alias("value")).collect():
        values[r["at"]] = r["value"]
    start, step, emit = np.split(values, [STATES, STATES + STATES * STATES])
    return Model.from_counts(start, step.reshape(STATES, STATES), emit.reshape(m, STATES))


def train(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS, seed: int = 5) -> Model:
    """Baum-Welch from seeded random states: every round learns from all texts."""
    spark = docs.sparkSession
    m = words.symbols + GROUPS
    texts = stored(encoded(docs, words), "symbols")
    rng = np.random.default_rng(seed)
    model = Model.from_counts(rng.random(STATES), np.eye(STATES) * 20 + 1, rng.random((m, STATES)))
    for _ in range(rounds):
        current = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            total = None
            for part in _slices(batches):
                counts = expected_counts(current.value, *part)
                total = counts if total is None else tuple(a + b for a, b in zip(total, counts))
            if total is not None:
                yield _flat(total)

        model = _collected(texts.mapInArrow(expect, "at long, value double"), m)
    return model


def forward_log10(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each sequence of symbols, all of them advanced together."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    symbols, begin = np.concatenate(sequences), (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    emit = np.ascontiguousarray(model.emit.T)
    result, a = np.zeros(len(lengths)), None
    for t, n in enumerate(active.tolist()):
        a = emit.take(symbols[begin[:n] + t], axis=1) * (model.step.T @ a[:, :n] if t else model.start[:, None])
        scale = a.sum(axis=0)
        a /= scale
        result[:n] += np.log10(scale)
    out = np.empty_like(result)
    out[order] = result
    return out


def score(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    ``base_score`` is the add-one unigram log10 probability under the same
    counts. Null and empty texts are the end token alone; extra columns are
    ignored; without training rows every word is unknown.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        row = TaskContext.get().partitionId() << 33
        common = np.log10(np.append(words.counts, 0) + 1.0)
        within = np.log10(words.group_sizes + 1.0)
        for batch in batches:
            symbols, rows = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text_words = tokens(text)
                place, symbol = words.encode(text_words)
                grouped = symbol >= words.symbols
                frequency = common[place]
                rest = [text_words[i] for i in np.flatnonzero(place < 0).tolist()]
                inside = frequency[grouped].sum() - within[symbol[grouped] - words.symbols].sum()
                rows.append((row, doc_id, len(place), len(place) - len(rest), frequency.sum(), inside, rest))
                symbols.append(symbol)
                row += 1
            if rows:
                table = [list(c) for c in zip(*rows)]
                table[5] = forward_log10(model, symbols) + table[5]
                yield pa.record_batch(table, schema=pa.schema([
                    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("base", pa.float64()), ("score", pa.float64()), ("rest", pa.list_(pa.binary()))]))

    rows = stored(docs.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rest array<binary>"), "scores")
    rare = rows.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("n").alias("_n"), F.sum(F.log10(F.col("n") + 1)).alias("_log"))
    found, log = F.coalesce("_n", F.lit(0)), F.coalesce("_log", F.lit(0.0))
    scale = float(np.log10(words.total + words.distinct + 1))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + log - F.col("n_tokens") * scale).alias("base_score"), (F.col("score") + log).alias("score"))


def score_corpus(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from the texts of ``training`` and score those of ``docs``."""
    counts = stored(word_counts(training), "word-counts")
    words = vocabulary(counts)
    return score(docs, counts, words, train(training, words))
