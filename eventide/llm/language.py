"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside each task and sums the sparse counts
in a shuffle; the log-probability matrix (languages x ``buckets``) is all that
reaches the driver and is broadcast to the scoring tasks. Scoring looks up every
n-gram of a batch of texts at once in numpy. Only the text decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

BUCKET_BITS = 16
SMOOTHING = 0.5
UNKNOWN = "und"
# Characters that are worked on at a time, which bounds a task's memory however long a text is.
SLICE = 1 << 20
# Odd multipliers of the hash, one for each position in an n-gram.
MIX = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, and a space for anything else."""
    fold = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        s = chr(c)
        if s.isalpha():
            low = s.lower()
            fold[c] = ord(low) if len(low) == 1 else c
    return fold


def _ngrams(chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the 1-, 2- and 3-grams that start with a letter, with their positions."""
    starts = np.flatnonzero(chars[:-2] != 32)
    mixed = np.zeros(len(starts), np.uint32)
    for n in range(3):
        mixed += chars[starts + n] * MIX[n]
        yield starts, ((mixed ^ (mixed >> np.uint32(15))) * MIX[n]) >> np.uint32(32 - BUCKET_BITS)


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(first, last, characters)`` of runs of texts, or of parts of one long text.

    Texts are joined by two spaces, so no n-gram reaches from one into the next;
    parts of a long text overlap by two characters, so none is lost.
    """
    start, size = 0, 0
    for i, text in enumerate([*texts, None]):
        n = len(text or "") + 2
        if i == len(texts) or size + n > SLICE:
            if i > start:
                joined = "".join((t or "") + "  " for t in texts[start:i])
                chars = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
                for at in range(0, max(1, len(chars) - 2), SLICE):
                    yield start, i, chars[at:at + SLICE + 2]
            start, size = i, 0
        size += n


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, bucket, n)`` summed over all rows with a language; bucket -1 counts the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1 << BUCKET_BITS) + 1, np.int64))
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                totals[lang][-1] += len(texts)
                for _, _, chars in _pieces(texts):
                    for _, buckets in _ngrams(chars):
                        totals[lang][:-1] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch({"lang": [lang] * len(seen), "n": n[seen],
                                   "bucket": np.where(seen == 1 << BUCKET_BITS, -1, seen).astype(np.int32)})

    rows = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    counted = rows.mapInArrow(count, "lang string, n long, bucket int")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Languages in code-point order and their log probabilities; at most ``languages * (2**16 + 1)`` numbers."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        index = {lang: i for i, lang in enumerate(self.languages)}
        table = np.zeros((1 << BUCKET_BITS, len(self.languages)))
        documents = np.ones(len(self.languages))
        for lang, bucket, n in counts:
            if bucket < 0:
                documents[index[lang]] += n
            else:
                table[bucket, index[lang]] = n
        table += SMOOTHING
        self.table = np.ascontiguousarray(np.log(table / table.sum(axis=0)).T, np.float32)
        self.prior = np.log(documents / documents.sum())

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        total = np.tile(self.prior, (len(texts), 1))
        letters = np.zeros(len(texts), np.int64)
        for first, last, chars in _pieces(texts):
            ends = np.cumsum([len(t or "") + 2 for t in texts[first:last]]) if last - first > 1 else [len(chars)]
            for n, (starts, buckets) in enumerate(_ngrams(chars)):
                cuts = np.searchsorted(starts, [0, *ends])
                some = np.flatnonzero(cuts[1:] > cuts[:-1])
                if n == 0:
                    letters[first:last] += np.diff(cuts)
                for i in range(len(self.languages) if len(some) else 0):
                    total[first + some, i] += np.add.reduceat(self.table[i][buckets], cuts[some], dtype=np.float64)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = letters > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def train(docs: DataFrame) -> LanguageModel:
    """Learn from the ``text`` of every row whose ``lang`` is not null."""
    return LanguageModel([tuple(r) for r in count_ngrams(docs).collect()])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, or replaced if there are such columns.

    Texts that are null or have no letter get ``und`` and 0, as does every text
    if nothing was learned. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")
    text = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(score, schema)
