"""Benchmark decontamination: find test passages in training documents and remove them.

The benchmark's word n-grams are hashed and broadcast; documents are scanned for
them, and a hit counts only if its words are equal too. Everything runs as built-in Spark expressions, and a document's text never
leaves the task that reads it: only the hits are shuffled. A benchmark is a
small, curated table; its size is checked against ``MAX_BENCHMARK_BYTES``
before it is broadcast, and beyond that the same join runs as a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BENCHMARK_BYTES = 64 << 20


def benchmark_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, in their own case; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS + "+"), lambda w: w != "")


def _hashes(words: Column) -> Column:
    # Folds more than A-Z, which only brings more hits to the exact comparison.
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _blocks(words: Column, length: int, step: int, reach: int) -> Column:
    """Every ``step``-th run of ``length`` words: its start (from 1), its hash, and the words ``near`` it.

    ``near`` holds the run and up to ``reach`` words on either side; ``lead`` of them come before it.
    """
    def runs(own: Column, hashes: Column) -> Column:
        n = F.floor((F.size(hashes) - length) / step).cast("int")
        starts = F.when(n >= 0, F.sequence(F.lit(0), n))

        def run(i: Column) -> Column:
            lead = F.least(i * step, F.lit(reach))
            return F.struct((i * step + 1).alias("pos"), F.xxhash64(*[F.get(hashes, i * step + k) for k in range(length)]).alias("hash"),
                            lead.alias("lead"), F.slice(own, i * step + 1 - lead, lead + length + reach).alias("near"))

        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), run)

    # Bound to lambda variables, the words and their hashes are worked out once, not once a window.
    hashed = lambda own: F.get(F.transform(F.array(_hashes(own)), lambda hashes: runs(own, hashes)), F.lit(0))
    return F.get(F.transform(F.array(words), hashed), F.lit(0))


def _agreeing(a: Column, i: Column, b: Column, j: Column, most: int, sign: int) -> Column:
    """How many words, ``most`` at most, are equal going from ``a[i]`` and ``b[j]`` (from 0) in one direction."""
    fold = lambda w: F.translate(w, UPPER, LOWER)
    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), F.lit(0), lambda n, k: F.when(
        (n == k - 1) & (i + (k - 1) * sign >= 0) & (j + (k - 1) * sign >= 0)
        & (fold(F.get(a, i + (k - 1) * sign)) == fold(F.get(b, j + (k - 1) * sign))), k).otherwise(n))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Benchmark passages in documents: ``doc_id, text_key, pos, length, item_id``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. A passage is a run of words that holds at least one whole window
    of the item; an item with fewer than ``window`` words, but not none, is one
    window of its own length. ``pos`` counts words from 1; ``text_key`` hashes
    the text and tells rows with the same id apart.

    Any window of n words holds a whole block of (n + 1) // 2 words that starts
    at a multiple of that length in the document. So only those blocks are
    looked up, among all runs of that length in the benchmark, and each hit is
    extended word by word to the passage around it.
    """
    items = benchmark.select("item_id", benchmark_words(F.col("text")).alias("item")).filter(F.size("item") > 0)
    own = F.least(F.size("item"), F.lit(window))
    lengths = sorted(r[0] for r in items.select(own).distinct().collect()) or [window]
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = None
    for n in lengths:
        block, reach = (n + 1) // 2, n - (n + 1) // 2
        known = items.filter(own == n).select("item_id", F.explode(_blocks(F.col("item"), block, 1, reach)).alias("b")).select(
            "item_id", F.col("b.lead").alias("at"), F.col("b.near").alias("item"), F.col("b.hash").alias("hash"))
        # A row holds the words of two windows at most.
        known = F.broadcast(known) if size * 2 * window <= MAX_BENCHMARK_BYTES else known
        # The outer form keeps Spark from working the blocks out a second time for a filter.
        looked_up = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                F.explode_outer(_blocks(benchmark_words(F.col("text")), block, block, reach)).alias("b")).select(
            "doc_id", "text_key", "b.pos", "b.hash", "b.lead", F.col("b.near").alias("words")).join(known, "hash")
        i, j = F.col("lead"), F.col("at")
        words, item = F.col("words"), F.col("item")
        grown = looked_up.select(
            "doc_id", "text_key", "item_id", "pos", _agreeing(words, i, item, j, block, 1).alias("inside"),
            (_agreeing(words, i - 1, item, j - 1, reach, -1) if reach else F.lit(0)).alias("before"),
            (_agreeing(words, i + block, item, j + block, reach, 1) if reach else F.lit(0)).alias("after"))
        part = grown.filter((F.col("inside") == block) & (F.col("before") + F.col("after") + block >= n)).select(
            "doc_id", "text_key", (F.col("pos") - F.col("before")).alias("pos"),
            (F.col("before") + F.col("after") + block).alias("length"), "item_id")
        found = part if found is None else found.unionByName(part)
    return found


def _covered(spans: Column) -> Column:
    """Number of words in the union of ``(pos, length)`` spans that are sorted by ``pos``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(1).alias("next"))
    return F.aggregate(
        spans, start,
        lambda a, s: F.struct((a["n"] + F.greatest(s["pos"] + s["length"] - F.greatest(a["next"], s["pos"]), F.lit(0))).alias("n"),
                              F.greatest(a["next"], s["pos"] + s["length"]).alias("next")),
        lambda a: a["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id, text_key, n_words, n_hit, n_items, items, spans, contaminated``.

    A word is hit if it lies in any occurrence of a benchmark window; a document
    is contaminated if it has hits and they make up ``least_share`` of its words
    or more. Null and empty texts have no words and no hits; repeated rows each
    get their own, equal result; extra columns are ignored.
    """
    hits = find_passages(docs, benchmark, window)
    # One row per document and item first, so that passages shared by many documents stay small.
    by_item = hits.groupBy("doc_id", "text_key", "item_id").agg(
        F.collect_set(F.struct("pos", "length")).alias("spans"))
    found = by_item.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                         F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words"))
    joined = counts.alias("c").join(found.alias("f"), F.col("c.doc_id").eqNullSafe(F.col("f.doc_id"))
                                    & (F.col("c.text_key") == F.col("f.text_key")), "left")
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long"))
    return joined.select("c.doc_id", "c.text_key", "n_words", n_hit.alias("n_hit"), "items", "spans").select(
        "doc_id", "text_key", "n_words", "n_hit", F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans",
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * least_share)).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05,
                  remove: str = "documents") -> DataFrame:
    """``docs`` without contaminated documents, or (``remove="spans"``) without the words that were hit.

    Columns stay as they are. Removing spans drops each hit word together with
    the separators after it and keeps every document.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found = contamination(docs, benchmark, window, least_share).filter("n_hit > 0")
    if remove == "documents":
        found = found.filter("contaminated")
    found = found.select("doc_id", "text_key", "spans").dropDuplicates(["doc_id", "text_key"]).alias("f")
    rows = docs.alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_key"))
    if remove == "documents":
        return rows.join(found, same, "left_anti")
    word = BREAKS.replace("[", "[^", 1)
    text, spans = F.col("d.text"), F.col("f.spans")
    pieces = F.regexp_extract_all(text, F.lit(f"{word}+{BREAKS}*"), F.lit(0))
    left = F.filter(pieces, lambda p, i: ~F.exists(spans, lambda s: (i + 1 >= s["pos"]) & (i + 1 < s["pos"] + s["length"])))
    cut = F.concat(F.regexp_extract(text, f"^{BREAKS}*", 0), F.array_join(left, ""))
    return rows.join(found, same, "left").select(
        *[F.when(spans.isNull(), text).otherwise(cut).alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
