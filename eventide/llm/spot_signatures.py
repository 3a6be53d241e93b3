"""SpotSigs document fingerprints: chains of content words that follow common words.

The common words are those that most documents of the corpus have. A signature
is the two content words that follow one. Where a text has no common word
for ``REACH`` words, as in a rare language, a list or a menu, words with a
certain hash stand in for them, so an edit only changes the signatures near it.
A document's fingerprint is the set of its signatures; two fingerprints are as
alike as their Jaccard similarity, which is never above the ratio of their
sizes. Built-in Spark expressions only.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored
from eventide.operators.ordered import Scan, sequence_scan

# At most this many words count as common, each of at most so many characters.
COMMON, LONGEST = 128, 32
# How many words after a common word are searched for the second content word, and how many before a stand-in are looked at.
REACH = 8
# One word in so many stands in where common words are missing.
STAND_IN = 4
NO_PLACE = (1 << 63) - 1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used in loops."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def common_words(docs: DataFrame) -> list[str]:
    """The words that most documents have: ``COMMON`` of them, but no more than an eighth of all distinct words."""
    words = docs.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).filter(F.length("word") <= LONGEST)
    counts = stored(words.groupBy("word").count(), "document-frequencies")
    most = counts.orderBy(F.desc("count"), "word").limit(min(COMMON, counts.count() // 8))
    return [r["word"] for r in most.collect()]


def signatures(text: Column, common: list[str]) -> Column:
    """The sorted set of signature hashes; a text with words but no signature has one, of the whole text."""
    def chains(words: Column) -> Column:
        def near(i: Column, step: int) -> Column:
            return F.get(words, i + step)

        def chain(w: Column, i: Column) -> Column:
            # Of common words in a row, the last one has the chain of all.
            leads = ~near(i, 1).isin(common)
            alone = ~reduce(or_, [F.coalesce(near(i, -k).isin(common), F.lit(False)) for k in range(1, REACH + 1)])
            anchor = w.isin(common) | ((F.pmod(F.hash(w), F.lit(STAND_IN)) == 0) & alone)
            second = F.coalesce(*[F.when(~near(i, k).isin(common), near(i, k)) for k in range(2, REACH + 1)])
            return F.when(leads & anchor, F.hash(near(i, 1), second))

        found = F.array_sort(F.array_distinct(F.array_compact(F.transform(words, chain))))
        return _bound(found, lambda f: F.when((F.size(f) > 0) | (F.size(words) == 0), f).otherwise(F.array(F.hash(words))))

    return _bound(_words(text), chains)


def digest(found: Column) -> Column:
    """A fingerprint as a short string: equal sets have equal ones."""
    return F.md5(F.array_join(found.cast("array<string>"), ","))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity, or 0 without a comparison if sizes alone keep it below ``least``; two empty sets are alike."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < large * least, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, text_key, fingerprint, group``: documents linked by a likeness of ``least`` or more share a group.

    Fingerprints are partitioned by size, each range reaching as far as sizes
    can differ; within neighbouring ranges those are compared that share one of
    the few signatures that any two alike ones must have in common. Equal
    fingerprints count once.
    """
    found = signatures(F.col("text"), common_words(docs))
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), found.alias("found")).withColumn(
        "fingerprint", digest(F.col("found"))), "signatures")
    sets = rows.groupBy("fingerprint").agg(F.first("found").alias("found")).withColumn("node", F.xxhash64("fingerprint"))
    size = F.size("found")
    band = F.floor(F.log(size.cast("double")) / -math.log(least)) if least < 1 else size
    probes = sets.filter(size > 0).select("node", "found", band.cast("int").alias("band"), F.explode_outer(
        F.slice("found", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)).alias("signature"))
    left = probes.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1))).alias("a")
    links = left.join(probes.alias("b"), ["band", "signature"]).filter(F.col("a.node") != F.col("b.node")).filter(
        likeness(F.col("a.found"), F.col("b.found"), least) >= least).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    roots = connected_components(links)
    return rows.withColumn("node", F.xxhash64("fingerprint")).join(roots, "node", "left").select(
        "doc_id", "text_key", "fingerprint", F.coalesce("root", "node").alias("group"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it and the next document, and tell how alike they are.

    The next document is that with the next smaller ``doc_id`` (none: last), and
    after the last comes the first. The edited text has its last third replaced
    by as much of the next text's start. Rows with equal id and text count as
    one document in this order, and each gets its own equal result; null texts
    are empty; a single document is its own next; the least long counts as no id. Columns: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    common = common_words(docs)
    text = F.coalesce("text", F.lit(""))
    place = F.coalesce(F.bitwise_not("doc_id"), F.lit(NO_PLACE)).alias("place")
    rows = docs.select(place, F.xxhash64(text).alias("key"), text.alias("text"))
    ids = stored(rows.groupBy("place", "key").agg(F.max(F.length("text")).alias("n")), "document-order")
    last = ids.agg(F.max(F.struct("place", "key", "n")).alias("last")).first()["last"]
    if last is None:
        last = (0, 0, 0)
    before = F.struct("place", "key", "n")
    order = sequence_scan(ids, [], ["place", "key"], [Scan("before", "prev", before)], position=None)
    order = order.select("place", "key", F.coalesce("before", F.struct(*[
        F.lit(v).cast(t).alias(c) for v, t, c in zip(last, ("long", "long", "int"), ("place", "key", "n"))])).alias("before"))
    # Both joins read the same columns in the same distribution, so that texts are shuffled once.
    known = rows.withColumn("found", signatures(F.col("text"), common))
    following = known.join(order.hint("merge"), ["place", "key"]).dropDuplicates(["place", "key"]).select(
        "before.place", "before.key", F.expr("left(text, cast(before.n div 3 as int))").alias("start"), F.col("found").alias("next_found"))
    joined = known.join(following.hint("merge"), ["place", "key"]).withColumn(
        "doc_id", F.when(F.col("place") != NO_PLACE, F.bitwise_not("place")))
    edited = joined.withColumn("n_chars", F.length("text").cast("long")).withColumn(
        "edited", F.expr("concat(left(text, cast(n_chars - n_chars div 3 as int)), start)"))
    done = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "found", "next_found",
                         signatures(F.col("edited"), common).alias("edited_found"))
    return done.select("doc_id", "n_chars", "edited_sha256", digest(F.col("found")).alias("fingerprint"),
                       digest(F.col("edited_found")).alias("edited_fingerprint"),
                       likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
                       likeness(F.col("found"), F.col("next_found")).alias("near_next"))
