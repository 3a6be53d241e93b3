"""Fuzzy line deduplication: MinHash over character shingles, banding, exact Jaccard, union-find.

A line's shingles are the runs of ``SHINGLE`` characters from every position on.
Lines that agree in any band of MinHash values meet in a bucket. Small buckets
compare all their lines. In a crowded one, each line is compared with one line
of the bucket first; then all lines of crowded buckets that are not linked yet
meet again by their rarest shingles, some of which any two similar lines share.
Similarity is always checked exactly, and of each component of similar lines the
first in ``(doc_id, line)`` order stays. Built-in Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored

SHINGLE = 9
# At a similarity of 0.8, lines agree in none of 8 bands of 2 values once in 3,500 times.
BANDS, ROWS = 8, 2
# Buckets of more lines than this are crowded.
CROWD = 8


def _shingles(line: Column) -> Column:
    """Shingles in order, in lower case; a line of fewer characters is one shingle."""
    return F.regexp_extract_all(F.lower(line), F.lit(rf"(?s)(?=(.{{{SHINGLE}}}|^.{{1,{SHINGLE - 1}}}\z))."), F.lit(1))


def shingles(line: Column) -> Column:
    """The set of shingle hashes of a line, in lower case."""
    return F.array_distinct(F.transform(_shingles(line), lambda s: F.xxhash64(s)))


def _lines(docs: DataFrame) -> DataFrame:
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode_outer(F.split("text", "\n")).alias("line", "content"))
    return split.filter(F.trim("content") != "").withColumn("key", F.xxhash64("content"))


def signatures(lines: DataFrame) -> DataFrame:
    """``key, bands`` of every distinct line: one hash for each band of MinHash values."""
    hashes = lines.select("key", F.explode(_shingles(F.col("content"))).alias("shingle")).select("key", F.hash("shingle").alias("h"))
    least = hashes.groupBy("key").agg(*[F.min(F.hash(F.lit(i), "h")).alias(f"m{i}") for i in range(BANDS * ROWS)])
    return least.select("key", F.array(*[F.xxhash64(F.lit(b), *[f"m{i}" for i in range(b * ROWS, (b + 1) * ROWS)])
                                         for b in range(BANDS)]).alias("bands"))


def candidates(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``(a, b)`` of lines to compare, from ``signatures``, and the ``key`` of lines in crowded buckets."""
    members = bands.select("key", F.explode("bands").alias("bucket"))
    # Every bucket orders its lines differently.
    place = F.struct(F.xxhash64("key", "bucket").alias("at"), F.col("key").alias("key"))
    sizes = members.groupBy("bucket").agg(F.min(place)["key"].alias("other"), F.count("key").alias("n")).filter("n > 1")
    met = stored(members.join(sizes, "bucket"), "line-buckets")
    few, crowded = met.filter(F.col("n") <= CROWD), met.filter(F.col("n") > CROWD)
    within = few.select("bucket", F.col("key").alias("a")).join(few.select("bucket", F.col("key").alias("b")), "bucket").filter("a < b")
    first = crowded.filter("key <> other").select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"))
    return within.select("a", "b").union(first).distinct(), crowded.select("key").distinct()


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose shingles in ``sets(key, found)`` have a Jaccard similarity of ``least`` or more."""
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("found").alias("x")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("found").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.filter(shared >= least * (F.size("x") + F.size("y") - shared)).select("a", "b")


def unlinked_candidates(sets: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """All pairs ``(a, b)`` of ``sets(key, found)`` that may be similar and have different ``roots(node, root)``.

    With shingles ordered rarest first, two similar lines share one of their
    first ``n - ceil(least * n) + 1``.
    """
    each = sets.select("key", F.explode("found").alias("shingle"))
    ranked = each.join(each.groupBy("shingle").agg(F.count("key").alias("n")), "shingle").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    size = F.size("ranked")
    rarest = F.slice("ranked", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
    probes = ranked.join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        "key", F.coalesce("root", "key").alias("root"), size.alias("size"), F.explode(rarest["shingle"]).alias("shingle"))
    probes = stored(probes, "line-probes")
    # Where all lines are linked already, there is nothing to compare.
    mixed = probes.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    left = probes.join(mixed, "shingle", "left_semi")
    return left.alias("a").join(left.alias("b"), "shingle").filter(
        (F.col("a.key") < F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
        & (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * least - 1e-9)).select(
        F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, text_key, line`` of every line that is similar to an earlier one; blank lines never are."""
    pairs, crowded = candidates(stored(signatures(_lines(docs)), "line-signatures"))
    pairs, crowded = stored(pairs, "line-pairs"), stored(crowded, "crowded-lines")
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    sets = stored(_lines(docs).select("key", "content").join(wanted, "key", "left_semi").dropDuplicates(["key"]).select(
        "key", shingles(F.col("content")).alias("found")), "line-shingles")
    links = stored(similar(pairs, sets, least), "line-links")
    more = unlinked_candidates(sets.join(crowded, "key", "left_semi"), connected_components(links), least)
    links = links.union(similar(more, sets, least))
    roots = connected_components(links)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "line")
    grouped = _lines(docs).join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        place.alias("place"), F.coalesce("root", "key").alias("root"))
    first = grouped.groupBy("root").agg(F.min("place").alias("first"), F.count("place").alias("n")).filter("n > 1")
    return grouped.join(first, "root").filter("place <> first").select("place.doc_id", "place.text_key", "place.line")


def remove_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without the lines that are similar to an earlier one, and with ``n_lines`` and ``n_removed``.

    Null texts stay null; blank lines stay and count; rows with equal id and
    text keep the same lines; other columns stay as they are.
    """
    gone = repeated_lines(docs, least).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lost")).select(
        F.col("doc_id").alias("doc"), "text_key", "lost")
    kept = docs.drop("n_lines", "n_removed")
    joined = kept.alias("d").join(gone.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.doc"))
                                  & (F.xxhash64("d.text") == F.col("g.text_key")), "left")
    text, lost = F.col("d.text"), F.col("g.lost")
    lines = F.split(text, "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(lost, i)), "\n")
    return joined.select(*[F.when(lost.isNull(), text).otherwise(left).alias(c) if c == "text" else F.col(f"d.`{c}`") for c in kept.columns],
                         F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size(lost), F.lit(0)).cast("long").alias("n_removed"))
