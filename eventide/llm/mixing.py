"""Mixing sources to target weights by Efraimidis-Spirakis weighted sampling.

Every source gets a word budget; whole epochs of the source come first, and the
fraction that is left is drawn without replacement: a document's key is an
exponential variate divided by its quality weight, documents are sorted by key
within their source, and a running total of words decides where the budget ends.
The running total is a chunked scan, so a source that holds a third of all rows
is spread over many tasks. Only ids, sizes and keys move, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.operators.ordered import Scan, sequence_scan

WORD = r"[^\x20\x09-\x0D]+"


def letter_share(text: Column) -> Column:
    """A document's quality weight: the share of letters and spaces in its text, 0.01 at least."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.coalesce(F.try_divide(kept, F.length(text)), F.lit(0.0)), F.lit(0.01))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """Word budgets from ``(source, source_size)``, one row per source.

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    share the total size. A target stops at ``cap`` times its source's size; the
    excess is shared among the others by weight until none is above. In order of
    the share at which a source is full, the full ones come first, so the common
    level follows from running sums over this table of sources.
    """
    if cap < 1:
        raise ValueError("cap must be 1 or more, or the total cannot be placed")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_w", F.get(table, (F.row_number().over(by_name) - 1) % len(weights)))
    full_at = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_at.rowsBetween(0, Window.unboundedFollowing)
    everything = full_at.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size = F.col("source_size")
    level = ((F.sum(size).over(everything) - F.coalesce(F.sum(size * cap).over(before), F.lit(0.0)))
             / F.sum("_w").over(rest))
    leveled = ranked.withColumn("_full", size * cap / F.col("_w")).withColumn("_level", level)
    common = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    return leveled.withColumn("_common", common).select(
        "source", "source_size", F.least(size * cap, F.col("_common") * F.col("_w")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 17,
                quality: Column | None = None) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns one row per input row: ``doc_id, size, source_size, target,
    taken``, where ``taken`` is ``size`` times the number of times the document
    is used. Null and empty texts have size 0 and take 0; null sources form one
    source; equal rows are interchangeable; an empty table gives no rows. Keys
    depend on the row and ``seed`` alone, so reruns agree.
    """
    text = F.col("text")
    uniform = (F.xxhash64(F.lit(seed), "doc_id", "source", text).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    keyed = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / (letter_share(text) if quality is None else quality)).alias("_key"))
    # Texts are read and measured once; sorting works on the stored keys.
    ordered = sequence_scan(stored(keyed, "mix-keys"), ["source"], ["_key", "doc_id", "size"],
                            [Scan("_upto", "sum", F.col("size"))], position=None)
    targets = source_targets(ordered.groupBy("source").agg(F.sum("size").alias("source_size")), weights, cap)
    joined = ordered.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.doc_id", "d.size", "d._upto", "t.source_size", "t.target")
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    left = F.col("target") - epochs * F.col("source_size")
    # The document on the edge of the budget is taken if more than half of it fits.
    drawn = F.col("_upto") - F.col("size") / 2 < left
    return joined.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * (epochs + drawn.cast("long"))).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 17) -> DataFrame:
    """``docs`` as the mix has them: each row as many times as it is taken, with its columns.

    Documents without words take nothing from any budget and stay once.
    """
    taken = mix_sources(docs.select(F.struct("doc_id", "source", F.xxhash64("text")).alias("doc_id"), "text", "source"), weights, cap, seed)
    times = taken.select("doc_id", F.when(F.col("size") == 0, 1).otherwise(F.try_divide("taken", "size")).cast("int").alias("_times"))
    # Equal rows share their total, so one of them stands for all.
    times = times.groupBy("doc_id").agg(F.sum("_times").alias("times"))
    rows = docs.dropDuplicates(["doc_id", "source", "text"]).alias("d")
    same = F.struct("d.doc_id", "d.source", F.xxhash64("d.text")) == F.col("t.doc_id")
    joined = rows.join(times.alias("t"), same).filter("t.times > 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "t.times")).alias("copy")
    return joined.select(F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]).alias("row"), copies).select("row.*")
