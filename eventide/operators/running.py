"""Per-key running results in arrival order: one output row per input row.

Each operator is a thin layer over :func:`eventide.operators.ordered.sequence_scan`
(range-chunked, skew-safe windows) or over plain aggregates. ``keys`` scope the
state, ``order`` is the arrival order and must end in a unique tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Scan, sequence_scan


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                name: str = "total") -> DataFrame:
    """Sum of non-null ``value`` so far per key; null while none has been seen."""
    return sequence_scan(df, keys, order, [Scan(name, "sum", F.col(value).cast("bigint"))], position=None)


def running_avg(df: DataFrame, keys: list[str], order: list[str], value: str,
                name: str = "avg_vc") -> DataFrame:
    """Mean of ``value`` so far per key, as a double, from a running sum and count."""
    s = sequence_scan(df, keys, order, [Scan("_s", "sum", F.col(value).cast("bigint")),
                                        Scan("_n", "count", F.col(value))], position=None)
    return s.withColumn(name, (F.col("_s").cast("double") / F.col("_n"))).drop("_s", "_n")


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str,
                first_of: list[str], name: str = "max_vc") -> DataFrame:
    """Largest ``value`` so far; ``first_of`` columns keep the key's first row's values."""
    scans = [Scan(name, "max", F.col(value))] + [Scan(f"first_{c}", "first", F.col(c)) for c in first_of]
    return sequence_scan(df, keys, order, scans, position=None)


def running_max_by(df: DataFrame, keys: list[str], order: list[str], value: str,
                   carry: list[str], prefix: str = "max_") -> DataFrame:
    """The row holding the largest ``value`` so far; the earliest row wins a tie.

    The running maximum is taken over ``struct(value, -order...)``: equal
    values compare on the negated order, so the earliest arrival is largest.
    """
    neg = []
    for o in order:
        col = F.col(o)
        neg.append(-F.unix_micros(col) if dict(df.dtypes)[o].startswith("timestamp") else -col)
    best = F.struct(F.col(value).alias("_v"), *[n.alias(f"_o{i}") for i, n in enumerate(neg)],
                    *[F.col(c).alias(c) for c in carry])
    s = sequence_scan(df, keys, order, [Scan("_best", "max", best)], position=None)
    return s.withColumns({f"{prefix}{c}": F.col(f"_best.{c}") for c in carry}).drop("_best")


def running_changelog(df: DataFrame, keys: list[str], order: list[str], value: str,
                      name: str = "vc_sum") -> DataFrame:
    """The running sum as a changelog of retractions and additions.

    A key's first row gives one addition; every later row retracts the previous
    sum (``change_no`` 1) and adds the new one (``change_no`` 2).
    """
    s = sequence_scan(df, keys, order, [Scan(name, "sum", F.col(value).cast("bigint"))], position="_pos")
    first = F.array(F.struct(F.lit(1).alias("change_no"), F.lit(True).alias("is_add"),
                             F.col(name).alias(name)))
    later = F.array(
        F.struct(F.lit(1).alias("change_no"), F.lit(False).alias("is_add"),
                 (F.col(name) - F.col(value)).alias(name)),
        F.struct(F.lit(2).alias("change_no"), F.lit(True).alias("is_add"), F.col(name).alias(name)))
    changes = F.explode(F.when(F.col("_pos") == 1, first).otherwise(later)).alias("_ch")
    return s.select(*df.columns, changes).select(
        *[c for c in df.columns if c != name], "_ch.change_no", "_ch.is_add", f"_ch.{name}")


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   name: str = "prev_vc", initial: object = 0) -> DataFrame:
    """The key's previous row's ``value``; ``initial`` for a key's first row."""
    s = sequence_scan(df, keys, order, [Scan(name, "prev", F.col(value))], position="_pos")
    return s.withColumn(name, F.when(F.col("_pos") == 1, F.lit(initial).cast(dict(df.dtypes)[value]))
                        .otherwise(F.col(name))).drop("_pos")


def jump_alerts(df: DataFrame, keys: list[str], order: list[str], value: str, limit: int = 10,
                initial: int = 0) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous one by more than ``limit``."""
    s = previous_value(df, keys, order, value, "prev_vc", initial)
    return s.where(F.abs(F.col(value).cast("bigint") - F.col("prev_vc")) > limit)


def first_per_group(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The first row (in ``order``) of every distinct ``group`` value; nulls group together.

    ``min_by`` is a partial aggregate, so even a group holding a large share of
    all rows is reduced inside each task before the shuffle.
    """
    cols = df.columns
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*group).agg(first.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def count_groups(df: DataFrame, keys: list[str], order: list[str], size: int = 5) -> DataFrame:
    """Release a key's rows in full groups of ``size``; a final short group never appears.

    Adds ``group_no`` (1-based). The key totals are a grouped count joined back
    on the key; adaptive execution broadcasts that table when it is small and
    splits a hot key's partition otherwise.
    """
    group = keys or ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    s = sequence_scan(base, group, order, [], position="_pos").alias("s")
    totals = base.groupBy(*group).agg(F.count(F.lit(1)).alias("_total")).alias("t")
    s = s.withColumn("group_no", F.floor((F.col("_pos") - 1) / size).cast("bigint") + 1)
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in group]
    return (s.join(totals, cond).where(F.col("group_no") <= F.floor(F.col("_total") / size))
            .select(*[F.col(f"s.{c}") for c in df.columns], "group_no"))


def count_slide_sums(df: DataFrame, keys: list[str], order: list[str], value: str, size: int,
                     slide: int, partial: bool) -> DataFrame:
    """Every ``slide``-th row of a key, the sum of its last ``size`` values.

    ``partial`` windows at the start hold fewer rows; otherwise only full
    windows appear. The sum is a difference of prefix sums, the earlier one
    fetched with an equi-join on ``(key, position)``, which hashes a hot key's
    rows over all tasks.
    """
    s = sequence_scan(df, keys, order, [Scan("_s", "sum", F.col(value).cast("bigint"))], position="row_no")
    ends = s.where((F.col("row_no") % slide) == 0)
    if not partial:
        ends = ends.where(F.col("row_no") >= size)
    earlier = s.select(*keys, (F.col("row_no") + size).alias("row_no"), F.col("_s").alias("_s0"))
    joined = ends.join(earlier, [*keys, "row_no"], "left")
    return joined.select(*keys, "row_no",
                         (F.col("_s") - F.coalesce(F.col("_s0"), F.lit(0))).alias(f"{value}_sum"))


def running_top_n(df: DataFrame, keys: list[str], order: list[str], value: str, n: int = 3,
                  name: str = "top3") -> DataFrame:
    """After each row, the key's ``n`` largest values so far, descending, duplicates kept.

    The largest is a running maximum. What it leaves over, the smaller of a row's
    value and the largest before it, has the second largest as its maximum, and
    so on: ``n`` scans over the same chunks, all of built-in aggregates.
    """
    scanned = df.where(F.col(value).isNotNull()).withColumn("_left0", F.col(value))
    for i in range(n):
        left, before = F.col(f"_left{i}"), F.col(f"_before{i}")
        scanned = sequence_scan(scanned, keys, order, [Scan(f"_before{i}", "max", left, inclusive=False)],
                                position=None, keep_chunks=True)
        scanned = scanned.withColumns({f"_top{i}": F.greatest(left, before),
                                       f"_left{i + 1}": F.when(left.isNotNull() & before.isNotNull(), F.least(left, before))})
    return scanned.select(*df.columns, F.array_compact(F.array(*[f"_top{i}" for i in range(n)])).alias(name))
