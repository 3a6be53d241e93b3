"""Time windows, sessions and OVER-style frames.

Tumbling and sliding windows are Spark's ``window`` grouping: a partial
aggregate per task, then a shuffle of one row per (key, window) and task.

Sessions are not built on ``session_window`` in batch jobs, because Spark
sorts each key's rows in one task to merge them. Instead rows are first reduced
to one row per (key, start) with partial aggregates, and the merge runs on
that reduced table with the chunked scan:

* a row opens a new session when its start is later than every earlier row's
  end (touching windows merge);
* its session start is the running maximum of the starts that opened one.

Frames ordered by event time (``RANGE``) likewise aggregate per (key, time)
first and join the frame result back on ``(key, time)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import seconds_interval
from eventide.operators.ordered import Scan, sequence_scan


def _bounds(w: str = "w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def time_window_agg(df: DataFrame, keys: list[str], time: Column, size_s: float,
                    slide_s: float | None, aggs: dict[str, Column]) -> DataFrame:
    """Aggregates per key and epoch-aligned window ``[start, start + size)`` of ``time``.

    ``slide_s`` makes the windows slide (each row falls into ``size / slide``
    windows). Only windows holding at least one row appear.
    """
    win = (F.window(time, seconds_interval(size_s), seconds_interval(slide_s)) if slide_s
           else F.window(time, seconds_interval(size_s)))
    return (df.groupBy(*keys, win.alias("w"))
            .agg(*[a.alias(n) for n, a in aggs.items()])
            .select(*keys, *_bounds(), *aggs.keys()))


def merge_sessions(df: DataFrame, keys: list[str], start_us: Column, end_us: Column,
                   aggs: dict[str, Column], combine: dict[str, Column]) -> DataFrame:
    """Merge per-row windows ``[start, end)`` (microseconds) into sessions per key.

    ``aggs`` are partial aggregates computed per (key, start); ``combine``
    merges them per session (for example ``sum`` of partial sums). Windows
    that overlap or touch merge. Returns ``keys, session_start, session_end``
    (timestamps) and the combined columns.
    """
    reduced = (df.withColumns({"_ss": start_us, "_se": end_us}).groupBy(*keys, "_ss")
               .agg(F.max("_se").alias("_se"), *[a.alias(n) for n, a in aggs.items()]))
    opened = sequence_scan(reduced, keys, ["_ss"], [Scan("_prev_end", "max", F.col("_se"), inclusive=False)],
                           position=None, keep_chunks=True)
    opened = opened.withColumn("_open", F.when(F.col("_prev_end").isNull() | (F.col("_ss") > F.col("_prev_end")),
                                               F.col("_ss")))
    assigned = sequence_scan(opened, keys, ["_ss"], [Scan("_sess", "max", F.col("_open"))], position=None)
    return (assigned.groupBy(*keys, "_sess")
            .agg(F.max("_se").alias("_end"), *[c.alias(n) for n, c in combine.items()])
            .select(*keys, F.timestamp_micros(F.col("_sess")).alias("session_start"),
                    F.timestamp_micros(F.col("_end")).alias("session_end"), *combine.keys()))


def session_assignment(df: DataFrame, keys: list[str], start_us: Column, gap_us: int) -> DataFrame:
    """Every row with the start and end of its fixed-gap session (microseconds in, timestamps out)."""
    with_s = df.withColumn("_s", start_us)
    reduced = with_s.groupBy(*keys, "_s").agg(F.lit(0).alias("_z"))
    opened = sequence_scan(reduced, keys, ["_s"], [Scan("_prev", "max", F.col("_s"), inclusive=False)],
                           position=None, keep_chunks=True)
    opened = opened.withColumn("_open", F.when(F.col("_prev").isNull() | (F.col("_s") - F.col("_prev") > gap_us),
                                               F.col("_s")))
    assigned = sequence_scan(opened, keys, ["_s"], [Scan("_sess", "max", F.col("_open"))], position=None)
    ends = assigned.groupBy(*keys, "_sess").agg((F.max("_s") + gap_us).alias("_end"))
    per_start = assigned.join(ends, [*keys, "_sess"]).select(*keys, "_s", "_sess", "_end")
    return (with_s.join(per_start, [*keys, "_s"])
            .withColumn("session_start", F.timestamp_micros(F.col("_sess")))
            .withColumn("session_end", F.timestamp_micros(F.col("_end")))
            .drop("_s", "_sess", "_end"))


def range_frame_totals(df: DataFrame, keys: list[str], time: str, value: str,
                       width: int | None) -> DataFrame:
    """Per row, the sum and count of non-null ``value`` over the key's rows with
    ``time`` in ``[t - width, t]`` (integer time units), or all earlier times
    when ``width`` is None. Rows with equal time share their result.
    """
    per_time = df.groupBy(*keys, time).agg(F.sum(F.col(value).cast("bigint")).alias("_sum"),
                                           F.count(value).alias("_cnt"))
    if width is None:
        framed = sequence_scan(per_time, keys, [time], [Scan("total", "sum", F.col("_sum")),
                                                        Scan("cnt", "sum", F.col("_cnt"))], position=None)
        framed = framed.select(*keys, time, "total", F.col("cnt").cast("bigint").alias("cnt"))
    else:
        spread = per_time.select(*keys, F.explode(F.sequence(F.col(time), F.col(time) + width)).alias(time),
                                 "_sum", "_cnt")
        framed = (spread.join(per_time.select(*keys, time), [*keys, time], "left_semi")
                  .groupBy(*keys, time).agg(F.sum("_sum").alias("total"), F.sum("_cnt").alias("cnt")))
    return df.join(framed, [*keys, time])


def rows_frame_totals(df: DataFrame, keys: list[str], order: list[str], value: str,
                      preceding: int) -> DataFrame:
    """Per row, the sum of non-null ``value`` over it and up to ``preceding`` rows before
    it (null if all are null), from prefix sums and an equi-join on position."""
    s = sequence_scan(df, keys, order, [Scan("_s", "sum", F.col(value).cast("bigint")),
                                        Scan("_n", "count", F.col(value))], position="_pos")
    earlier = s.select(*keys, (F.col("_pos") + preceding + 1).alias("_pos"),
                       F.col("_s").alias("_s0"), F.col("_n").alias("_n0"))
    j = s.join(earlier, [*keys, "_pos"], "left")
    n = F.col("_n") - F.coalesce(F.col("_n0"), F.lit(0))
    total = F.when(n > 0, F.coalesce(F.col("_s"), F.lit(0)) - F.coalesce(F.col("_s0"), F.lit(0)))
    return j.withColumn("total", total).select(*df.columns, "total")
