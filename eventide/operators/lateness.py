"""Watermarks, late rows and allowed lateness, computed over the arrival order.

The watermark a row meets is the largest event time among all *earlier*
arrivals (over every key, since watermarks are assigned before keying) minus
the delay. That is a global running maximum over the arrival order, which the
chunked scan computes without funnelling the table through one task.

With ``m`` that maximum (seconds), ``end`` the end of the row's window:

* on time: first row, or ``m - delay < end``;
* late but accepted: ``end <= m - delay < end + lateness``;
* too late: otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Scan, sequence_scan

ON_TIME, ACCEPTED, TOO_LATE = "on_time", "accepted", "too_late"


def with_earlier_max(df: DataFrame, order: list[str], time: str, name: str = "_m") -> DataFrame:
    """Add the largest ``time`` among all earlier rows in ``order`` (null for the first row)."""
    return sequence_scan(df, [], order, [Scan(name, "max", F.col(time), inclusive=False)], position=None)


def window_start_of(ts_seconds: Column, size_s: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned tumbling window holding ``ts``."""
    return ts_seconds - F.pmod(ts_seconds, F.lit(size_s))


def lateness_audit(df: DataFrame, order: list[str], time_s: str = "ts", delay_ms: int = 2000) -> DataFrame:
    """Per row, the watermark in force at its arrival and whether the row was behind it.

    ``watermark_ms`` is the largest earlier event time in milliseconds, minus the
    delay, minus 1 ms; ``lag_ms`` is that minus the row's own time.
    """
    m = with_earlier_max(df, order, time_s)
    wm = F.col("_m") * 1000 - delay_ms - 1
    own = F.col(time_s) * 1000
    return m.select(*df.columns, wm.alias("watermark_ms"), (wm - own).alias("lag_ms"),
                    (own <= wm).alias("behind"))


def classify_lateness(df: DataFrame, order: list[str], time_s: str = "ts", size_s: int = 5,
                      delay_s: int = 2, lateness_s: int = 3) -> DataFrame:
    """Tag each row ``on_time``, ``accepted`` or ``too_late`` for its tumbling window.

    Adds ``window_start_s`` (epoch seconds) and ``lateness`` and ``_m``.
    """
    m = with_earlier_max(df, order, time_s)
    start = window_start_of(F.col(time_s), size_s)
    end = start + size_s
    wm = F.col("_m") - delay_s
    cls = (F.when(F.col("_m").isNull() | (wm < end), F.lit(ON_TIME))
           .when(wm < end + lateness_s, F.lit(ACCEPTED)).otherwise(F.lit(TOO_LATE)))
    return m.withColumns({"window_start_s": start, "lateness": cls})


def too_late_rows(classified: DataFrame) -> DataFrame:
    """The second output: rows that arrived after their window's lateness ran out."""
    return classified.where(F.col("lateness") == TOO_LATE)


def windowed_counts(classified: DataFrame, keys: list[str], size_s: int = 5) -> DataFrame:
    """Final count per key and window of the rows that were not too late."""
    return (classified.where(F.col("lateness") != TOO_LATE)
            .groupBy(*keys, "window_start_s").agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.timestamp_seconds("window_start_s").alias("window_start"),
                    F.timestamp_seconds(F.col("window_start_s") + size_s).alias("window_end"), "cnt"))


def window_emissions(classified: DataFrame, keys: list[str], order: list[str], id_col: str,
                     time_s: str = "ts", size_s: int = 5, delay_s: int = 2) -> DataFrame:
    """Every result a window emits under allowed lateness.

    A window first fires, with its count of on-time rows, at the first arrival
    that lifts the watermark to its end; windows never reached fire at end of
    input (``trigger`` null). Each accepted late row then emits the corrected
    count at once. The trigger is found with an as-of lookup: the running
    maxima form a rising staircase, and a window's trigger is the first step at
    or above ``end + delay``. Windows and steps are merged in one sequence in
    descending value, where a running minimum of the steps seen so far is the
    answer; the chunked scan keeps that global pass distributed.
    """
    on_time = (classified.where(F.col("lateness") == "on_time")
               .groupBy(*keys, "window_start_s").agg(F.count(F.lit(1)).alias("_on")))
    steps = (classified.where(F.col("_m").isNull() | (F.col(time_s) > F.col("_m")))
             .select(F.col(time_s).alias("_v"), F.lit(0).alias("_kind"),
                     F.struct(F.col(time_s).alias("v"), F.col(id_col).alias("id")).alias("_step"),
                     *[F.lit(None).cast(t).alias(k) for k, t in classified.select(*keys).dtypes],
                     F.lit(None).cast("bigint").alias("window_start_s"), F.lit(None).cast("bigint").alias("_on")))
    wins = on_time.select((F.col("window_start_s") + size_s + delay_s).alias("_v"), F.lit(1).alias("_kind"),
                          F.lit(None).cast("struct<v:bigint,id:bigint>").alias("_step"),
                          *keys, "window_start_s", "_on")
    merged = steps.unionByName(wins).withColumn("_neg", -F.col("_v"))
    # A unique tie-breaker for the merged sequence: the step id, or the window.
    merged = merged.withColumn("_tie", F.xxhash64(F.col("_step.id"), *keys, F.col("window_start_s")))
    looked = sequence_scan(merged, [], ["_neg", "_kind", "_tie"], [Scan("_trig", "min", F.col("_step"))],
                           position=None)
    first = (looked.where(F.col("_kind") == 1)
             .select(*keys, "window_start_s", F.lit(1).alias("emit_no"), F.col("_on").alias("cnt"),
                     F.col("_trig.id").alias("trigger")))
    late = classified.where(F.col("lateness") == "accepted")
    ranked = sequence_scan(late, [*keys, "window_start_s"], order, [], position="_k")
    ranked = ranked.join(on_time, [*keys, "window_start_s"], "left")
    has_first = F.when(F.col("_on").isNotNull(), 1).otherwise(0)
    later = ranked.select(*keys, "window_start_s", (F.col("_k") + has_first).cast("int").alias("emit_no"),
                          (F.col("_k") + F.coalesce(F.col("_on"), F.lit(0))).alias("cnt"),
                          F.col(id_col).alias("trigger"))
    out = first.withColumn("emit_no", F.col("emit_no").cast("int")).unionByName(later)
    return out.select(*keys, F.timestamp_seconds("window_start_s").alias("window_start"), "emit_no",
                      F.col("cnt").cast("bigint").alias("cnt"), "trigger")
