"""Stateful alerts and timers, as batch jobs over the arrival order.

``sustained_rise_alerts`` re-expresses a keyed timer state machine: a strict
rise arms a timer (unless one is armed), an equal or lower reading cancels it,
and an armed timer fires at its deadline. Rises between two non-rises form a
*rise run*; within a run the armings follow a greedy chain (the first rise, then
the first rise at or after the previous deadline), and the run's first non-rise
successor cancels the last timer if it comes before that timer's deadline.
Runs are found with the chunked scan, and the chain is a fold with Spark's
``aggregate`` over the run's rises, which have strictly increasing levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Scan, sequence_scan


def distinct_timers(df: DataFrame, keys: list[str], fire_at: Column, name: str) -> DataFrame:
    """One timer per distinct (key, time): equal timers fire once."""
    return df.select(*keys, fire_at.alias(name)).distinct()


def sustained_rise_alerts(df: DataFrame, keys: list[str], order: list[str], value: str,
                          clock: str, id_col: str, delay_s: float = 5.0) -> DataFrame:
    """Alerts for rises not followed by an equal or lower reading within ``delay_s``.

    ``clock`` is the arrival timestamp. Returns ``keys, armed_<id_col>`` (the
    reading that armed the timer) and ``fire_at``. At end of input every armed
    timer fires. A reading arriving exactly at a deadline comes after the firing.
    """
    delay_us = int(round(delay_s * 1_000_000))
    base = df.where(F.col(value).isNotNull())
    s1 = sequence_scan(base, keys, order, [Scan("_prev", "prev", F.col(value))], position="_pos",
                       keep_chunks=True)
    rise = (F.col("_pos") == 1) | (F.col(value) > F.col("_prev"))
    s1 = s1.withColumn("_rise", rise)
    s2 = sequence_scan(s1, keys, order, [Scan("_run", "sum", F.when(F.col("_rise"), 0).otherwise(1))],
                       position=None)
    s2 = s2.withColumn("_at", F.unix_micros(F.col(clock)))
    # One grouped pass per (key, run): rises add their arrival and id to their
    # run, and every non-rise also reports its arrival as the cancel time of the
    # run it ends (the previous one).
    entry_t = "struct<run:bigint,rise:struct<at:bigint,id:bigint>,cancel:bigint>"
    own = F.struct(F.col("_run").cast("bigint").alias("run"),
                   F.when(F.col("_rise"), F.struct(F.col("_at").alias("at"), F.col(id_col).cast("bigint").alias("id")))
                   .alias("rise"), F.lit(None).cast("bigint").alias("cancel")).cast(entry_t)
    ends = F.struct((F.col("_run") - 1).cast("bigint").alias("run"),
                    F.lit(None).cast("struct<at:bigint,id:bigint>").alias("rise"),
                    F.col("_at").alias("cancel")).cast(entry_t)
    entries = s2.select(*keys, F.explode(F.when(F.col("_rise"), F.array(own)).otherwise(F.array(own, ends)))
                        .alias("_e"))
    runs = (entries.groupBy(*keys, F.col("_e.run").alias("_run"))
            .agg(F.array_sort(F.collect_list("_e.rise")).alias("_rises"), F.max("_e.cancel").alias("_cancel")))
    chain_t = "array<struct<at:bigint,id:bigint>>"
    chain = F.aggregate(
        F.col("_rises"), F.array().cast(chain_t),
        lambda acc, r: F.when((F.size(acc) == 0) | (r["at"] >= F.element_at(acc, -1)["at"] + delay_us),
                              F.concat(acc, F.array(r))).otherwise(acc))
    runs = runs.withColumn("_chain", chain)
    fires = runs.select(*keys, "_cancel", F.explode("_chain").alias("_a"))
    fires = fires.where(F.col("_cancel").isNull() | (F.col("_a.at") + delay_us <= F.col("_cancel")))
    return fires.select(*keys, F.col("_a.id").alias(f"armed_{id_col}"),
                        F.timestamp_micros(F.col("_a.at") + delay_us).alias("fire_at"))
