"""Event-sequence patterns as relational queries over an ordered sequence.

A pattern step is a Boolean ``Column`` predicate on one event. Events are
ordered by ``order`` (event time, then arrival, then a unique id) within
``keys``; an empty ``keys`` list matches over all events as one sequence, which
the chunked scan still spreads over many tasks.

Building blocks:

* the full-sequence neighbours of an event (``next``/``prev`` scans);
* positions inside the sub-sequence of events passing a step, so "the next A
  after this A" is an equi-join on ``position + 1``;
* a reversed scan for "the first later B" (a suffix minimum).

All overlapping matches are emitted. Patterns whose matches grow
quadratically (any pair, every stretch) take a mandatory time bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Scan, sequence_scan

def _event(df: DataFrame, fields: list[str]) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
                    prev: bool = False, keep_chunks: bool = False) -> DataFrame:
    """Add ``_next`` (and ``_prev``) structs of ``fields`` from the adjacent events."""
    ev = _event(df, fields)
    scans = [Scan("_next", "next", ev)] + ([Scan("_prev", "prev", ev)] if prev else [])
    return sequence_scan(df, keys, order, scans, position="_pos", keep_chunks=keep_chunks)


def step_positions(df: DataFrame, keys: list[str], order: list[str], step: Column,
                   name: str = "_apos") -> DataFrame:
    """Events passing ``step``, numbered 1, 2, ... in order within their key."""
    return sequence_scan(df.where(step), keys, order, [], position=name)


def next_is(df: DataFrame, keys: list[str], order: list[str], id_col: str, a: Column, b: Column,
            fields: list[str], within: Column | None = None) -> DataFrame:
    """A events whose very next event passes ``b`` (and ``within``), with ``_next``."""
    n = with_neighbours(df.withColumn("_is_b", b), keys, order, [*fields, "_is_b"])
    cond = a & F.coalesce(F.col("_next._is_b"), F.lit(False))
    if within is not None:
        cond = cond & within
    return n.where(cond)


def first_later(df: DataFrame, keys: list[str], order: list[str], a: Column, b: Column,
                payload: list[str]) -> DataFrame:
    """Each A with the first B after it (other events may lie between); ``_b`` holds B's payload.

    "First later B" is a suffix minimum: the sequence is scanned in reverse
    (negated order), taking the running minimum over B events seen so far,
    excluding the event itself.
    """
    neg_cols = {}
    for o in order:
        c = F.col(o)
        neg_cols[f"_neg_{o}"] = -F.unix_micros(c) if dict(df.dtypes)[o].startswith("timestamp") else -c
    rev = df.withColumns(neg_cols)
    orig_order = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)])
    bval = F.when(b, F.struct(orig_order.alias("k"), *[F.col(p).alias(p) for p in payload]))
    s = sequence_scan(rev.withColumn("_isa", a), keys, list(neg_cols), [Scan("_b", "min", bval, inclusive=False)],
                      position=None)
    return s.where(F.col("_isa") & F.col("_b").isNotNull()).drop(*neg_cols, "_isa")


def consecutive_steps(df: DataFrame, keys: list[str], order: list[str], step: Column,
                      fields: list[str], length: int) -> DataFrame:
    """Every run of ``length`` events adjacent in the sub-sequence of ``step`` events.

    Returns ``keys``, ``_apos`` of the first event and ``_run``, an array of the
    events' ``fields`` structs in order. Other events may lie between them.
    """
    a = step_positions(df, keys, order, step).select(*keys, "_apos", _event(df, fields).alias("_e"))
    run = a.select(*keys, "_apos", F.array("_e").alias("_run"))
    for k in range(1, length):
        nxt = a.select(*keys, (F.col("_apos") - k).alias("_apos"), F.col("_e").alias(f"_e{k}"))
        run = run.join(nxt, [*keys, "_apos"]).select(*keys, "_apos",
                                                     F.concat("_run", F.array(f"_e{k}")).alias("_run"))
    return run


def runs_up_to(df: DataFrame, keys: list[str], order: list[str], step: Column, fields: list[str],
               min_len: int, max_len: int) -> DataFrame:
    """Runs of ``min_len`` to ``max_len`` events adjacent among ``step`` events."""
    parts = [consecutive_steps(df, keys, order, step, fields, n) for n in range(min_len, max_len + 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stretches_within(df: DataFrame, keys: list[str], order: list[str], step: Column, fields: list[str],
                     time: str, within: float, min_len: int = 1) -> DataFrame:
    """Every stretch of ``min_len`` or more events adjacent among ``step`` events whose
    last time minus first time is under ``within``.

    The time bound keeps the matches per event finite: each start is joined
    only with the following events inside the bound, found through position
    arithmetic on a band of time buckets, never with all later events.
    """
    a = step_positions(df, keys, order, step).select(*keys, "_apos", F.col(time).alias("_t"),
                                                     _event(df, fields).alias("_e"))
    # The end of the stretch starting at each event: the last position inside the bound.
    ends = _last_within(a, keys, within)
    starts = ends.select(*keys, F.col("_apos").alias("_s"), "_last").where(
        F.col("_last") - F.col("_s") + 1 >= min_len)
    # Gather each start's longest stretch once; every shorter stretch is a prefix of it.
    members = starts.select(*keys, "_s", "_last", F.explode(F.sequence("_s", "_last")).alias("_apos"))
    joined = members.join(a.select(*keys, "_apos", "_e"), [*keys, "_apos"])
    longest = (joined.groupBy(*keys, "_s", "_last")
               .agg(F.array_sort(F.collect_list(F.struct(F.col("_apos").alias("p"), F.col("_e").alias("e"))))
                    .alias("_m")))
    lengths = F.sequence(F.lit(min_len), F.col("_last") - F.col("_s") + 1)
    return (longest.select(*keys, "_s", F.transform("_m", lambda x: x["e"]).alias("_all"),
                           F.explode(lengths).alias("_len"))
            .select(*keys, F.col("_s").alias("_apos"), F.slice("_all", F.lit(1), F.col("_len")).alias("_run")))


def _last_within(a: DataFrame, keys: list[str], within: float) -> DataFrame:
    """For each numbered event, the last position whose time is under ``within`` later.

    Times never decrease along positions, so this is an as-of search: the
    first position whose time reaches ``t + within``, minus one. Thresholds
    and events are merged in descending value (events first on ties); the
    running minimum of event positions at a threshold is the answer. One
    chunked scan, no pairing of events.
    """
    events = a.select(*keys, F.col("_t").cast("double").alias("_v"), F.lit(0).alias("_kind"),
                      F.col("_apos").alias("_p"), F.lit(None).cast("bigint").alias("_start"))
    marks = a.select(*keys, (F.col("_t") + F.lit(within)).cast("double").alias("_v"), F.lit(1).alias("_kind"),
                     F.lit(None).cast("bigint").alias("_p"), F.col("_apos").alias("_start"))
    merged = events.unionByName(marks).withColumns({"_nv": -F.col("_v"), "_tie": F.coalesce("_p", "_start")})
    s = sequence_scan(merged, keys, ["_nv", "_kind", "_tie"], [Scan("_first_out", "min", F.col("_p"))],
                      position=None)
    group = keys or ["_g"]
    last_pos = a.withColumn("_g", F.lit(0)).groupBy(*group).agg(F.max("_apos").alias("_maxp"))
    found = s.where(F.col("_kind") == 1).withColumn("_g", F.lit(0)).select(
        *group, F.col("_start").alias("_apos"), "_first_out")
    return found.join(last_pos, group).select(
        *keys, "_apos", F.coalesce(F.col("_first_out") - 1, F.col("_maxp")).alias("_last"))


def pairs_within(df: DataFrame, keys: list[str], order: list[str], a: Column, b: Column, time: str,
                 within: float, a_fields: list[str], b_fields: list[str], strictly_after: bool = True
                 ) -> DataFrame:
    """Every (A, later B) pair whose times differ by less than ``within`` (a band join).

    Events are bucketed by time; a pair can only span the same or the next
    bucket, so the join is an equi-join on the bucket followed by the exact
    order and time filters. Adaptive execution splits a hot bucket.
    """
    ord_struct = F.struct(*[F.col(o) for o in order])
    left = df.where(a).select(*keys, ord_struct.alias("_ao"), F.col(time).alias("_at"),
                              _event(df, a_fields).alias("_a"),
                              F.floor(F.col(time) / F.lit(within)).cast("bigint").alias("_bk"))
    right = df.where(b).select(*keys, ord_struct.alias("_bo"), F.col(time).alias("_bt"),
                               _event(df, b_fields).alias("_b"),
                               F.explode(F.array(F.floor(F.col(time) / F.lit(within)).cast("bigint"),
                                                 F.floor(F.col(time) / F.lit(within)).cast("bigint") - 1))
                               .alias("_bk"))
    j = left.join(right, [*keys, "_bk"])
    cond = (F.col("_bt") - F.col("_at") < within)
    cond = cond & ((F.col("_bo") > F.col("_ao")) if strictly_after else F.lit(True))
    return j.where(cond).select(*keys, "_a", "_b")
