"""Skew-safe scans along an ordered sequence, per key or over all rows.

Running aggregates, previous/next-row lookups and positions "in arrival order"
are window functions in Spark. Written naively (``Window.partitionBy(key)``)
every row of one key lands in one task, and an unkeyed order puts the whole
table in one task. Event data routinely has a hot key holding a large share of
all rows, so this module never does that. Instead it runs a two-level scan:

1. **Chunk.** ``repartitionByRange(n, *keys, *order)`` splits the sequence into
   ``n`` contiguous, balanced chunks. Because the order ends in a unique
   tie-breaker, even a single hot key is cut into many chunks. Each row gets
   its chunk id and an increasing index inside the chunk; the result is
   checkpointed to the session's shared checkpoint folder, so chunk ids are
   fixed, lineage is cut, and a lost executor only costs a re-read.
2. **Local scan.** Window functions partitioned by ``(chunk, *keys)``: every
   group holds at most one chunk's rows.
3. **Carry.** Only the first key of a chunk can continue from earlier chunks,
   and only the last key can continue into the next one. Per-(chunk, key)
   aggregates (partial aggregation, one grouped pass) give each chunk's first
   and last key with their aggregates, so the cross-chunk state is a table of
   at most ``n`` rows: a tiny window over it computes, per chunk, what the rows
   of earlier chunks contribute. That table
   is broadcast (its size is bounded by ``n``, not by the data) and folded
   into the local results with plain column expressions.

The supported scan kinds are the combinable ones: ``sum``, ``count``, ``max``,
``min`` (inclusive or exclusive of the current row), ``first`` (value at the
key's first row), ``prev`` and ``next`` (the neighbouring row's value). Every
result also carries the row's 1-based position within its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import require_checkpoint_dir

# Session setting that fixes the chunk count (otherwise adaptive execution sizes it).
CHUNKS_CONF = "eventide.scan.chunks"

KINDS = ("sum", "count", "max", "min", "first", "prev", "next")


@dataclass(frozen=True)
class Scan:
    """One running result: ``name`` is the output column, ``value`` its input."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}; expected one of {KINDS}")


def _key_struct(keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)


def chunk_sequence(df: DataFrame, keys: list[str], order: list[str],
                   n_chunks: int | None = None) -> DataFrame:
    """Range-chunk ``df`` by ``(*keys, *order)`` and checkpoint it.

    Adds ``_chunk`` (contiguous range id) and ``_idx`` (increasing along the
    order inside a chunk). ``order`` must end in a column that is unique within
    a key, so that the sequence is total.

    The chunk count is ``n_chunks`` if given, else the session setting
    ``eventide.scan.chunks`` if set, else left to adaptive execution: the range
    exchange starts from the shuffle partition count and adjacent ranges are
    coalesced to the advisory partition size, which keeps chunks contiguous.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    forced = n_chunks or int(spark.conf.get(CHUNKS_CONF, "0") or 0)
    cols = [*keys, *order]
    if forced:
        ranged = df.repartitionByRange(forced, *cols)
    else:
        ranged = df.repartitionByRange(*cols)
    tagged = (ranged.sortWithinPartitions(*cols)
              .withColumn("_chunk", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()))
    # A lazy reliable checkpoint: the returned DataFrame wraps one fixed RDD, so
    # every later branch reads the same chunk ids (one range partitioner), and
    # after the first job Spark writes it to the shared checkpoint folder.
    return tagged.checkpoint(eager=False)


def _local_expr(scan: Scan, wl: Window) -> Column:
    upto = 0 if scan.inclusive else -1
    frame = wl.rowsBetween(Window.unboundedPreceding, upto)
    v = scan.value
    if scan.kind == "sum":
        return F.sum(v).over(frame)
    if scan.kind == "count":
        return F.count(v).over(frame)
    if scan.kind == "max":
        return F.max(v).over(frame)
    if scan.kind == "min":
        return F.min(v).over(frame)
    if scan.kind == "first":
        return F.first(v).over(wl.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if scan.kind == "prev":
        return F.lag(v, 1).over(wl)
    return F.lead(v, 1).over(wl)


def _chunk_agg(scan: Scan) -> Column:
    """Aggregate of one chunk's rows of one key, as later chunks see it."""
    v = scan.value
    return {
        "sum": F.sum(v),
        "count": F.count(v),
        "max": F.max(v),
        "min": F.min(v),
        "first": F.min_by(v, F.col("_idx")),
        "prev": F.max_by(v, F.col("_idx")),
        "next": F.min_by(v, F.col("_idx")),
    }[scan.kind]


def _add(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def sequence_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                  position: str | None = "_pos", n_chunks: int | None = None,
                  keep_chunks: bool = False) -> DataFrame:
    """Add running results along ``order`` within each key (or globally if no keys).

    Returns every input column plus one column per scan and, if ``position`` is
    given, the row's 1-based position in its key's sequence. With
    ``keep_chunks`` the chunk columns stay on the result, and a later scan of it
    with the same keys and order reuses those chunks instead of re-chunking.
    """
    reuse = {"_chunk", "_idx"} <= set(df.columns)
    chunks = df if reuse else chunk_sequence(df, keys, order, n_chunks)
    visible = [c for c in df.columns if keep_chunks or c not in ("_chunk", "_idx")]
    key = _key_struct(keys)
    wl = Window.partitionBy("_chunk", *keys).orderBy("_idx")

    local = chunks.withColumns({
        "_lrn": F.row_number().over(wl),
        "_llast": F.lead(F.lit(1), 1).over(wl).isNull(),
        **{f"_l_{s.name}": _local_expr(s, wl) for s in scans},
    })

    # Chunk summaries. Chunks are sorted by key, so a chunk's first key is its
    # smallest and its last key its largest: one grouped pass per (chunk, key),
    # reduced inside each task before the shuffle, gives every key's aggregates,
    # and a second tiny pass keeps the first and last key of each chunk.
    per_key = chunks.groupBy("_chunk", *keys).agg(
        F.count(F.lit(1)).alias("_n"), *[_chunk_agg(s).alias(f"_a_{s.name}") for s in scans])
    fields = ["_n", *[f"_a_{s.name}" for s in scans]]
    packed = F.struct(*[F.col(f) for f in fields])
    ends = per_key.select("_chunk", key.alias("_k"), packed.alias("_p")).groupBy("_chunk").agg(
        F.min("_k").alias("_fk"), F.max("_k").alias("_lk"),
        F.min_by("_p", "_k").alias("_first"), F.max_by("_p", "_k").alias("_last"))
    from_last = ["_n", *[f"_a_{s.name}" for s in scans if s.kind != "next"]]
    from_first = [f"_a_{s.name}" for s in scans if s.kind == "next"]
    summary = ends.select("_chunk", "_fk", "_lk", *[F.col(f"_last.{f}").alias(f) for f in from_last],
                          *[F.col(f"_first.{f}").alias(f) for f in from_first])

    # A chunk continues when its first key is the previous chunk's last key.
    # The rows of one key before chunk c sit in a run of chunks ending at c - 1:
    # the run starts at the key's first chunk, and every chunk inside it holds
    # that key only. Accumulate the last-key aggregates along each run and give
    # chunk c the accumulation at c - 1. All of this is over at most n rows.
    wc = Window.orderBy("_chunk")
    summary = summary.withColumn("_cont", F.coalesce(F.col("_fk").eqNullSafe(F.lag("_lk").over(wc)),
                                                     F.lit(False)))
    single = F.col("_cont") & F.col("_fk").eqNullSafe(F.col("_lk"))
    summary = summary.withColumn("_run", F.sum(F.when(single, 0).otherwise(1)).over(
        wc.rowsBetween(Window.unboundedPreceding, 0)))
    upto = Window.partitionBy("_run").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    acc = {"_acc_n": F.sum("_n").over(upto)}
    for s in scans:
        a = F.col(f"_a_{s.name}")
        if s.kind in ("sum", "count"):
            acc[f"_acc_{s.name}"] = F.sum(a).over(upto)
        elif s.kind == "max":
            acc[f"_acc_{s.name}"] = F.max(a).over(upto)
        elif s.kind == "min":
            acc[f"_acc_{s.name}"] = F.min(a).over(upto)
        elif s.kind == "first":
            acc[f"_acc_{s.name}"] = F.first(a).over(upto)
        elif s.kind == "prev":
            acc[f"_acc_{s.name}"] = a
    summary = summary.withColumns(acc)
    carry_cols = {"_c_n": F.lag("_acc_n", 1).over(wc)}
    for s in scans:
        if s.kind == "next":
            carry_cols[f"_c_{s.name}"] = F.lead(F.col(f"_a_{s.name}"), 1).over(wc)
        else:
            carry_cols[f"_c_{s.name}"] = F.lag(F.col(f"_acc_{s.name}"), 1).over(wc)
    carry_cols["_next_cont"] = F.coalesce(F.lead("_cont", 1).over(wc), F.lit(False))
    carry = summary.withColumns(carry_cols).select(
        "_chunk", "_fk", "_lk", "_cont", *carry_cols.keys())

    joined = local.join(F.broadcast(carry), "_chunk")
    first_key = key.eqNullSafe(F.col("_fk")) & F.col("_cont")
    last_key = key.eqNullSafe(F.col("_lk")) & F.col("_next_cont")
    out = {}
    for s in scans:
        lv, cv = F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind in ("sum", "count"):
            out[s.name] = F.when(first_key, _add(lv, cv)).otherwise(lv)
        elif s.kind == "max":
            out[s.name] = F.when(first_key, F.greatest(lv, cv)).otherwise(lv)
        elif s.kind == "min":
            out[s.name] = F.when(first_key, F.least(lv, cv)).otherwise(lv)
        elif s.kind == "first":
            out[s.name] = F.when(first_key, cv).otherwise(lv)
        elif s.kind == "prev":
            out[s.name] = F.when(first_key & (F.col("_lrn") == 1), cv).otherwise(lv)
        else:
            out[s.name] = F.when(last_key & F.col("_llast"), cv).otherwise(lv)
    if position:
        out[position] = F.when(first_key, F.col("_lrn") + F.coalesce(F.col("_c_n"), F.lit(0))).otherwise(
            F.col("_lrn")).cast("bigint")
    result = joined.withColumns(out)
    extra = [c for c in ("_chunk", "_idx") if keep_chunks and c not in visible]
    return result.select(*visible, *extra, *out.keys())
