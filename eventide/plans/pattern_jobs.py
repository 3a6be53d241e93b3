"""Sequence-pattern jobs over the sensor readings as one unkeyed sequence.

The sequence is ordered by ``(ts, arrived_at, seq)``. Step A is a reading of
``sensor_1`` and step B one of ``sensor_2`` (ids compared exactly). Patterns
that can produce a quadratic number of matches (any pair, every stretch) come
as ranges of partners, or written out if the caller bounds them in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import sequences as seqs
from eventide.operators.ordered import Scan, sequence_scan
from eventide.session import scratch_path
from eventide.sinks.writers import write_outputs
from eventide.sources.tables import sensor_readings

ORDER = ["ts", "arrived_at", "seq"]
NO_KEY: list[str] = []


def is_a() -> Column:
    return F.coalesce(F.col("sensor_id") == "sensor_1", F.lit(False))


def is_b() -> Column:
    return F.coalesce(F.col("sensor_id") == "sensor_2", F.lit(False))


_W = "OVER (ORDER BY ts, arrived_at, seq)"
_NEXT_CTE = f"""
WITH n AS (SELECT seq, sensor_id, ts, vc, lead(seq) {_W} AS nseq, lead(sensor_id) {_W} AS nid,
                  lead(ts) {_W} AS nts, lead(vc) {_W} AS nvc, arrived_at FROM sensor_readings)"""
_A_CTE = f"""
WITH a AS (SELECT seq, ts, row_number() {_W} AS p FROM sensor_readings WHERE sensor_id = 'sensor_1')"""

SEQ_SINGLE_SQL = "SELECT seq AS a_seq FROM sensor_readings WHERE sensor_id = 'sensor_1'"


def seq_single(spark: SparkSession, base: str) -> DataFrame:
    """Every sensor_1 reading is a match by itself."""
    return sensor_readings(spark, base).where(F.col("sensor_id") == "sensor_1").select(F.col("seq").alias("a_seq"))


SEQ_NEXT_SQL = _NEXT_CTE + "\nSELECT seq AS a_seq, nseq AS b_seq FROM n WHERE sensor_id = 'sensor_1' AND nid = 'sensor_2'"


def seq_next(spark: SparkSession, base: str) -> DataFrame:
    """A sensor_1 reading whose very next reading is from sensor_2."""
    m = seqs.next_is(sensor_readings(spark, base), NO_KEY, ORDER, "seq", is_a(), is_b(), ["seq", "ts"])
    return m.select(F.col("seq").alias("a_seq"), F.col("_next.seq").alias("b_seq"))


SEQ_NOT_NEXT_SQL = _NEXT_CTE + """
SELECT seq AS a_seq FROM n WHERE sensor_id = 'sensor_1' AND nseq IS NOT NULL AND nid IS DISTINCT FROM 'sensor_2'"""


def seq_not_next(spark: SparkSession, base: str) -> DataFrame:
    """A sensor_1 reading whose next reading exists and is not from sensor_2."""
    r = sensor_readings(spark, base).withColumn("_is_b", is_b())
    n = seqs.with_neighbours(r, NO_KEY, ORDER, ["seq", "_is_b"])
    return n.where(is_a() & F.col("_next").isNotNull() & ~F.col("_next._is_b")).select(F.col("seq").alias("a_seq"))


SEQ_WITHIN_SQL = _NEXT_CTE + """
SELECT seq AS a_seq, nseq AS b_seq FROM n WHERE sensor_id = 'sensor_1' AND nid = 'sensor_2' AND nts - ts < 3"""


def seq_within(spark: SparkSession, base: str, limit_s: int = 3) -> DataFrame:
    """A sensor_1 reading directly followed by a sensor_2 reading less than 3 s later."""
    m = seqs.next_is(sensor_readings(spark, base), NO_KEY, ORDER, "seq", is_a(), is_b(), ["seq", "ts"],
                     within=F.col("_next.ts") - F.col("ts") < limit_s)
    return m.select(F.col("seq").alias("a_seq"), F.col("_next.seq").alias("b_seq"))


SEQ_TIMEOUTS_SQL = _NEXT_CTE + """
SELECT seq AS a_seq, ts + 3 AS timeout_ts FROM n WHERE sensor_id = 'sensor_1' AND (nseq IS NULL OR nts >= ts + 3)"""


def seq_timeout_outputs(spark: SparkSession, base: str, limit_s: int = 3) -> tuple[DataFrame, DataFrame]:
    """Full matches of 'A then at once B within the limit' and the timed-out partial matches."""
    r = sensor_readings(spark, base).withColumn("_is_b", is_b())
    n = seqs.with_neighbours(r, NO_KEY, ORDER, ["seq", "ts", "_is_b"])
    a = n.where(is_a())
    in_time = F.col("_next").isNotNull() & (F.col("_next.ts") < F.col("ts") + limit_s)
    full = a.where(in_time & F.col("_next._is_b")).select(F.col("seq").alias("a_seq"),
                                                           F.col("_next.seq").alias("b_seq"))
    timeouts = a.where(~in_time).select(F.col("seq").alias("a_seq"), (F.col("ts") + limit_s).alias("timeout_ts"))
    return full, timeouts


def seq_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Partial matches of 'A then at once B within 3 s' that ran out of time (the second output)."""
    return seq_timeout_outputs(spark, base)[1]


def seq_timeouts_written(spark: SparkSession, base: str) -> DataFrame:
    """Write full matches to the main output and timed-out ones to a second one; returns the latter."""
    matches, timeouts = seq_timeout_outputs(spark, base)
    return write_outputs({"main": matches, "timeout": timeouts}, scratch_path(spark, "pattern-timeouts"))["timeout"]


SEQ_FOLLOWED_BY_SQL = """
WITH b AS (SELECT seq, ts, arrived_at FROM sensor_readings WHERE sensor_id = 'sensor_2'),
a AS (SELECT seq, ts, arrived_at FROM sensor_readings WHERE sensor_id = 'sensor_1')
SELECT a.seq AS a_seq, b.seq AS b_seq FROM a ASOF JOIN b ON (b.ts, b.arrived_at, b.seq) > (a.ts, a.arrived_at, a.seq)"""


def seq_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor_1 reading with the first later sensor_2 reading."""
    m = seqs.first_later(sensor_readings(spark, base), NO_KEY, ORDER, is_a(), is_b(), ["seq"])
    return m.select(F.col("seq").alias("a_seq"), F.col("_b.seq").alias("b_seq"))


SEQ_TIMES_SQL = _A_CTE + "\nSELECT x.seq AS first_seq, y.seq AS second_seq FROM a x JOIN a y ON y.p = x.p + 1"


def seq_times(spark: SparkSession, base: str) -> DataFrame:
    """Two successive sensor_1 readings (others may lie between)."""
    r = seqs.consecutive_steps(sensor_readings(spark, base), NO_KEY, ORDER, is_a(), ["seq"], 2)
    return r.select(F.col("_run")[0]["seq"].alias("first_seq"), F.col("_run")[1]["seq"].alias("second_seq"))


SEQ_TIMES_RANGE_SQL = _A_CTE + """
SELECT [x.seq] AS seqs FROM a x
UNION ALL SELECT [x.seq, y.seq] FROM a x JOIN a y ON y.p = x.p + 1
UNION ALL SELECT [x.seq, y.seq, z.seq] FROM a x JOIN a y ON y.p = x.p + 1 JOIN a z ON z.p = x.p + 2"""


def seq_times_range(spark: SparkSession, base: str) -> DataFrame:
    """Runs of one to three successive sensor_1 readings."""
    r = seqs.runs_up_to(sensor_readings(spark, base), NO_KEY, ORDER, is_a(), ["seq"], 1, 3)
    return r.select(F.transform("_run", lambda e: e["seq"]).alias("seqs"))


SEQ_CONSECUTIVE_SQL = _NEXT_CTE + """
SELECT seq AS first_seq, nseq AS second_seq FROM n WHERE sensor_id = 'sensor_1' AND nid = 'sensor_1'"""


def seq_consecutive(spark: SparkSession, base: str) -> DataFrame:
    """Two sensor_1 readings with no other reading between them."""
    m = seqs.next_is(sensor_readings(spark, base), NO_KEY, ORDER, "seq", is_a(), is_a(), ["seq"])
    return m.select(F.col("seq").alias("first_seq"), F.col("_next.seq").alias("second_seq"))


SEQ_UNTIL_SQL = f"""
WITH f AS (SELECT seq, ts, arrived_at, CASE WHEN vc > 30 THEN 1 ELSE 0 END AS stop,
                  CASE WHEN sensor_id = 'sensor_1' AND NOT COALESCE(vc > 30, false) THEN 1 ELSE 0 END AS mem
           FROM sensor_readings WHERE COALESCE(vc > 30, false) OR sensor_id = 'sensor_1'),
g AS (SELECT *, SUM(stop) OVER (ORDER BY ts, arrived_at, seq ROWS UNBOUNDED PRECEDING) AS seg,
              SUM(mem) OVER (ORDER BY ts, arrived_at, seq ROWS UNBOUNDED PRECEDING) AS m FROM f),
mm AS (SELECT seg, m, seq FROM g WHERE mem = 1)
SELECT list(c.seq ORDER BY c.m) AS seqs FROM mm x JOIN mm y ON x.seg = y.seg AND y.m >= x.m
JOIN mm c ON c.seg = x.seg AND c.m BETWEEN x.m AND y.m GROUP BY x.m, y.m"""


def seq_until(spark: SparkSession, base: str, stop_above: int = 30) -> DataFrame:
    """One or more successive sensor_1 readings, the loop stopped by any reading with level above 30.

    Stops cut the sequence into segments (a running count of stops); every
    contiguous run of loop members inside a segment is a match. The number of
    matches is quadratic in a segment's length, which is what the pattern asks.
    """
    r = sensor_readings(spark, base)
    stop = F.coalesce(F.col("vc") > stop_above, F.lit(False))
    member = is_a() & ~stop
    f = r.where(stop | member).withColumns({"_stop": stop.cast("int"), "_mem": member.cast("int")})
    s = sequence_scan(f, NO_KEY, ORDER, [Scan("_seg", "sum", F.col("_stop")), Scan("_m", "sum", F.col("_mem"))],
                      position=None)
    mm = s.where(F.col("_mem") == 1).select("_seg", "_m", "seq")
    last = mm.groupBy("_seg").agg(F.max("_m").alias("_last"))
    spans = mm.join(last, "_seg").select("_seg", F.col("_m").alias("_i"),
                                         F.explode(F.sequence(F.col("_m"), F.col("_last"))).alias("_j"))
    members = spans.select("_seg", "_i", "_j", F.explode(F.sequence("_i", "_j")).alias("_m"))
    j = members.join(mm, ["_seg", "_m"])
    return (j.groupBy("_seg", "_i", "_j")
            .agg(F.array_sort(F.collect_list(F.struct("_m", "seq"))).alias("_l"))
            .select(F.transform("_l", lambda e: e["seq"]).alias("seqs")))


def _a_with_next(spark: SparkSession, base: str) -> DataFrame:
    """sensor_1 readings numbered among themselves, each with its full-sequence successor."""
    r = sensor_readings(spark, base).withColumns({"_isa": is_a(), "_isb": is_b()})
    n = seqs.with_neighbours(r, NO_KEY, ORDER, ["seq", "vc", "_isa", "_isb"], keep_chunks=True)
    return seqs.step_positions(n.drop("_pos"), NO_KEY, ORDER, F.col("_isa"))


SEQ_GREEDY_SQL = f"""
WITH n AS (SELECT seq, sensor_id, lead(seq) {_W} AS nseq, lead(sensor_id) {_W} AS nid,
                  lead(vc) {_W} AS nvc, ts, arrived_at FROM sensor_readings),
a AS (SELECT seq, nseq, nid, nvc, row_number() OVER (ORDER BY ts, arrived_at, seq) AS p FROM n
      WHERE sensor_id = 'sensor_1'),
e AS (SELECT * FROM a WHERE nvc = 30)
SELECT [e.seq] AS loop_seqs, e.nseq AS end_seq FROM e WHERE nid IS DISTINCT FROM 'sensor_1'
UNION ALL
SELECT [x.seq, e.seq], e.nseq FROM e JOIN a x ON x.p = e.p - 1 WHERE e.nid IS DISTINCT FROM 'sensor_1'
UNION ALL
SELECT [y.seq, x.seq, e.seq], e.nseq FROM e JOIN a x ON x.p = e.p - 1 JOIN a y ON y.p = e.p - 2"""


def seq_greedy(spark: SparkSession, base: str, end_level: int = 30, max_loop: int = 3) -> DataFrame:
    """One to three successive sensor_1 readings, then at once a reading with level 30.

    Greedy: when the end reading is itself a sensor_1 reading, it joins the loop
    while the loop has room, so such a match needs a full loop.
    """
    a = _a_with_next(spark, base)
    ends = a.where(F.coalesce(F.col("_next.vc") == end_level, F.lit(False))).select(
        "_apos", F.col("seq").alias("_s0"), F.col("_next.seq").alias("end_seq"),
        F.col("_next._isa").alias("_end_is_a"))
    prior = a.select("_apos", "seq")
    out = None
    for size in range(1, max_loop + 1):
        loop = ends
        for back in range(1, size):
            p = prior.select((F.col("_apos") + back).alias("_apos"), F.col("seq").alias(f"_s{back}"))
            loop = loop.join(p, "_apos")
        if size < max_loop:
            loop = loop.where(~F.col("_end_is_a"))
        part = loop.select(F.array(*[F.col(f"_s{b}") for b in reversed(range(size))]).alias("loop_seqs"), "end_seq")
        out = part if out is None else out.unionByName(part)
    return out


SEQ_OPTIONAL_SQL = f"""
WITH n AS (SELECT seq, sensor_id, lead(seq) {_W} AS nseq, lead(sensor_id) {_W} AS nid, ts, arrived_at
           FROM sensor_readings),
a AS (SELECT seq, nseq, nid, row_number() OVER (ORDER BY ts, arrived_at, seq) AS p FROM n
      WHERE sensor_id = 'sensor_1')
SELECT []::BIGINT[] AS loop_seqs, seq AS b_seq FROM sensor_readings WHERE sensor_id = 'sensor_2'
UNION ALL
SELECT [x.seq, y.seq], y.nseq FROM a x JOIN a y ON y.p = x.p + 1 WHERE y.nid = 'sensor_2'"""


def seq_optional(spark: SparkSession, base: str) -> DataFrame:
    """Zero or two successive sensor_1 readings, then at once a sensor_2 reading."""
    alone = sensor_readings(spark, base).where(is_b()).select(
        F.array().cast("array<bigint>").alias("loop_seqs"), F.col("seq").alias("b_seq"))
    a = _a_with_next(spark, base)
    second = a.where(F.coalesce(F.col("_next._isb"), F.lit(False))).select(
        "_apos", F.col("seq").alias("_s2"), F.col("_next.seq").alias("b_seq"))
    first = a.select((F.col("_apos") + 1).alias("_apos"), F.col("seq").alias("_s1"))
    pairs = second.join(first, "_apos").select(F.array("_s1", "_s2").alias("loop_seqs"), "b_seq")
    return alone.unionByName(pairs)


SEQ_GROUP_SQL = _NEXT_CTE + """,
p AS (SELECT seq, nseq, row_number() OVER (ORDER BY ts, arrived_at, seq) AS k FROM n
      WHERE sensor_id = 'sensor_1' AND nid = 'sensor_2')
SELECT x.seq AS a1_seq, x.nseq AS b1_seq, y.seq AS a2_seq, y.nseq AS b2_seq FROM p x JOIN p y ON y.k = x.k + 1"""


def seq_group(spark: SparkSession, base: str) -> DataFrame:
    """The pair 'sensor_1 then at once sensor_2', twice in succession (pairs numbered in order)."""
    m = seqs.next_is(sensor_readings(spark, base), NO_KEY, ORDER, "seq", is_a(), is_b(), ["seq"])
    pairs = sequence_scan(m.select(*ORDER, F.col("_next.seq").alias("_b")), NO_KEY, ORDER, [], position="_k")
    x = pairs.select("_k", F.col("seq").alias("a1_seq"), F.col("_b").alias("b1_seq"))
    y = pairs.select((F.col("_k") - 1).alias("_k"), F.col("seq").alias("a2_seq"), F.col("_b").alias("b2_seq"))
    return x.join(y, "_k").select("a1_seq", "b1_seq", "a2_seq", "b2_seq")


def seq_one_or_more(spark: SparkSession, base: str, within_s: float) -> DataFrame:
    """Every stretch of one or more successive sensor_1 readings spanning under ``within_s``."""
    r = seqs.stretches_within(sensor_readings(spark, base), NO_KEY, ORDER, is_a(), ["seq"], "ts", within_s, 1)
    return r.select(F.transform("_run", lambda e: e["seq"]).alias("seqs"))


def seq_times_or_more(spark: SparkSession, base: str, within_s: float) -> DataFrame:
    """Every stretch of two or more successive sensor_1 readings spanning under ``within_s``."""
    r = seqs.stretches_within(sensor_readings(spark, base), NO_KEY, ORDER, is_a(), ["seq"], "ts", within_s, 2)
    return r.select(F.transform("_run", lambda e: e["seq"]).alias("seqs"))


def seq_combinations(spark: SparkSession, base: str, within_s: float) -> DataFrame:
    """Any two sensor_1 readings in order (skipping allowed), less than ``within_s`` apart."""
    p = seqs.pairs_within(sensor_readings(spark, base), NO_KEY, ORDER, is_a(), is_a(), "ts", within_s,
                          ["seq"], ["seq"])
    return p.select(F.col("_a.seq").alias("first_seq"), F.col("_b.seq").alias("second_seq"))


def seq_followed_by_any(spark: SparkSession, base: str, within_s: float) -> DataFrame:
    """Each sensor_1 reading with every later sensor_2 reading less than ``within_s`` later."""
    p = seqs.pairs_within(sensor_readings(spark, base), NO_KEY, ORDER, is_a(), is_b(), "ts", within_s,
                          ["seq"], ["seq"])
    return p.select(F.col("_a.seq").alias("a_seq"), F.col("_b.seq").alias("b_seq"))


# --- complete results as ranges ---------------------------------------------
#
# Every stretch, or every pair, is quadratic in the number of readings. One row
# for each reading says the same: the partners of a reading follow each other in
# the sequence, so the positions of the first and the last are enough. Every
# position in a range is that of a row of the result; a reading without partners
# has no range.

_RANGES_CTE = """
WITH a AS (SELECT seq, row_number() OVER (ORDER BY ts, arrived_at, seq) AS pos, count(*) OVER () AS n
           FROM sensor_readings WHERE sensor_id = 'sensor_1')"""
STRETCH_RANGES_SQL = _RANGES_CTE + " SELECT seq, pos, pos AS from_pos, n AS to_pos FROM a"
LATER_RANGES_SQL = _RANGES_CTE + " SELECT seq, pos, CASE WHEN pos < n THEN pos + 1 END AS from_pos, CASE WHEN pos < n THEN n END AS to_pos FROM a"


def _ranges(spark: SparkSession, base: str, first: int) -> DataFrame:
    rows = sensor_readings(spark, base).where(is_a()).select(*ORDER)
    numbered = sequence_scan(rows, NO_KEY, ORDER, [], position="pos")
    start, end = F.col("pos") + first, F.lit(rows.count()).cast("long")
    return numbered.select("seq", "pos", F.when(start <= end, start).alias("from_pos"), F.when(start <= end, end).alias("to_pos"))


def stretch_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Every stretch of successive sensor_1 readings: those that open at ``pos`` close anywhere in ``from_pos .. to_pos``."""
    return _ranges(spark, base, 0)


def later_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor_1 reading at ``pos`` with all later ones, at ``from_pos .. to_pos``.

    These are all pairs of readings in order, and also the ends of all stretches of two or more.
    """
    return _ranges(spark, base, 1)


FOLLOWER_RANGES_SQL = """
WITH m AS (SELECT seq, sensor_id, count(*) FILTER (sensor_id = 'sensor_2') OVER (ORDER BY ts, arrived_at, seq) AS seen,
                  count(*) FILTER (sensor_id = 'sensor_2') OVER () AS n FROM sensor_readings WHERE sensor_id IN ('sensor_1', 'sensor_2'))
SELECT seq, sensor_id, CASE WHEN sensor_id = 'sensor_2' THEN seen END AS pos,
       CASE WHEN sensor_id = 'sensor_1' AND seen < n THEN seen + 1 END AS from_pos, CASE WHEN sensor_id = 'sensor_1' AND seen < n THEN n END AS to_pos
FROM m"""


def follower_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor_1 reading with every later sensor_2 reading.

    sensor_2's readings have their position among themselves in ``pos``; a
    sensor_1 reading has the positions of its partners in ``from_pos .. to_pos``.
    """
    rows = sensor_readings(spark, base).where(is_a() | is_b()).select(*ORDER, "sensor_id", is_b().alias("b"))
    seen = sequence_scan(rows, NO_KEY, ORDER, [Scan("seen", "count", F.when(F.col("b"), 1))], position=None)
    last = F.lit(rows.where("b").count()).cast("long")
    followed = ~F.col("b") & (F.col("seen") < last)
    return seen.select("seq", "sensor_id", F.when(F.col("b"), F.col("seen")).alias("pos"), F.when(followed, F.col("seen") + 1).alias("from_pos"),
                       F.when(followed, last).alias("to_pos"))
