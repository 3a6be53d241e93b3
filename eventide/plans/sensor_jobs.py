"""Jobs over the water-sensor readings table.

Every function takes a SparkSession and the folder holding the tables and
returns a DataFrame. ``*_SQL`` constants state the same result in plain SQL
over the tables (used as an independent check in the test suite).

Arrival order is ``(arrived_at, seq)``; event-time order is
``(ts, arrived_at, seq)``. Sensor ids are compared exactly as stored.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import from_epoch_seconds
from eventide.operators import alerts, joins, lateness, running, windows
from eventide.session import scratch_path
from eventide.sinks.writers import write_outputs
from eventide.sources.tables import rule_changes, sensor_readings

ARRIVAL = ["arrived_at", "seq"]
EVENT_ORDER = ["ts", "arrived_at", "seq"]
KEY = ["sensor_id"]
READING_COLS = ["seq", "sensor_id", "ts", "vc", "arrived_at"]
MICROS = 1_000_000


def _with_level(spark: SparkSession, base: str) -> DataFrame:
    return sensor_readings(spark, base).where(F.col("vc").isNotNull())


# --- row-level -------------------------------------------------------------

FILTER_ROWS_SQL = "SELECT * FROM sensor_readings WHERE vc IS NOT NULL AND vc % 2 <> 0"


def filter_rows(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose level is odd (negative error codes included)."""
    return sensor_readings(spark, base).where(F.col("vc").isNotNull() & (F.col("vc") % 2 != 0))


DERIVE_COLUMNS_SQL = """
SELECT seq, sensor_id || 'process' AS sensor_id,
       ts + CAST(floor(epoch_us(arrived_at) / 1000) AS BIGINT) AS ts, vc + 1000 AS vc
FROM sensor_readings"""


def derive_columns(spark: SparkSession, base: str) -> DataFrame:
    """Suffix the id with 'process', add the arrival clock (epoch ms) to ts, add 1000 to the level.

    The clock is taken from the row's own arrival time, which keeps the job
    replayable instead of depending on when it runs.
    """
    r = sensor_readings(spark, base)
    return r.select("seq", F.concat(F.col("sensor_id"), F.lit("process")).alias("sensor_id"),
                    (F.col("ts") + F.unix_millis("arrived_at")).alias("ts"),
                    (F.col("vc") + 1000).alias("vc"))


ROUTE_BY_THRESHOLD_SQL = """
SELECT seq, sensor_id, vc, CASE WHEN vc <= 5 THEN 'main' ELSE 'side' END AS output
FROM sensor_readings"""


def route_by_threshold(spark: SparkSession, base: str, limit: int = 5) -> DataFrame:
    """Tag each reading 'main' (level at most ``limit``) or 'side' (higher, or no level)."""
    r = sensor_readings(spark, base)
    out = F.when(F.col("vc") <= limit, F.lit("main")).otherwise(F.lit("side"))
    return r.select("seq", "sensor_id", "vc", out.alias("output"))


def write_routed(routed: DataFrame, path: str) -> None:
    """Write each output to its own folder (``output=main`` / ``output=side``) in one pass."""
    routed.write.partitionBy("output").parquet(path)


EVENT_TIME_COLUMN_SQL = "SELECT *, to_timestamp(ts) AS event_time FROM sensor_readings"


def event_time_column(spark: SparkSession, base: str, delay: str = "5 seconds") -> DataFrame:
    """Declare the event time (``ts`` seconds as a UTC timestamp) with a watermark.

    On a batch read the watermark drops nothing; on a stream it bounds the
    state of later windowed operators.
    """
    r = sensor_readings(spark, base).withColumn("event_time", from_epoch_seconds("ts"))
    return r.withWatermark("event_time", delay)


def processing_time_column(spark: SparkSession, base: str) -> DataFrame:
    """Add the wall clock at processing time as ``proc_time``."""
    return sensor_readings(spark, base).withColumn("proc_time", F.current_timestamp())


SEQ_CONDITIONS_SQL = """
SELECT seq, sensor_id, vc FROM sensor_readings
WHERE (sensor_id = 'sensor_1' AND vc > 20) OR vc < 50"""


def seq_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Single-step pattern with combined conditions: (sensor_1 and level > 20) or level < 50."""
    r = sensor_readings(spark, base)
    cond = ((F.col("sensor_id") == "sensor_1") & (F.col("vc") > 20)) | (F.col("vc") < 50)
    return r.where(cond).select("seq", "sensor_id", "vc")


# --- grouped ---------------------------------------------------------------

GROUP_SUM_SQL = "SELECT sensor_id, CAST(SUM(vc) AS BIGINT) AS vc_sum FROM sensor_readings GROUP BY sensor_id"


def group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Total level per sensor (null if a sensor has no level at all)."""
    return sensor_readings(spark, base).groupBy("sensor_id").agg(
        F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))


TOP_N_RANKED_SQL = """
SELECT sensor_id, CAST(rn AS VARCHAR) AS rank, vc FROM (
  SELECT sensor_id, vc, row_number() OVER (PARTITION BY sensor_id ORDER BY vc DESC) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rn <= 2"""


def top_n_ranked(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The ``n`` largest levels per sensor as ranked rows (rank as a string).

    ``max_by``-free formulation: ``row_number() <= n`` is planned as a group
    limit, which keeps only ``n`` rows per sensor in each task before the
    shuffle, so a hot sensor costs ``n`` rows per task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("sensor_id").orderBy(F.col("vc").desc())
    return (_with_level(spark, base).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select("sensor_id", F.col("_rn").cast("string").alias("rank"), "vc"))


DEDUP_FIRST_SQL = """
SELECT seq, sensor_id, ts, vc, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, vc ORDER BY arrived_at, seq) AS rn
  FROM sensor_readings) WHERE rn = 1"""


def dedup_first(spark: SparkSession, base: str) -> DataFrame:
    """The first reading (arrival order) of every (sensor, level) pair; no expiry."""
    return running.first_per_group(sensor_readings(spark, base), ["sensor_id", "vc"], ARRIVAL)


TIMER_EVENT_TIME_SQL = "SELECT DISTINCT sensor_id, ts + 5 AS fire_ts FROM sensor_readings"


def timer_event_time(spark: SparkSession, base: str, delay_s: int = 5) -> DataFrame:
    """Event-time timers at ts + 5 s, one per (sensor, time); all fire by end of input."""
    return alerts.distinct_timers(sensor_readings(spark, base), KEY, F.col("ts") + delay_s, "fire_ts")


TIMER_PROCESSING_TIME_SQL = """
SELECT DISTINCT sensor_id, arrived_at + INTERVAL 5 SECOND AS fire_at FROM sensor_readings"""


def timer_processing_time(spark: SparkSession, base: str, delay_s: int = 5) -> DataFrame:
    """Processing-time timers 5 s after arrival, one per (sensor, time)."""
    fire = F.col("arrived_at") + F.expr(f"INTERVAL {delay_s} SECONDS")
    return alerts.distinct_timers(sensor_readings(spark, base), KEY, fire, "fire_at")


# --- running, in arrival order --------------------------------------------

RUNNING_SUM_SQL = """
SELECT seq, sensor_id, vc, CAST(SUM(vc) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq
       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total FROM sensor_readings"""


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the sum of levels so far, one row per reading."""
    s = running.running_sum(sensor_readings(spark, base).drop("ts"), KEY, ARRIVAL, "vc", "total")
    return s.select("seq", "sensor_id", "vc", "total")


RUNNING_AVG_SQL = """
SELECT seq, sensor_id, AVG(vc::DOUBLE) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq
       ROWS UNBOUNDED PRECEDING) AS avg_vc FROM sensor_readings WHERE vc IS NOT NULL"""


def running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the mean level so far as a double."""
    return running.running_avg(_with_level(spark, base).drop("ts"), KEY, ARRIVAL, "vc").select("seq", "sensor_id", "avg_vc")


RUNNING_MAX_SQL = """
SELECT seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS ts,
       MAX(vc) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS max_vc
FROM sensor_readings WHERE vc IS NOT NULL"""


def running_max(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the largest level so far; ts stays the sensor's first reading's."""
    s = running.running_max(_with_level(spark, base), KEY, ARRIVAL, "vc", ["ts"], "max_vc")
    return s.select("seq", "sensor_id", F.col("first_ts").alias("ts"), "max_vc")


RUNNING_MAX_BY_SQL = """
SELECT seq, sensor_id, m.seq AS max_seq, m.ts AS max_ts, m.vc AS max_vc FROM (
  SELECT seq, sensor_id, arg_max({'seq': seq, 'ts': ts, 'vc': vc},
         (vc::BIGINT, -epoch_us(arrived_at), -seq)) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq
         ROWS UNBOUNDED PRECEDING) AS m
  FROM sensor_readings WHERE vc IS NOT NULL)"""


def running_max_by(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, after each reading, the reading holding the largest level so far (earliest on ties)."""
    s = running.running_max_by(_with_level(spark, base), KEY, ARRIVAL, "vc", ["seq", "ts", "vc"])
    return s.select("seq", "sensor_id", "max_seq", "max_ts", "max_vc")


RUNNING_REDUCE_SQL = """
SELECT seq, sensor_id, ts, MAX(vc) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq
       ROWS UNBOUNDED PRECEDING) AS vc FROM sensor_readings WHERE vc IS NOT NULL"""


def running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise fold per sensor: the newest reading's ts with the largest level so far."""
    s = running.running_max(_with_level(spark, base), KEY, ARRIVAL, "vc", [], "max_vc")
    return s.select("seq", "sensor_id", "ts", F.col("max_vc").alias("vc"))


AGGREGATE_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, sensor_id, vc,
         SUM(vc) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS s,
         row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, 1 AS change_no, true AS is_add, sensor_id, CAST(s AS BIGINT) AS vc_sum FROM r WHERE rn = 1
UNION ALL
SELECT seq, 1, false, sensor_id, CAST(s - vc AS BIGINT) FROM r WHERE rn > 1
UNION ALL
SELECT seq, 2, true, sensor_id, CAST(s AS BIGINT) FROM r WHERE rn > 1"""


def aggregate_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The running level sum as retract/add pairs (a key's first row only adds)."""
    s = running.running_changelog(_with_level(spark, base), KEY, ARRIVAL, "vc", "vc_sum")
    return s.select("seq", F.col("change_no").cast("int").alias("change_no"), "is_add", "sensor_id", "vc_sum")


JUMP_ALERT_SQL = """
SELECT seq, sensor_id, ts, vc, prev_vc FROM (
  SELECT seq, sensor_id, ts, vc,
         COALESCE(lag(vc) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq), 0) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE abs(vc::BIGINT - prev_vc) > 10"""


def jump_alert(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than ``limit``.

    A sensor's first reading is compared with 0.
    """
    s = running.jump_alerts(_with_level(spark, base), KEY, ARRIVAL, "vc", limit, 0)
    return s.select("seq", "sensor_id", "ts", "vc", "prev_vc")


RUNNING_TOP_N_SQL = """
SELECT seq, sensor_id, list_slice(list_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq
       ROWS UNBOUNDED PRECEDING), 'DESC'), 1, 3) AS top3
FROM sensor_readings WHERE vc IS NOT NULL"""


def running_top_n(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per sensor, after each reading, its three largest levels so far, descending."""
    s = running.running_top_n(_with_level(spark, base), KEY, ARRIVAL, "vc", n, "top3")
    return s.select("seq", "sensor_id", "top3")


COUNT_TUMBLE_SQL = """
SELECT seq, sensor_id, group_no, vc FROM (
  SELECT seq, sensor_id, vc,
         (row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) - 1) // 5 + 1 AS group_no,
         count(*) OVER (PARTITION BY sensor_id) AS total
  FROM sensor_readings) WHERE group_no <= total // 5"""


def count_tumble(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Each sensor's readings in full groups of five, in arrival order."""
    s = running.count_groups(sensor_readings(spark, base), KEY, ARRIVAL, size)
    return s.select("seq", "sensor_id", "group_no", "vc")


COUNT_SLIDE_PARTIAL_SQL = """
SELECT sensor_id, row_no, vc_sum FROM (
  SELECT sensor_id, row_number() OVER w AS row_no,
         CAST(SUM(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, seq)) WHERE row_no % 2 = 0"""


def count_slide_partial(spark: SparkSession, base: str) -> DataFrame:
    """On every 2nd reading of a sensor, the sum of its last five (or fewer) levels."""
    return running.count_slide_sums(_with_level(spark, base), KEY, ARRIVAL, "vc", 5, 2, partial=True)


COUNT_SLIDE_FULL_SQL = """
SELECT sensor_id, row_no, vc_sum FROM (
  SELECT sensor_id, row_number() OVER w AS row_no,
         CAST(SUM(vc) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, seq)) WHERE row_no % 2 = 0 AND row_no >= 4"""


def count_slide_full(spark: SparkSession, base: str) -> DataFrame:
    """Sum of each sensor's last four levels, every two readings, full windows only."""
    return running.count_slide_sums(_with_level(spark, base), KEY, ARRIVAL, "vc", 4, 2, partial=False)


# --- OVER frames by event time --------------------------------------------

OVER_UNBOUNDED_SQL = """
SELECT seq, sensor_id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY sensor_id ORDER BY ts
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM sensor_readings"""


def over_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative level sum per sensor by event time; equal times share a result."""
    r = sensor_readings(spark, base)
    return windows.range_frame_totals(r, KEY, "ts", "vc", None).select("seq", "sensor_id", "ts", "vc", "total")


OVER_NAMED_WINDOW_SQL = """
SELECT seq, sensor_id, ts, vc, CAST(SUM(vc) OVER w AS BIGINT) AS total, COUNT(vc) OVER w AS cnt
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def over_named_window(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative sum and count of levels per sensor over one shared event-time frame."""
    r = sensor_readings(spark, base)
    return windows.range_frame_totals(r, KEY, "ts", "vc", None).select(
        "seq", "sensor_id", "ts", "vc", "total", "cnt")


OVER_ROWS_SQL = """
SELECT seq, sensor_id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY sensor_id ORDER BY ts, arrived_at, seq
       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM sensor_readings"""


def over_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the level of the current reading plus the two before it in event-time order."""
    r = sensor_readings(spark, base)
    return windows.rows_frame_totals(r, KEY, EVENT_ORDER, "vc", 2).select("seq", "sensor_id", "ts", "vc", "total")


OVER_RANGE_SQL = """
SELECT seq, sensor_id, ts, vc, CAST(SUM(vc) OVER (PARTITION BY sensor_id ORDER BY ts
       RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM sensor_readings"""


def over_range(spark: SparkSession, base: str, seconds: int = 2) -> DataFrame:
    """Per sensor, the level sum over readings in ``[t - 2 s, t]`` of event time."""
    r = sensor_readings(spark, base)
    return windows.range_frame_totals(r, KEY, "ts", "vc", seconds).select("seq", "sensor_id", "ts", "vc", "total")


# --- event-time windows ----------------------------------------------------

def _event_time(spark: SparkSession, base: str) -> DataFrame:
    return sensor_readings(spark, base).withColumn("_t", from_epoch_seconds("ts"))


def _window_sql(size: int, slide: int, measure: str) -> str:
    return f"""
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + {size}) AS window_end, {measure}
FROM (SELECT sensor_id, vc, ts - (ts % {slide}) - k * {slide} AS ws
      FROM sensor_readings, range(0, {size // slide}) AS r(k))
GROUP BY sensor_id, ws"""


TUMBLE_COUNT_SQL = _window_sql(5, 5, "COUNT(*) AS cnt")
SLIDE_COUNT_SQL = _window_sql(6, 2, "COUNT(*) AS cnt")
TUMBLE_SUM_SQL = _window_sql(5, 5, "CAST(SUM(vc) AS BIGINT) AS vc_sum")
SLIDE_SUM_SQL = _window_sql(4, 2, "CAST(SUM(vc) AS BIGINT) AS vc_sum")


def tumble_count(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor per 5 s event-time window, with its bounds."""
    return windows.time_window_agg(_event_time(spark, base), KEY, F.col("_t"), 5, None,
                                   {"cnt": F.count(F.lit(1))})


def slide_count(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor per 6 s window sliding by 2 s."""
    return windows.time_window_agg(_event_time(spark, base), KEY, F.col("_t"), 6, 2,
                                   {"cnt": F.count(F.lit(1))})


def tumble_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per 5 s event-time window."""
    return windows.time_window_agg(_event_time(spark, base), KEY, F.col("_t"), 5, None,
                                   {"vc_sum": F.sum(F.col("vc").cast("bigint"))})


def slide_sum(spark: SparkSession, base: str) -> DataFrame:
    """Level sum per sensor per 4 s window sliding by 2 s."""
    return windows.time_window_agg(_event_time(spark, base), KEY, F.col("_t"), 4, 2,
                                   {"vc_sum": F.sum(F.col("vc").cast("bigint"))})


def _session_sql(gap: int, measure: str) -> str:
    return f"""
WITH d AS (SELECT sensor_id, ts, vc,
             CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) <= {gap} THEN 0 ELSE 1 END AS brk
           FROM sensor_readings),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY sensor_id ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM d)
SELECT sensor_id, to_timestamp(MIN(ts)) AS session_start, to_timestamp(MAX(ts) + {gap}) AS session_end,
       {measure} FROM s GROUP BY sensor_id, sid"""


SESSION_COUNT_SQL = _session_sql(5, "COUNT(*) AS cnt")
SESSION_SUM_SQL = _session_sql(2, "CAST(SUM(vc) AS BIGINT) AS vc_sum")


def session_count(spark: SparkSession, base: str, gap_s: int = 5) -> DataFrame:
    """Readings per sensor session; a session closes after 5 s of event-time silence."""
    r = sensor_readings(spark, base)
    start = F.col("ts") * MICROS
    return windows.merge_sessions(r, KEY, start, start + gap_s * MICROS, {"_n": F.count(F.lit(1))},
                                  {"cnt": F.sum("_n")})


def session_sum(spark: SparkSession, base: str, gap_s: int = 2) -> DataFrame:
    """Level sum per sensor session with a 2 s event-time gap."""
    r = sensor_readings(spark, base)
    start = F.col("ts") * MICROS
    return windows.merge_sessions(r, KEY, start, start + gap_s * MICROS,
                                  {"_s": F.sum(F.col("vc").cast("bigint"))}, {"vc_sum": F.sum("_s")})


SESSION_MEMBERS_SQL = """
WITH d AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS brk
           FROM sensor_readings),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY sensor_id ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM d)
SELECT seq, sensor_id, ts, to_timestamp(MIN(ts) OVER p) AS session_start,
       to_timestamp(MAX(ts) OVER p + 5) AS session_end
FROM s WINDOW p AS (PARTITION BY sensor_id, sid)"""


def session_members(spark: SparkSession, base: str, gap_s: int = 5) -> DataFrame:
    """Every reading with the start and end of its 5 s-gap session."""
    r = sensor_readings(spark, base)
    s = windows.session_assignment(r, KEY, F.col("ts") * MICROS, gap_s * MICROS)
    return s.select("seq", "sensor_id", "ts", "session_start", "session_end")


SESSION_DYNAMIC_GAP_SQL = """
WITH r AS (SELECT sensor_id, vc, ts * 1000000 AS s, ts * 1000000 + vc * 100000 AS e
           FROM sensor_readings WHERE vc IS NOT NULL AND vc > 0),
m AS (SELECT *, MAX(e) OVER (PARTITION BY sensor_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS pe FROM r),
b AS (SELECT *, CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END AS brk FROM m),
g AS (SELECT *, SUM(brk) OVER (PARTITION BY sensor_id ORDER BY s, brk DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM b)
SELECT sensor_id, make_timestamp(MIN(s)) AS session_start, make_timestamp(MAX(e)) AS session_end,
       CAST(SUM(vc) AS BIGINT) AS vc_sum FROM g GROUP BY sensor_id, sid"""


def session_dynamic_gap(spark: SparkSession, base: str) -> DataFrame:
    """Sessions where each reading sets its own gap: a tenth of its level, in seconds."""
    r = sensor_readings(spark, base).where(F.col("vc").isNotNull() & (F.col("vc") > 0))
    start = F.col("ts") * MICROS
    end = start + F.col("vc").cast("bigint") * (MICROS // 10)
    return windows.merge_sessions(r, KEY, start, end, {"_s": F.sum(F.col("vc").cast("bigint"))},
                                  {"vc_sum": F.sum("_s")})


# --- lateness --------------------------------------------------------------

def _earlier_max_sql() -> str:
    return """
WITH m AS (SELECT *, MAX(ts) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
                  ts - (ts % 5) AS ws FROM sensor_readings),
c AS (SELECT *, CASE WHEN m IS NULL OR m - 2 < ws + 5 THEN 'on_time'
                     WHEN m - 2 < ws + 8 THEN 'accepted' ELSE 'too_late' END AS lateness FROM m)"""


LATENESS_AUDIT_SQL = """
WITH m AS (SELECT *, MAX(ts) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sensor_readings)
SELECT seq, sensor_id, ts, m * 1000 - 2000 - 1 AS watermark_ms, m * 1000 - 2000 - 1 - ts * 1000 AS lag_ms,
       ts * 1000 <= m * 1000 - 2000 - 1 AS behind FROM m"""


def lateness_audit(spark: SparkSession, base: str, delay_ms: int = 2000) -> DataFrame:
    """The watermark each reading met on arrival and whether it was behind."""
    a = lateness.lateness_audit(sensor_readings(spark, base), ARRIVAL, "ts", delay_ms)
    return a.select("seq", "sensor_id", "ts", "watermark_ms", "lag_ms", "behind")


LATE_ROWS_OUTPUT_SQL = _earlier_max_sql() + """
SELECT seq, sensor_id, ts, vc, to_timestamp(ws) AS window_start FROM c WHERE lateness = 'too_late'"""

WINDOWED_COUNT_LATE_DATA_SQL = _earlier_max_sql() + """
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, COUNT(*) AS cnt
FROM c WHERE lateness <> 'too_late' GROUP BY sensor_id, ws"""


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return lateness.classify_lateness(sensor_readings(spark, base), ARRIVAL, "ts", 5, 2, 3)


def late_rows_output(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrived too late for their 5 s window (2 s delay, 3 s lateness)."""
    late = lateness.too_late_rows(_classified(spark, base))
    return late.select("seq", "sensor_id", "ts", "vc", F.timestamp_seconds("window_start_s").alias("window_start"))


def late_data_outputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Both outputs of the late-data job: on-time window counts and too-late rows."""
    c = _classified(spark, base)
    late = lateness.too_late_rows(c).select("seq", "sensor_id", "ts", "vc",
                                            F.timestamp_seconds("window_start_s").alias("window_start"))
    return lateness.windowed_counts(c, KEY), late


def windowed_count_late_data(spark: SparkSession, base: str) -> DataFrame:
    """Final readings per sensor and 5 s window, corrected by accepted late rows."""
    return lateness.windowed_counts(_classified(spark, base), KEY)


def allowed_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Every emission of the 5 s window counts: first firing, then one per accepted late reading."""
    e = lateness.window_emissions(_classified(spark, base), KEY, ARRIVAL, "seq", "ts", 5, 2)
    return e.select("sensor_id", "window_start", "emit_no", "cnt", F.col("trigger").alias("trigger_seq"))


# --- alerts and rules ------------------------------------------------------

def sustained_rise_alert(spark: SparkSession, base: str, delay_s: float = 5.0) -> DataFrame:
    """Alerts when a sensor's level rises and no equal or lower reading arrives within 5 s."""
    a = alerts.sustained_rise_alerts(sensor_readings(spark, base), KEY, ARRIVAL, "vc", "arrived_at", "seq",
                                     delay_s)
    return a.select("sensor_id", "armed_seq", "fire_at")


def sustained_rise_outputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Main output (every reading, unchanged) and the alerts as the second output."""
    return sensor_readings(spark, base), sustained_rise_alert(spark, base)


APPLY_LATEST_RULE_SQL = """
SELECT s.seq, s.sensor_id, r.value AS rule_value,
       CASE r.value WHEN '1' THEN 'branch_1' WHEN '2' THEN 'branch_2' ELSE 'other' END AS branch
FROM sensor_readings s ASOF LEFT JOIN rule_changes r ON s.arrived_at >= r.arrived_at"""


def apply_latest_rule(spark: SparkSession, base: str) -> DataFrame:
    """Each reading takes branch 1, 2 or other from the latest control value before it."""
    r = joins.latest_rule(sensor_readings(spark, base), rule_changes(spark, base), "arrived_at",
                          ["arrived_at", "seq"], ["seq"], "value")
    return r.select("seq", "sensor_id", "rule_value", joins.rule_branch(F.col("rule_value")).alias("branch"))


# --- lateral and SQL -------------------------------------------------------

LATERAL_INNER_SQL = """
SELECT seq, sensor_id, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT seq, sensor_id, generate_subscripts(p, 1) AS pos, unnest(p) AS word FROM (
    SELECT seq, sensor_id, CASE WHEN regexp_replace(sensor_id, '_+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(sensor_id, '_+$', ''), '_') END AS p FROM sensor_readings))"""


def lateral_inner(spark: SparkSession, base: str) -> DataFrame:
    """Each reading joined with the pieces of its id cut at underscores."""
    return joins.lateral_split(sensor_readings(spark, base), "sensor_id", "_", False).select(
        "seq", "sensor_id", "pos", "word")


def lateral_left(spark: SparkSession, base: str) -> DataFrame:
    """As lateral_inner, keeping readings whose id yields no piece once with null word."""
    return joins.lateral_split(sensor_readings(spark, base), "sensor_id", "_", True).select(
        "seq", "sensor_id", "pos", "word")


SQL_VIEW_SQL = "SELECT * FROM sensor_readings WHERE sensor_id = 'sensor_1'"


def sql_view(spark: SparkSession, base: str, view: str = "sensor") -> DataFrame:
    """Register the readings as a view and select sensor_1's rows with SQL."""
    sensor_readings(spark, base).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE sensor_id = 'sensor_1'")


def sql_inline(spark: SparkSession, base: str) -> DataFrame:
    """Select sensor_1's rows with SQL over a DataFrame referenced inline, with no view name."""
    return spark.sql("SELECT * FROM {readings} WHERE sensor_id = 'sensor_1'", readings=sensor_readings(spark, base))


def catalog_table_query(spark: SparkSession, base: str, catalog: str = "spark_catalog",
                        database: str | None = None, table: str = "sensor") -> DataFrame:
    """Save the readings as a catalog table, select catalog and database, read it by bare name.

    Without ``database`` a new database is created for the run, so no existing
    table is ever replaced.
    """
    import uuid

    database = database or f"sensors_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog}.{database}")
    sensor_readings(spark, base).write.saveAsTable(f"{catalog}.{database}.{table}")
    # A session of its own has no view that could stand in for the table.
    reader = spark.newSession()
    reader.catalog.setCurrentCatalog(catalog)
    reader.catalog.setCurrentDatabase(database)
    return reader.table(table).select(*READING_COLS)


# --- user functions --------------------------------------------------------

UDF_SCALAR_SQL = "SELECT seq, sensor_id, CAST(length(sensor_id) AS INTEGER) AS id_len FROM sensor_readings"


@F.pandas_udf(T.IntegerType())
def id_length(ids: pd.Series) -> pd.Series:
    """Length of each id in characters (a vectorised user scalar function)."""
    return ids.str.len().astype("Int32")


def udf_scalar(spark: SparkSession, base: str, name: str = "id_len") -> DataFrame:
    """Register a scalar user function by name and call it from SQL."""
    spark.udf.register(name, id_length)
    return sensor_readings(spark, base).selectExpr("seq", "sensor_id", f"{name}(sensor_id) AS id_len")


UDAF_AVG_SQL = """
SELECT sensor_id, AVG(vc::DOUBLE) AS avg_vc FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id"""


@F.pandas_udf(T.DoubleType())
def mean_of_parts(totals: pd.Series, counts: pd.Series) -> float:
    """The mean of values of which parts are known by total and count (a user aggregate function)."""
    return float(totals.sum() / counts.sum())


def udaf_avg(spark: SparkSession, base: str, name: str = "level_mean") -> DataFrame:
    """Mean level per sensor through a user aggregate registered by name.

    A grouped pandas aggregate sees a whole group at once, so built-ins first
    reduce each sensor's readings to a total and a count for every task that
    reads some; a group then has a row for each such task, however hot a sensor is.
    """
    spark.udf.register(name, mean_of_parts)
    readings = sensor_readings(spark, base).where("vc IS NOT NULL").withColumn("task", F.spark_partition_id())
    parts = readings.groupBy("sensor_id", "task").agg(F.sum("vc").alias("total"), F.count("vc").alias("n"))
    return spark.sql(f"SELECT sensor_id, {name}(total, n) AS avg_vc FROM {{parts}} GROUP BY sensor_id", parts=parts)


# --- partitioning ----------------------------------------------------------

def partition_by_key(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """All readings of one sensor in the same of ``n`` partitions; ``part`` names it."""
    return sensor_readings(spark, base).repartition(n, "sensor_id").withColumn("part", F.spark_partition_id())


def partition_random(spark: SparkSession, base: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Each reading to a pseudo-random partition that depends only on the row and the seed.

    The partition comes from a hash of the whole row and the seed, so a rerun
    or a retried task sends every row to the same place.
    """
    r = sensor_readings(spark, base)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in r.columns])
    return r.repartition(n, h).withColumn("part", F.spark_partition_id())


def partition_even(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Spread readings evenly: round-robin when growing, merging neighbours when shrinking."""
    r = sensor_readings(spark, base)
    current = r.rdd.getNumPartitions()
    spread = r.repartition(n) if n >= current else r.coalesce(n)
    return spread.withColumn("part", F.spark_partition_id())



# --- data quality ----------------------------------------------------------

RESENT_READINGS_SQL = """
SELECT seq, sensor_id, ts, vc, first_seq FROM (
  SELECT *, first_value(seq) OVER (PARTITION BY sensor_id, ts, vc ORDER BY arrived_at, seq) AS first_seq
  FROM sensor_readings) WHERE seq <> first_seq"""


def resent_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrive again: the same (sensor, ts, level) as an earlier arrival.

    Each copy names the first arrival of its reading (``first_seq``). The first
    arrival per reading is a partial aggregate; joining it back on the reading
    lets adaptive execution split a reading with very many copies.
    """
    r = sensor_readings(spark, base).alias("r")
    firsts = (r.groupBy("sensor_id", "ts", "vc")
              .agg(F.min_by("seq", F.struct("arrived_at", "seq")).alias("first_seq")).alias("f"))
    cond = [F.col("r.sensor_id") == F.col("f.sensor_id"), F.col("r.ts") == F.col("f.ts"),
            F.col("r.vc").eqNullSafe(F.col("f.vc"))]
    return (r.join(firsts, cond).where(F.col("r.seq") != F.col("f.first_seq"))
            .select("r.seq", "r.sensor_id", "r.ts", "r.vc", "f.first_seq"))


def arrival_delay_profile(spark: SparkSession, base: str, delay_s: int = 2) -> DataFrame:
    """Per sensor, how late readings arrive: the spread of arrival minus event time.

    Reports the count, the 50th, 90th and 99th percentile and the maximum delay
    in milliseconds, the share of readings arriving before their event time, and
    the share later than ``delay_s`` (what a watermark of that delay would set
    aside). Percentiles are sketches merged across tasks (exact at this size).
    """
    r = sensor_readings(spark, base)
    d = F.unix_millis("arrived_at") - F.col("ts") * 1000
    return (r.withColumn("_d", d).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("_d", [0.5, 0.9, 0.99], 100000).alias("_q"),
                 F.max("_d").alias("max_delay_ms"),
                 F.avg((F.col("_d") < 0).cast("double")).alias("early_share"),
                 F.avg((F.col("_d") > delay_s * 1000).cast("double")).alias("late_share"))
            .select("sensor_id", "readings", F.col("_q")[0].alias("p50_delay_ms"),
                    F.col("_q")[1].alias("p90_delay_ms"), F.col("_q")[2].alias("p99_delay_ms"),
                    "max_delay_ms", "early_share", "late_share"))


SENSOR_ERROR_REPORT_SQL = """
SELECT sensor_id, COUNT(*) AS readings, COUNT(*) FILTER (WHERE vc IS NULL) AS missing_level,
       COUNT(*) FILTER (WHERE vc = -1) AS error_code, COUNT(*) FILTER (WHERE vc = 9999) AS fault_code,
       COUNT(*) FILTER (WHERE vc IS NOT NULL AND vc <> -1 AND vc <> 9999) AS usable
FROM sensor_readings GROUP BY sensor_id"""


def sensor_error_report(spark: SparkSession, base: str, error_code: int = -1, fault_code: int = 9999) -> DataFrame:
    """Per sensor id (exact), how many readings are usable, missing a level, or carry a code.

    The level ``-1`` is the sensors' error code and ``9999`` their fault code;
    ids spelled differently (case, spaces) show up as their own rows, which is
    how they are found and fixed upstream. One grouped pass with partial
    aggregation.
    """
    vc = F.col("vc")
    return sensor_readings(spark, base).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(vc.isNull(), 1)).alias("missing_level"),
        F.count(F.when(vc == error_code, 1)).alias("error_code"),
        F.count(F.when(vc == fault_code, 1)).alias("fault_code"),
        F.count(F.when(vc.isNotNull() & (vc != error_code) & (vc != fault_code), 1)).alias("usable"))


# --- clean table and jobs with two outputs ---------------------------------

CLEAN_SENSOR_READINGS_SQL = """
WITH r AS (SELECT seq, translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id,
                  ts, vc, arrived_at, vc IS NULL OR vc IN (-1, 9999) AS faulty FROM sensor_readings)
SELECT seq, sensor_id, ts, vc, CASE WHEN faulty THEN 'faulty'
       WHEN row_number() OVER (PARTITION BY faulty, sensor_id, ts, vc ORDER BY arrived_at, seq) = 1 THEN 'clean' ELSE 'resent' END AS status
FROM r"""


def clean_sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    """Give each reading one spelling of its sensor and a status, and write clean and faulty readings to tables of their own.

    Levels that are missing or an error code are ``faulty`` and go to the
    quarantine as received. Of equal readings the first to arrive is ``clean``
    and the others are ``resent``. First arrivals are a grouped minimum, so a
    reading sent very many times is reduced inside each task.
    """
    raw = sensor_readings(spark, base)
    name = F.translate(F.trim("sensor_id"), string.ascii_uppercase, string.ascii_lowercase).alias("sensor_id")
    faulty = F.col("vc").isNull() | F.col("vc").isin(-1, 9999)
    named = raw.select("seq", name, "ts", "vc", "arrived_at")
    first = named.where(~faulty).groupBy("sensor_id", "ts", "vc").agg(F.min(F.struct("arrived_at", "seq"))["seq"].alias("seq")).select(
        "seq", F.lit("clean").alias("_first"))
    status = F.when(faulty, "faulty").otherwise(F.coalesce("_first", F.lit("resent")))
    rows = named.join(first, "seq", "left").select("seq", "sensor_id", "ts", "vc", status.alias("status"))
    path = scratch_path(spark, "clean-readings")
    done = write_outputs({"all": rows, "quarantine": raw.where(faulty)}, path)["all"]
    write_outputs({"clean": done.where("status = 'clean'").drop("status")}, path)
    return done


def sustained_rise_routed(spark: SparkSession, base: str) -> DataFrame:
    """Every reading (``main``) and the rise alerts with the reading that armed each (``alert``), each written to its own folder."""
    readings, fired = sustained_rise_outputs(spark, base)
    armed = readings.join(fired.select(F.col("armed_seq").alias("seq"), "fire_at"), "seq")
    main = readings.select(F.lit("main").alias("output"), *READING_COLS, F.lit(None).cast("timestamp").alias("fire_at"))
    written = write_outputs({"main": main, "alert": armed.select(F.lit("alert").alias("output"), *READING_COLS, "fire_at")},
                            scratch_path(spark, "rise-alerts"))
    return written["main"].unionByName(written["alert"])


def late_rows_written(spark: SparkSession, base: str) -> DataFrame:
    """Write window counts to the main output and too-late readings to a second one; returns the latter."""
    counts, late = late_data_outputs(spark, base)
    return write_outputs({"main": counts, "late": late}, scratch_path(spark, "late-rows"))["late"]


def windowed_counts_written(spark: SparkSession, base: str) -> DataFrame:
    """Write window counts to the main output and too-late readings to a second one; returns the former."""
    counts, late = late_data_outputs(spark, base)
    return write_outputs({"main": counts, "late": late}, scratch_path(spark, "window-counts"))["main"]


def sustained_rise_written(spark: SparkSession, base: str) -> DataFrame:
    """Write all readings to the main output and the rise alerts to a second one; returns the alerts."""
    readings, fired = sustained_rise_outputs(spark, base)
    return write_outputs({"main": readings, "alert": fired}, scratch_path(spark, "rise-alerts"))["alert"]


def route_by_threshold_written(spark: SparkSession, base: str) -> DataFrame:
    """Write low and high readings each to their own folder, and return both as read from there."""
    path = scratch_path(spark, "routed-readings")
    routed = route_by_threshold(spark, base)
    write_routed(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)
