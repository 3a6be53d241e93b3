"""Jobs over text lines: word counts in batch, per arrival-time window and per burst.

Words are the non-empty pieces of a line cut at the space character U+0020,
exactly as written (case and Unicode form matter). ``arrived_at`` stands for the
processing-time clock, which makes the time-window jobs replayable.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_micros
from eventide.operators import reports, windows
from eventide.operators.accumulate import Accumulator, accumulate
from eventide.session import scratch_path
from eventide.sources.tables import word_lines

LINE_ORDER = ["arrived_at", "line_id"]

_WORDS_CTE = """
WITH w AS (SELECT line_id, arrived_at, unnest(string_split(line, ' ')) AS word FROM word_lines),
words AS (SELECT * FROM w WHERE word <> '')"""

WORD_COUNT_SQL = _WORDS_CTE + "\nSELECT word, COUNT(*) AS cnt FROM words GROUP BY word"


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """How often each space-separated word occurs over all lines."""
    return reports.word_count(word_lines(spark, base))


def write_word_count(counts: DataFrame, path: str) -> None:
    """Write the counts as a Parquet table."""
    counts.write.parquet(path)


def word_count_written(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Count words over the line files, write the counts as a table, and return the table read back."""
    out = path or scratch_path(spark, "word_count")
    write_word_count(word_count(spark, base), out)
    return spark.read.parquet(out)


WORD_COUNT_RUNNING_SQL = """
WITH w AS (SELECT line_id, arrived_at, unnest(string_split(line, ' ')) AS word,
                  generate_subscripts(string_split(line, ' '), 1) AS i FROM word_lines),
words AS (SELECT line_id, arrived_at, word, row_number() OVER (PARTITION BY line_id ORDER BY i) AS pos
          FROM w WHERE word <> '')
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS cnt FROM words"""


def word_count_running(spark: SparkSession, base: str) -> DataFrame:
    """After each word occurrence, that word's count so far in arrival order."""
    return reports.word_count_running(word_lines(spark, base), LINE_ORDER)


FLAT_MAP_TOKENS_SQL = """
WITH t AS (SELECT line_id, unnest(regexp_split_to_array(line, '[, ]')) AS token,
                  generate_subscripts(regexp_split_to_array(line, '[, ]'), 1) AS i FROM word_lines)
SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY i) AS INTEGER) AS pos, token
FROM t WHERE token <> ''"""


def flat_map_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per comma- or space-separated token of each line."""
    return reports.tokens(word_lines(spark, base))


def _window_sql(size: int, slide: int, with_end: bool) -> str:
    end = f"to_timestamp(ws + {size}) AS window_end, " if with_end else ""
    return _WORDS_CTE + f"""
SELECT to_timestamp(ws) AS window_start, {end}word, COUNT(*) AS cnt FROM (
  SELECT word, CAST(floor(epoch(arrived_at) / {slide}) AS BIGINT) * {slide} - k * {slide} AS ws
  FROM words, range(0, {size // slide}) AS r(k)) GROUP BY ws, word"""


TUMBLE_INGEST_TIME_SQL = _window_sql(5, 5, True)
SLIDE_INGEST_TIME_SQL = _window_sql(6, 2, True)
WINDOW_REDUCE_SQL = _window_sql(5, 5, False)
WINDOW_AGGREGATE_SQL = _window_sql(5, 5, False)
WINDOW_APPLY_SQL = _window_sql(5, 5, True)


def _occurrences(spark: SparkSession, base: str) -> DataFrame:
    return reports.word_occurrences(word_lines(spark, base), keep=["line_id", "arrived_at"])


def tumble_ingest_time(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per 5 s window of arrival time."""
    c = windows.time_window_agg(_occurrences(spark, base), ["word"], F.col("arrived_at"), 5, None,
                                {"cnt": F.count(F.lit(1))})
    return c.select("window_start", "window_end", "word", "cnt")


def slide_ingest_time(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per 6 s arrival-time window sliding by 2 s."""
    c = windows.time_window_agg(_occurrences(spark, base), ["word"], F.col("arrived_at"), 6, 2,
                                {"cnt": F.count(F.lit(1))})
    return c.select("window_start", "window_end", "word", "cnt")


def window_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per 5 s arrival window, (word, 1) pairs folded by adding counts: ``(word, cnt)`` per window.

    The fold is a built-in ``sum``, so it runs incrementally inside each task
    and only partial counts cross the shuffle.
    """
    occ = _occurrences(spark, base).withColumn("one", F.lit(1).cast("bigint"))
    c = windows.time_window_agg(occ, ["word"], F.col("arrived_at"), 5, None, {"cnt": F.sum("one")})
    return c.select("window_start", "word", "cnt")


def window_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per 5 s arrival window, counts through an accumulator (string in, bigint out).

    ``count`` starts at 0, adds 1 per occurrence and merges partial
    accumulators by addition, which is what a mergeable accumulator needs.
    """
    c = windows.time_window_agg(_occurrences(spark, base), ["word"], F.col("arrived_at"), 5, None,
                                {"cnt": F.count("word")})
    return c.select("window_start", "word", "cnt")


class WindowReport(Accumulator):
    """A user function over all occurrences of a word in a window; it may read their columns."""

    results = "cnt bigint"

    def create(self) -> int:
        return 0

    def add(self, state: int, row: dict[str, Any]) -> int:
        return state + 1

    def merge(self, state: int, later: int) -> int:
        return state + later

    def finish(self, state: int) -> list[tuple]:
        return [(state,)]


def window_apply(spark: SparkSession, base: str, function: Accumulator | None = None) -> DataFrame:
    """Per 5 s arrival window, a function over all occurrences of each word, reported with the window's bounds.

    The function sees the occurrences in order of arrival; a frequent word's are
    spread over tasks (see :mod:`eventide.operators.accumulate`).
    """
    window = F.window("arrived_at", "5 seconds")
    occurrences = _occurrences(spark, base).select("word", "line_id", "arrived_at", window.start.alias("window_start"), window.end.alias("window_end"))
    function = function or WindowReport()
    return accumulate(occurrences, ["window_start", "window_end", "word"], ["arrived_at", "line_id"], [], function)


SESSION_INGEST_TIME_SQL = _WORDS_CTE + """,
d AS (SELECT word, epoch_us(arrived_at) AS t,
             CASE WHEN epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY word ORDER BY arrived_at)
                       <= 5000000 THEN 0 ELSE 1 END AS brk FROM words),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY word ORDER BY t, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM d)
SELECT word, make_timestamp(MIN(t)) AS session_start, make_timestamp(MAX(t) + 5000000) AS session_end,
       COUNT(*) AS cnt FROM s GROUP BY word, sid"""


def session_ingest_time(spark: SparkSession, base: str, gap_s: int = 5) -> DataFrame:
    """Word counts per burst of arrivals; a word's burst closes after 5 s without it."""
    occ = _occurrences(spark, base)
    start = epoch_micros("arrived_at")
    return windows.merge_sessions(occ, ["word"], start, start + gap_s * 1_000_000,
                                  {"_n": F.count(F.lit(1))}, {"cnt": F.sum("_n")})
