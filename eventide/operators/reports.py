"""Counting reports: words, page views, visitors, marketing and ad clicks.

All counts are ``groupBy(...).agg(count)``: Spark aggregates partially inside
each task before the shuffle, so a hot word, channel or province costs one
partial row per task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import comma_space_tokens, space_words
from eventide.operators.ordered import Scan, sequence_scan

PAGE_VIEW = "pv"


def word_occurrences(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: the kept columns, ``pos`` (1-based) and ``word``."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(space_words(line_col)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often each space-separated word occurs: ``word, cnt``."""
    return (lines.select(F.explode(space_words(line_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_count_running(lines: DataFrame, line_order: list[str], id_col: str = "line_id",
                       line_col: str = "line") -> DataFrame:
    """After each word occurrence, that word's count so far in arrival order.

    ``line_order`` orders the lines and must end in a unique column; words of
    one line follow in position order. The count is the occurrence's position in
    its word's sequence, computed with the skew-safe ordered scan, so a very
    frequent word is split over many tasks.
    """
    keep = list(dict.fromkeys([*line_order, id_col]))
    occ = word_occurrences(lines, line_col, keep=keep)
    scanned = sequence_scan(occ, ["word"], [*line_order, "pos"], [], position="cnt")
    return scanned.select(id_col, "pos", "word", "cnt")


def tokens(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per comma- or space-separated token: ``id, pos, token``."""
    return (lines.select(id_col, F.posexplode(comma_space_tokens(line_col)).alias("pos", "token"))
            .withColumn("pos", (F.col("pos") + 1).cast("int"))
            .select(id_col, "pos", "token"))


def is_page_view(behavior: Column | str = "behavior") -> Column:
    """Exactly ``pv``; a plain equality, so the filter is pushed into the Parquet scan
    (a null behaviour compares to null, which a filter drops)."""
    b = F.col(behavior) if isinstance(behavior, str) else behavior
    return b == PAGE_VIEW


def page_views(behavior: DataFrame) -> DataFrame:
    """Number of rows whose behaviour is exactly ``pv``: one row, ``pv``."""
    return behavior.where(is_page_view()).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(behavior: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Exact number of distinct users with a page view: one row, ``uv``."""
    return behavior.where(is_page_view()).agg(F.count_distinct(user_col).alias("uv"))


def unique_visitors_approx(behavior: DataFrame, user_col: str = "user_id",
                           relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-viewing users: one row, ``uv_estimate``.

    With the default relative standard deviation of 1% the estimate stays well
    inside 5% of the exact count. Sketches merge across tasks, so the estimate
    does not depend on partitioning or order, and duplicates never raise it.
    """
    return behavior.where(is_page_view()).agg(
        F.approx_count_distinct(user_col, rsd=relative_sd).cast("double").alias("uv_estimate"))


def _hour_window(ts_seconds: str) -> Column:
    return F.window(F.timestamp_seconds(F.col(ts_seconds)), "1 hour")


def hourly_page_views(behavior: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Page views per one-hour event-time window aligned to the epoch."""
    return (behavior.where(is_page_view()).groupBy(_hour_window(ts_col).alias("w"))
            .agg(F.count(F.lit(1)).alias("pv"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv"))


def hourly_unique_visitors(behavior: DataFrame, ts_col: str = "ts", user_col: str = "user_id") -> DataFrame:
    """Distinct page-viewing users per one-hour event-time window."""
    return (behavior.where(is_page_view()).groupBy(_hour_window(ts_col).alias("w"))
            .agg(F.count_distinct(user_col).alias("uv"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv"))


def running_distinct_users(behavior: DataFrame, ts_col: str = "ts", user_col: str = "user_id") -> DataFrame:
    """Running exact count of distinct page-viewing users, one row per distinct time.

    A user first counts at their earliest view, so the job finds each user's
    first view (a partial aggregate, safe for very active users), counts new
    users per time, and runs a global prefix sum over the distinct times with
    the chunked scan; no step funnels all rows through one task.
    """
    views = behavior.where(is_page_view())
    times = views.groupBy(ts_col).agg(F.lit(0).alias("_z"))
    firsts = (views.groupBy(user_col).agg(F.min(ts_col).alias(ts_col))
              .groupBy(ts_col).agg(F.count(F.lit(1)).alias("new_users")))
    per_time = times.join(firsts, ts_col, "left").select(
        ts_col, F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"))
    scanned = sequence_scan(per_time, [], [ts_col], [Scan("uv", "sum", F.col("new_users"))], position=None)
    return scanned.select(ts_col, F.col("uv").cast("bigint").alias("uv"))


def count_by(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Rows per distinct key combination, nulls forming their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_per_group(counts: DataFrame, group: str, item: str, measure: str, n: int = 2) -> DataFrame:
    """The ``n`` highest-``measure`` items per group, ties to the smaller item.

    Spark plans ``row_number() <= n`` as a group limit that trims each task's
    rows before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(group, F.col("rank").cast("int").alias("rank"), item, measure))
