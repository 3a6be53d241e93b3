"""Streaming jobs: a resumable word count and an insert-only filter query.

Both read files as they land in a folder. Progress (which files were read)
and operator state (the running counts) live in the checkpoint folder, so a
stopped job started again with the same checkpoint neither loses nor
double-counts a line, whatever the batch boundaries were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import space_words
from eventide.session import scratch_path
from eventide.sources.tables import SCHEMAS
from eventide.streaming.runner import file_stream, latest_per_key, run_available, table_stream


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Running word counts over a (streaming) DataFrame of lines: ``word, cnt``."""
    return (lines.select(F.explode(space_words(line_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def run_word_count(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                   files_per_batch: int | None = 1, timeout_s: float | None = None) -> None:
    """Process every line file currently in ``source_dir`` and stop.

    Updated counts are written per micro-batch (update mode) under
    ``sink_dir``; run it again with the same ``checkpoint`` after new files
    arrive and it continues from where it stopped.
    """
    lines = file_stream(spark, source_dir, SCHEMAS["word_lines"], "parquet",
                        max_files_per_trigger=files_per_batch)
    run_available(word_counts(lines), sink_dir, checkpoint, output_mode="update", timeout_s=timeout_s)


def current_word_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest count of every word written so far by :func:`run_word_count`."""
    return latest_per_key(spark, sink_dir, ["word"]).select("word", "cnt")


def stream_sensor_filter(spark: SparkSession, base: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Run a filter-and-project query over the readings as a stream, in append mode, and read its output.

    The output only ever receives new rows; nothing is updated or retracted.
    """
    out = scratch_path(spark, "stream_append_query")
    readings = table_stream(spark, base, "sensor_readings", SCHEMAS["sensor_readings"])
    query = readings.where(F.col("sensor_id") == sensor_id).select("seq", "sensor_id", "ts", "vc")
    run_available(query, f"{out}/rows", f"{out}/checkpoint", output_mode="append")
    return spark.read.parquet(f"{out}/rows")


def stream_window_counts(stream: DataFrame, keys: list[str], time: str, size: str, delay: str) -> DataFrame:
    """Rows per key and tumbling event-time window on a stream, with a watermark ``delay`` behind
    the largest event time seen. In append mode a window is emitted once the watermark passes
    its end; in update mode every change is emitted, so late rows within the delay correct it."""
    return (stream.withWatermark(time, delay)
            .groupBy(*keys, F.window(time, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))
