"""Late rows on a stream: tag each reading against the watermark in force when it arrives.

A plain windowed aggregation with a watermark drops too-late rows silently.
To send them to a second output instead, readings go through
``applyInPandasWithState`` with no timeout: Spark then hands the function
every row, also those behind the watermark, and the function compares each
row's window end plus the allowed lateness with the current watermark
(largest event time of earlier micro-batches minus the delay). The on-time
and accepted rows continue to a windowed count; the too-late ones are written
out by a second query on the same tagged stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

TAGGED = ("seq long, sensor_id string, ts long, vc int, window_start_s long, watermark_ms long, too_late boolean")


def _tagger(size_s: int, lateness_s: int):
    def tag(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        for pdf in batches:
            start = pdf["ts"] - pdf["ts"] % size_s
            too_late = (start + size_s + lateness_s) * 1000 <= watermark
            yield pd.DataFrame({"seq": pdf["seq"], "sensor_id": pdf["sensor_id"], "ts": pdf["ts"],
                                "vc": pdf["vc"].astype("Int32"), "window_start_s": start,
                                "watermark_ms": watermark, "too_late": too_late})
    return tag


def tag_late_readings(readings: DataFrame, size_s: int = 5, delay: str = "2 seconds",
                      lateness_s: int = 3) -> DataFrame:
    """Tag every reading of a stream with its window and whether it is too late for it."""
    timed = readings.withColumn("_event_time", F.timestamp_seconds("ts")).withWatermark("_event_time", delay)
    return (timed.select("seq", "sensor_id", "ts", "vc", "_event_time").groupBy("sensor_id")
            .applyInPandasWithState(_tagger(size_s, lateness_s), TAGGED, "sensor_id string",
                                    "append", GroupStateTimeout.NoTimeout))
