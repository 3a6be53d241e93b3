"""Jobs over each sensor's water level as a series in event time."""

from __future__ import annotations

import string
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.accumulate import Accumulator, accumulate
from eventide.sources.tables import sensor_readings

_SERIES_CTE = """
WITH c AS (SELECT translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id, ts,
                  arg_max(vc, (arrived_at, seq)) AS vc
           FROM sensor_readings WHERE vc IS NOT NULL AND vc NOT IN (-1, 9999) GROUP BY 1, 2)"""

LARGEST_RISES_SQL = _SERIES_CTE + """,
b AS (SELECT *, coalesce(vc <= lag(vc) OVER w, true) AS opens FROM c WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
r AS (SELECT *, sum(opens::int) OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM b),
g AS (SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, max(vc)::bigint - min(vc) AS gain FROM r GROUP BY sensor_id, run HAVING count(*) > 1)
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY gain DESC, start_ts) AS rank, start_ts, end_ts, gain FROM g
QUALIFY rank <= 2"""


def level_series(readings: DataFrame) -> DataFrame:
    """Usable levels by event time: ``sensor_id, ts, vc``; one spelling of each sensor, the last reading to arrive for each time."""
    name = F.translate(F.trim("sensor_id"), string.ascii_uppercase, string.ascii_lowercase)
    usable = readings.where(F.col("vc").isNotNull() & ~F.col("vc").isin(-1, 9999))
    return usable.groupBy(name.alias("sensor_id"), "ts").agg(F.max_by("vc", F.struct("arrived_at", "seq")).alias("vc"))


class Rise(NamedTuple):
    start_ts: int
    start: int
    end_ts: int
    end: int

    @property
    def gain(self) -> int:
        return self.end - self.start


class LargestRises(Accumulator):
    """The largest unbroken rises of a series.

    The state lists runs of rising levels: the first and the last, which rows
    before or after may still extend, and of those between only the largest.
    """

    results = "rank int, start_ts bigint, end_ts bigint, gain bigint"

    def __init__(self, count: int = 2) -> None:
        self.count = count

    def _largest(self, runs: list[Rise]) -> list[Rise]:
        return sorted((r for r in runs if r.gain > 0), key=lambda r: (-r.gain, r.start_ts))[:self.count]

    def create(self) -> list[Rise]:
        return []

    def add(self, state: list[Rise], row: dict[str, Any]) -> list[Rise]:
        return self.merge(state, [Rise(row["ts"], row["vc"], row["ts"], row["vc"])])

    def merge(self, state: list[Rise], later: list[Rise]) -> list[Rise]:
        if not state or not later:
            return state or later
        last, first = state[-1], later[0]
        if first.start > last.end:
            runs = [*state[:-1], Rise(last.start_ts, last.start, first.end_ts, first.end), *later[1:]]
        else:
            runs = [*state, *later]
        return runs if len(runs) < 3 else [runs[0], *self._largest(runs[1:-1]), runs[-1]]

    def finish(self, state: list[Rise]) -> list[tuple]:
        return [(rank, r.start_ts, r.end_ts, r.gain) for rank, r in enumerate(self._largest(state), 1)]


def largest_rises(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's two largest unbroken rises of the water level: ``sensor_id, rank, start_ts, end_ts, gain``."""
    return accumulate(level_series(sensor_readings(spark, base)), ["sensor_id"], ["ts"], ["vc"], LargestRises())
