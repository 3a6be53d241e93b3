"""Per-key running results on a stream, one output row per input row.

Spark's native streaming aggregates emit one updated row per key and
micro-batch. Jobs that need a result for *every* reading (the running level sum
after each reading, the jump alert against the previous reading) keep a small
value state per key with ``transformWithStateInPandas``: the previous level and
the running sum. Within a micro-batch a key's rows are sorted by arrival before
they are folded, and micro-batches are processed in arrival order, so the
stream gives the same rows as the batch jobs when files land in arrival order.

The session must use the RocksDB state store (see :data:`STATE_STORE_CONF`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT = StructType([
    StructField("seq", LongType()), StructField("sensor_id", StringType()), StructField("vc", IntegerType()),
    StructField("total", LongType()), StructField("prev_vc", IntegerType()), StructField("jump", BooleanType()),
])
_STATE = StructType([StructField("prev", IntegerType()), StructField("total", LongType())])


class RunningLevelProcessor(StatefulProcessor):
    """Running level sum and jump check per sensor; readings without a level pass through.

    ``total`` is the sum of levels so far (null until one is seen); ``prev_vc``
    is the sensor's previous level (``initial`` before the first); ``jump`` is
    true when the level differs from it by more than ``limit``.
    """

    def __init__(self, limit: int = 10, initial: int = 0) -> None:
        self.limit, self.initial = limit, initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("level", _STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["arrived_at", "seq"], kind="stable")
        prev, total = (self.state.get() if self.state.exists() else (None, None))
        prevs, totals, jumps = [], [], []
        for vc in batch["vc"].tolist():
            if vc is None or (isinstance(vc, float) and np.isnan(vc)):
                prevs.append(None)
                totals.append(total)
                jumps.append(None)
                continue
            vc = int(vc)
            before = self.initial if prev is None else prev
            prevs.append(before)
            total = vc if total is None else total + vc
            totals.append(total)
            jumps.append(abs(vc - before) > self.limit)
            prev = vc
        self.state.update((prev, total))
        yield pd.DataFrame({
            "seq": batch["seq"].astype("int64").to_numpy(), "sensor_id": key[0],
            "vc": batch["vc"].astype("Int32").to_numpy(), "total": pd.array(totals, dtype="Int64"),
            "prev_vc": pd.array(prevs, dtype="Int32"), "jump": pd.array(jumps, dtype="boolean")})

    def close(self) -> None:
        pass


def running_levels(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Every reading of a (streaming) readings DataFrame with its running sum and jump check."""
    return (readings.select("seq", "sensor_id", "vc", "arrived_at").groupBy("sensor_id")
            .transformWithStateInPandas(statefulProcessor=RunningLevelProcessor(limit), outputStructType=OUTPUT,
                                        outputMode="Append", timeMode="None"))
