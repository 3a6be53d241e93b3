"""A caller's own aggregate over each key's rows in order, giving any number of rows for a key.

An :class:`Accumulator` says how a state starts, takes in a row, joins the state
of the rows after it, and turns into results. Rows are cut into ordered ranges
and every task accumulates its range on its own, so a key with a large share of
all rows is spread over many tasks; only one state for each key and range is
brought together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Accumulator:
    """Subclasses name their result columns and define the four steps. States must be picklable and should stay small."""

    results = ""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, state: Any, row: dict[str, Any]) -> Any:
        raise NotImplementedError

    def merge(self, state: Any, later: Any) -> Any:
        raise NotImplementedError

    def finish(self, state: Any) -> list[tuple]:
        raise NotImplementedError


# States or results that are brought together before they are handed on.
BATCH = 10_000


def accumulate(df: DataFrame, keys: list[str], order: list[str], columns: list[str], accumulator: Accumulator) -> DataFrame:
    """Apply ``accumulator`` to the rows of each key in ``order``: the keys and the accumulator's result columns.

    The accumulator sees ``order`` and ``columns``. Null is a key like any other.
    """
    key = [f"_key{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(k).alias(alias) for k, alias in zip(keys, key)], *dict.fromkeys([*order, *columns]))
    names = rows.columns[len(keys):]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()

        def states() -> Iterator[tuple]:
            for its_key, same in groupby(_keyed(batches, key, names), itemgetter(0)):
                state = accumulator.create()
                for _, values in same:
                    state = accumulator.add(state, dict(zip(names, values)))
                yield *its_key, place, pickle.dumps(state)

        return _batches(states(), partials)

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for its_key, same in groupby(_keyed(batches, key, ["_state"]), itemgetter(0)):
                state = reduce(accumulator.merge, (pickle.loads(packed) for _, (packed,) in same))
                yield from ((*its_key, *row) for row in accumulator.finish(state))

        return _batches(results(), completed)

    key_fields = [rows.schema[k] for k in key]
    partial_type = StructType([*key_fields, *StructType.fromDDL("_place int, _state binary").fields])
    result_type = StructType([*key_fields, *StructType.fromDDL(accumulator.results).fields])
    partials, completed = to_arrow_schema(partial_type), to_arrow_schema(result_type)
    ranged = rows.repartitionByRange(*key, *order).sortWithinPartitions(*key, *order)
    # A key's states meet in one task, in order; a task completes all its keys in one pass.
    met = ranged.mapInArrow(partial, partial_type).repartition(*key).sortWithinPartitions(*key, "_place")
    return met.mapInArrow(complete, result_type).toDF(*keys, *result_type.names[len(keys):])


def _keyed(batches: Iterator[pa.RecordBatch], key: list[str], names: list[str]) -> Iterator[tuple[tuple, tuple]]:
    """Each row's key, in which times are whole numbers, and its values."""
    for batch in batches:
        of_key = [batch[k].cast(pa.int64()) if pa.types.is_timestamp(batch[k].type) else batch[k] for k in key]
        yield from zip(zip(*(c.to_pylist() for c in of_key)), zip(*(batch[n].to_pylist() for n in names)))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)
