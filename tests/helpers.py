"""Shared helpers: writing small tables and comparing results with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

from eventide.sources.tables import SCHEMAS

EPOCH = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def arrival(i: float) -> dt.datetime:
    """An arrival time ``i`` seconds into the test day."""
    return EPOCH + dt.timedelta(seconds=i)


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each named table's rows (in its declared column order) as Parquet."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def readings(spark, folder: str, rows: list[tuple[str, int, int | None]]) -> str:
    """A sensor_readings table from ``(id, ts, vc)`` rows, arriving in list order one second apart."""
    full = [(i + 1, sid, ts, vc, arrival(i)) for i, (sid, ts, vc) in enumerate(rows)]
    return write_tables(spark, folder, sensor_readings=full)


def duck_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)
