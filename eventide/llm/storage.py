"""Intermediate tables in the shared folder, so that costly stages run once and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
