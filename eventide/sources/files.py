"""File readers: text lines and typed delimited tables, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row (``value``) per line of the text files under ``path``."""
    reader = spark.read
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New text lines as they land in ``folder``, a replayable stand-in for a socket of lines."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.text(folder)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   line_sep: str | None = None, streaming: bool = False) -> DataFrame:
    """A typed delimited table with a declared schema (never inferred), no header.

    Quoting is switched off (the sensor formats have none), and malformed lines
    are dropped. ``streaming`` reads the folder as a stream of new files.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.schema(schema).option("sep", sep).option("header", "false")
              .option("quote", "\u0000").option("mode", "DROPMALFORMED"))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)
