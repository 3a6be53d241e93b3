"""Running Structured Streaming queries to completion and reading their results.

Streams here read files as they land in a folder (``readStream`` over
Parquet, CSV or text), or a Kafka topic where the connector is installed. A
query is run with ``trigger(availableNow=True)``: it processes everything
present, in as many micro-batches as the source limits allow, then stops. Its
checkpoint folder records source positions and operator state, so running it
again later resumes exactly where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None,
                **options: str) -> DataFrame:
    """A streaming DataFrame over files in ``folder`` (new files are picked up as they land)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def table_stream(spark: SparkSession, base: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the table ``<base>/<name>.parquet``, a single file or a folder of files."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, "parquet", max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, base, schema, "parquet", glob=f"{name}.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A topic as ``topic, partition, offset, key, value`` strings (needs the Kafka connector).

    ``starting_offsets`` applies only when the query's checkpoint has no stored
    position; afterwards the checkpoint's offsets win.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.selectExpr("topic", "partition", "offset", "CAST(key AS STRING) AS key",
                          "CAST(value AS STRING) AS value")


def run_available(stream: DataFrame, sink_path: str, checkpoint: str, output_mode: str = "append",
                  fmt: str = "parquet", timeout_s: float | None = None,
                  each: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process all currently available input of ``stream`` into ``sink_path``, then stop.

    Append-mode results go straight to files; update-mode results (running
    aggregates) are written per micro-batch under ``batch=<id>``. A replayed
    batch whose output was already committed is skipped, so it is neither
    duplicated nor rewritten. ``each`` is applied to every micro-batch before it
    is written in that way, in any mode; what it reads is read anew each time. If ``timeout_s`` passes first, the query stops and
    a ``TimeoutError`` says that its output is incomplete; the checkpoint keeps
    its place.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if output_mode == "append" and each is None:
        query = writer.format(fmt).option("path", sink_path).trigger(availableNow=True).start()
    else:
        spark = stream.sparkSession

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            target = f"{sink_path}/batch={batch_id}"
            if not _committed(spark, target):
                (each(batch) if each else batch).write.format(fmt).save(target)

        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    try:
        ended = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() is None
    finally:
        if query.isActive:
            query.stop()
    if query.exception():
        raise query.exception()
    if not ended:
        raise TimeoutError(f"the stream did not end within {timeout_s} s; what it wrote is incomplete")


def _committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` finished (Spark leaves ``_SUCCESS`` after a committed write)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def latest_per_key(spark: SparkSession, sink_path: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """The last emitted row per key from an update-mode sink written by :func:`run_available`."""
    from pyspark.sql import functions as F

    batches = spark.read.format(fmt).load(sink_path)
    cols = [c for c in batches.columns if c != "batch"]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch"))
    return batches.groupBy(*keys).agg(last.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def kafka_sensor_readings(spark: SparkSession, servers: str, topic: str, fmt: str = "json",
                          starting_offsets: str = "latest") -> DataFrame:
    """A sensor topic as typed readings (``sensor_id, ts, vc``) plus ``valid`` and the raw value.

    ``fmt`` is ``json`` or ``csv``; parsing is the strict, total parser of
    :mod:`eventide.functions.parsing`, so malformed messages are flagged, not fatal.
    """
    from pyspark.sql import functions as F

    from eventide.functions.parsing import parse_sensor_csv, parse_sensor_json

    raw = kafka_stream(spark, servers, topic, starting_offsets)
    parsed = parse_sensor_json(F.col("value")) if fmt == "json" else parse_sensor_csv(F.col("value"))
    return raw.select("partition", "offset", "value", parsed.alias("_p")).select(
        "partition", "offset", "_p.valid", "_p.sensor_id", "_p.ts", "_p.vc", "value")
