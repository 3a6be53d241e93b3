"""Jobs over the sensor message log (topic, partition, offset, key, value).

The log stands in for a message broker's topics: ``sensor_csv`` values are
``id,ts,vc`` text and ``sensor_json`` values are JSON objects. Streaming jobs
read the log's files as a file stream (or a Kafka topic where available) and
keep their consumer positions in a checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import parse_sensor_csv, parse_sensor_json
from eventide.functions.text import split_drop_trailing
from eventide.session import scratch_path
from eventide.sources.tables import SCHEMAS, sensor_messages, sensor_readings
from eventide.streaming.runner import latest_per_key, run_available, table_stream

CSV_TOPIC, JSON_TOPIC = "sensor_csv", "sensor_json"

# A strict integer check in SQL, for the reference queries below.
_STRICT = "regexp_full_match({x}, '-?[0-9]+')"
_CSV_VALID = f"""
  len(string_split(value, ',')) = 3 AND string_split(value, ',')[1] <> ''
  AND {_STRICT.format(x="string_split(value, ',')[2]")} AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
  AND {_STRICT.format(x="string_split(value, ',')[3]")} AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL"""


def csv_messages(spark: SparkSession, base: str) -> DataFrame:
    return sensor_messages(spark, base).where(F.col("topic") == CSV_TOPIC)


PARSE_SENSOR_RECORDS_SQL = f"""
SELECT partition, "offset", ok AS valid,
       CASE WHEN ok THEN string_split(value, ',')[1] END AS sensor_id,
       CASE WHEN ok THEN CAST(string_split(value, ',')[2] AS BIGINT) END AS ts,
       CASE WHEN ok THEN CAST(string_split(value, ',')[3] AS INTEGER) END AS vc,
       CASE WHEN ok THEN NULL ELSE value END AS raw
FROM (SELECT *, COALESCE({_CSV_VALID}, false) AS ok FROM sensor_messages WHERE topic = 'sensor_csv')"""


def parse_sensor_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings from CSV messages; malformed messages keep their raw text for quarantine."""
    m = csv_messages(spark, base).withColumn("_p", parse_sensor_csv(F.col("value")))
    return m.select("partition", "offset", F.col("_p.valid").alias("valid"), "_p.sensor_id", "_p.ts", "_p.vc",
                    F.when(~F.col("_p.valid"), F.col("value")).alias("raw"))


def write_parsed(parsed: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write valid readings and quarantined messages as two tables."""
    parsed.where("valid").select("partition", "offset", "sensor_id", "ts", "vc").write.parquet(readings_path)
    parsed.where("NOT valid").select("partition", "offset", "raw").write.parquet(quarantine_path)


def parse_sensor_records_written(spark: SparkSession, base: str) -> DataFrame:
    """Parse, write both tables, and return them read back as one result."""
    out = scratch_path(spark, "parse_sensor_records")
    write_parsed(parse_sensor_records(spark, base), f"{out}/readings", f"{out}/quarantine")
    good = spark.read.parquet(f"{out}/readings").select(
        "partition", "offset", F.lit(True).alias("valid"), "sensor_id", "ts", "vc", F.lit(None).cast("string").alias("raw"))
    bad = spark.read.parquet(f"{out}/quarantine").select(
        "partition", "offset", F.lit(False).alias("valid"), F.lit(None).cast("string").alias("sensor_id"),
        F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("int").alias("vc"), "raw")
    return good.unionByName(bad)


UNION_ALL_SQL = f"""
SELECT sensor_id, ts, vc FROM sensor_readings
UNION ALL
SELECT string_split(value, ',')[1], CAST(string_split(value, ',')[2] AS BIGINT),
       CAST(string_split(value, ',')[3] AS INTEGER)
FROM sensor_messages WHERE topic = 'sensor_csv' AND COALESCE({_CSV_VALID}, false)"""


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings merged with the valid CSV messages; duplicates kept."""
    typed = sensor_readings(spark, base).select("sensor_id", "ts", "vc")
    parsed = csv_messages(spark, base).select(parse_sensor_csv(F.col("value")).alias("_p")).where("_p.valid")
    return typed.unionByName(parsed.select("_p.sensor_id", "_p.ts", "_p.vc"))


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read sensor CSV lines (``id,ts,vc``) from files as a typed table; invalid lines are skipped.

    Lines are split on ``\\n`` only, so a carriage return stays in its field
    and makes the line invalid, and fields are cut at every comma with no
    quoting, as the format has none.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    p = lines.select(parse_sensor_csv(F.col("value"), require_id=False).alias("_p")).where("_p.valid")
    return p.select("_p.sensor_id", "_p.ts", "_p.vc")


def count_sensor_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Valid lines per sensor id in a folder of sensor CSV files."""
    return read_sensor_csv(spark, path).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"))


def filter_copy_batch(messages: DataFrame, sensor_id: str = "sensor_1") -> DataFrame:
    """Valid CSV messages of one sensor re-encoded as ``id,ts,vc`` (plain decimals)."""
    p = messages.withColumn("_p", parse_sensor_csv(F.col("value")))
    kept = p.where(F.col("_p.valid") & (F.col("_p.sensor_id") == sensor_id))
    return kept.select("partition", "offset", F.concat_ws(",", F.col("_p.sensor_id"), F.col("_p.ts").cast("string"),
                                                          F.col("_p.vc").cast("string")).alias("value"))


SENSOR_TOPIC_FILTER_COPY_SQL = f"""
SELECT partition, "offset", string_split(value, ',')[1] || ',' ||
       CAST(CAST(string_split(value, ',')[2] AS BIGINT) AS VARCHAR) || ',' ||
       CAST(CAST(string_split(value, ',')[3] AS INTEGER) AS VARCHAR) AS value
FROM sensor_messages WHERE topic = 'sensor_csv' AND COALESCE({_CSV_VALID}, false)
  AND string_split(value, ',')[1] = 'sensor_1'"""


def _log_stream(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "sensor_messages", SCHEMAS["sensor_messages"])


def sensor_topic_filter_copy(spark: SparkSession, base: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Continuously copy sensor_1's valid CSV messages to an output topic, from the earliest position.

    The copy runs as a streaming query (append mode) over the message log; the
    output topic is a folder of Parquet files here, read back as the result.
    """
    out = scratch_path(spark, "sensor_topic_filter_copy")
    stream = _log_stream(spark, base).where(F.col("topic") == CSV_TOPIC)
    run_available(filter_copy_batch(stream, sensor_id), f"{out}/topic", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/topic")


SENSOR_JSON_TOPIC_COUNT_SQL = """
SELECT sensor_id, COUNT(*) AS cnt FROM (
  SELECT json_extract_string(value, '$.id') AS sensor_id, value FROM sensor_messages
  WHERE topic = 'sensor_json' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.id') = 'VARCHAR'
    AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(json_extract(value, '$.ts') AS BIGINT) IS NOT NULL
    AND (json_type(value, '$.vc') IS NULL OR json_type(value, '$.vc') = 'NULL'
         OR (json_type(value, '$.vc') IN ('UBIGINT', 'BIGINT')
             AND TRY_CAST(json_extract(value, '$.vc') AS INTEGER) IS NOT NULL)))
GROUP BY sensor_id"""


def json_topic_counts(messages: DataFrame) -> DataFrame:
    """Valid JSON readings per sensor id (works on a batch or a streaming DataFrame)."""
    p = messages.select(parse_sensor_json(F.col("value")).alias("_p")).where("_p.valid")
    return p.groupBy(F.col("_p.sensor_id").alias("sensor_id")).agg(F.count(F.lit(1)).alias("cnt"))


def sensor_json_topic_count(spark: SparkSession, base: str) -> DataFrame:
    """Count valid JSON messages per sensor id with a streaming query in update mode.

    Each micro-batch emits the updated counts of the ids it touched; the
    result is the last count emitted per id.
    """
    out = scratch_path(spark, "sensor_json_topic_count")
    stream = _log_stream(spark, base).where(F.col("topic") == JSON_TOPIC)
    run_available(json_topic_counts(stream), f"{out}/counts", f"{out}/checkpoint", output_mode="update")
    return latest_per_key(spark, f"{out}/counts", ["sensor_id"]).select("sensor_id", "cnt")


TOPIC_TEXT_SOURCE_SQL = 'SELECT topic, partition, "offset", value FROM sensor_messages'


def topic_text_source(spark: SparkSession, base: str, checkpoint: str | None = None) -> DataFrame:
    """Read every message of both topics as plain strings, one row per message.

    The stream keeps its consumer position in ``checkpoint``; started again
    with the same checkpoint it reads only messages that arrived since.
    """
    out = checkpoint or scratch_path(spark, "topic_text_source")
    stream = _log_stream(spark, base).select("topic", "partition", "offset", "value")
    run_available(stream, f"{out}/messages", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/messages")


class FieldSplitter:
    """Cuts CSV message values into fields; set up once per task and torn down after its rows.

    ``open`` and ``close`` are where a real job acquires and releases per-task
    resources (a connection, a dictionary, a model); here they count calls so
    the life cycle is observable.
    """

    def __init__(self) -> None:
        self.opened = 0
        self.closed = 0

    def open(self) -> None:
        self.opened += 1

    def close(self) -> None:
        self.closed += 1

    def __call__(self, batches):
        self.open()
        try:
            for pdf in batches:
                stripped = pdf["value"].str.rstrip(",")
                keep = stripped != ""
                pieces = pdf.loc[keep, ["partition", "offset"]].assign(field=stripped[keep].str.split(","))
                pieces = pieces.explode("field")
                pieces["pos"] = pieces.groupby(level=0).cumcount() + 1
                yield pieces[["partition", "offset", "pos", "field"]].astype(
                    {"partition": "int32", "offset": "int64", "pos": "int32"})
        finally:
            self.close()


PARTITION_LIFECYCLE_MAP_SQL = """
SELECT partition, "offset", CAST(pos AS INTEGER) AS pos, field FROM (
  SELECT partition, "offset", generate_subscripts(p, 1) AS pos, unnest(p) AS field FROM (
    SELECT partition, "offset", CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS p
    FROM sensor_messages WHERE topic = 'sensor_csv'))"""


def partition_lifecycle_map(spark: SparkSession, base: str) -> DataFrame:
    """A flat map with per-task set-up and tear-down, cutting CSV messages into fields.

    ``mapInPandas`` hands each task an iterator of Arrow batches; the splitter
    opens before the first batch and closes after the last, even on failure.
    """
    msgs = csv_messages(spark, base).select("partition", "offset", "value")
    return msgs.mapInPandas(FieldSplitter(), "partition int, offset bigint, pos int, field string")


def split_fields(messages: DataFrame) -> DataFrame:
    """The same field split as a built-in expression (no Python), for comparison."""
    return messages.select("partition", "offset", F.posexplode(split_drop_trailing(F.col("value"), ","))
                           .alias("pos", "field")).withColumn("pos", (F.col("pos") + 1).cast("int"))
