"""Typed readers for the event tables.

Each table has a fixed schema, declared here and never inferred from the files,
so a malformed or re-typed file fails loudly instead of silently changing a job.
Tables live as ``<base>/<name>.parquet``; column pruning and filters reach the
Parquet scan because every reader is a plain ``spark.read`` with a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the event tables, in their stored order.
SCHEMAS: dict[str, str] = {
    "sensor_readings": "seq bigint, sensor_id string, ts bigint, vc int, arrived_at timestamp",
    "sensor_messages": "topic string, partition int, offset bigint, key string, value string, "
                       "published_at timestamp",
    "word_lines": "line_id bigint, line string, arrived_at timestamp",
    "user_behavior": "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    "app_events": "user_id bigint, behavior string, channel string, ts bigint",
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, event_time bigint, "
                    "arrived_at timestamp",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint, "
                    "arrived_at timestamp",
    "receipts": "seq bigint, tx_id string, pay_channel string, event_time bigint, arrived_at timestamp",
    "rule_changes": "seq bigint, value string, arrived_at timestamp",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one event table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def sensor_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_messages")


def word_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "word_lines")


def user_behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior")


def app_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_events")


def ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_clicks")


def login_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "login_events")


def order_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def receipts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "receipts")


def rule_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rule_changes")
