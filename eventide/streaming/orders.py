"""A live table of orders, kept up to date from the order and receipt streams.

Two queries follow one another, each with its own checkpoint. The first brings
payments and receipts together by payment id; the second keeps the state of each
order and writes a new version of its row whenever that changes, also when an
order's time is up and no event comes. Both logs may arrive in any order and
again: states hold minima and flags, so a repeated event changes nothing.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.events import SECOND, Rule, follow
from eventide.streaming.runner import file_stream, run_available

CONFIRMED = "order_id bigint, tx_id string, receipt_time bigint, arrived_at timestamp"


class Confirmation(Rule):
    """The earliest receipt of a payment id, told to every order that names it."""

    memory = "deadline bigint, receipt_time bigint, orders array<bigint>"
    results = "order_id bigint, receipt_time bigint, at_us bigint"

    def event(self, memory: dict[str, Any], event: dict[str, Any]) -> list[tuple]:
        orders = list(memory["orders"] or [])
        if event["order_id"] is None:
            if memory["receipt_time"] is not None and memory["receipt_time"] <= event["event_time"]:
                return []
            memory["receipt_time"] = event["event_time"]
            return [(order, event["event_time"], event["at"]) for order in orders]
        if event["order_id"] in orders:
            return []
        memory["orders"] = [*orders, event["order_id"]]
        return [] if memory["receipt_time"] is None else [(event["order_id"], memory["receipt_time"], event["at"])]


class OrderState(Rule):
    """An order's row, from its events and the receipts of its payments."""

    memory = ("deadline bigint, version bigint, due boolean, cancelled boolean, create_time bigint, pay_time bigint, paid_at bigint, pay_seq bigint, "
              "tx_id string, tx_ids array<string>, receipt_times array<bigint>, row array<string>")
    results = "version bigint, status string, create_time bigint, pay_time bigint, tx_id string, receipt_time bigint"

    def __init__(self, limit_s: int) -> None:
        self.limit = limit_s

    def event(self, memory: dict[str, Any], event: dict[str, Any]) -> list[tuple]:
        kind = event["event_type"]
        if memory["version"] is None:
            memory.update(version=0, deadline=event["at"] + self.limit * SECOND)
        if kind is None:
            receipts = dict(zip(memory["tx_ids"] or [], memory["receipt_times"] or []))
            receipts[event["tx_id"]] = min(event["event_time"], receipts.get(event["tx_id"], event["event_time"]))
            memory.update(tx_ids=list(receipts), receipt_times=list(receipts.values()))
        elif kind.lower() == "create":
            memory["create_time"] = min(event["event_time"], event["event_time"] if memory["create_time"] is None else memory["create_time"])
        elif kind.lower() == "cancel":
            memory["cancelled"] = True
        elif kind.lower() == "pay":
            paid = (event["event_time"], event["arrived_at"], event["seq"])
            if memory["pay_time"] is None or paid < (memory["pay_time"], memory["paid_at"], memory["pay_seq"]):
                memory.update(pay_time=paid[0], paid_at=paid[1], pay_seq=paid[2], tx_id=event["tx_id"])
        return self._changed(memory)

    def expired(self, memory: dict[str, Any], deadline: int) -> list[tuple]:
        memory["due"] = True
        return self._changed(memory)

    def _changed(self, memory: dict[str, Any]) -> list[tuple]:
        """The order's row, if it has a status and differs from the last one written."""
        created, paid = memory["create_time"], memory["pay_time"]
        receipt = dict(zip(memory["tx_ids"] or [], memory["receipt_times"] or [])).get(memory["tx_id"])
        if memory["cancelled"]:
            status = "cancelled"
        elif paid is None:
            status = "timeout" if memory["due"] else None
        elif created is not None and paid - created >= self.limit:
            status = "timeout"
        else:
            status = "paid" if receipt is None else "confirmed"
        row = (status, created, paid, memory["tx_id"], receipt)
        written = [None if value is None else str(value) for value in row]
        if status is None or written == list(memory["row"] or []):
            return []
        memory.update(version=memory["version"] + 1, row=written)
        return [(memory["version"], *row)]


def track_orders(spark: SparkSession, orders: str, receipts: str, schemas: dict[str, str], table: str, limit_s: int = 900) -> None:
    """Take in what has landed in the folders ``orders`` and ``receipts`` since the last call, and bring ``table`` up to date.

    ``table`` is a folder that this function keeps: row versions, confirmations
    and both checkpoints. Orders unpaid after ``limit_s`` of arrival time are
    timed out once either stream's clock has passed that.
    """
    clock = lambda stream: stream.withWatermark("arrived_at", "0 seconds")
    order_events = lambda: clock(file_stream(spark, orders, schemas["order_events"]))
    sides = ["tx_id", "event_time", "arrived_at", "seq", "order_id"]
    payments = order_events().where("order_id IS NULL OR lower(event_type) = 'pay'").select(*sides)
    received = clock(file_stream(spark, receipts, schemas["receipts"])).withColumn("order_id", F.lit(None).cast("bigint")).select(*sides)
    both = payments.unionByName(received).where("tx_id IS NULL OR tx_id <> ''")
    confirmed = follow(both, ["tx_id"], F.unix_micros("arrived_at"), ["seq"], ["event_time", "order_id"], Confirmation())
    confirmed = confirmed.select("order_id", "tx_id", "receipt_time", F.timestamp_micros("at_us").alias("arrived_at"))
    run_available(confirmed, f"{table}/confirmed", f"{table}/progress/confirmed")

    # Confirmations have no clock of their own: they come from what has landed already.
    told = file_stream(spark, f"{table}/confirmed", CONFIRMED).select(
        "order_id", F.lit(None).cast("string").alias("event_type"), "tx_id", F.col("receipt_time").alias("event_time"), "arrived_at",
        F.lit(None).cast("bigint").alias("seq"))
    events = order_events().select(*told.columns).unionByName(told)
    versions = follow(events, ["order_id"], F.unix_micros("arrived_at"), [], ["event_type", "tx_id", "event_time", "arrived_at", "seq"], OrderState(limit_s))
    run_available(versions, f"{table}/versions", f"{table}/progress/versions")


def tracked_orders(spark: SparkSession, table: str) -> DataFrame:
    """The live table: the newest version of each order's row."""
    versions = spark.read.parquet(f"{table}/versions")
    columns = [c for c in versions.columns if c not in ("order_id", "version")]
    newest = versions.groupBy("order_id").agg(F.max_by(F.struct(*columns), "version").alias("row"))
    return newest.select("order_id", "row.*")
