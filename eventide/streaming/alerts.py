"""Alerts and matches while data arrives: level rises, silent sensors, unpaid orders, payments and their receipts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.streaming.events import SECOND, Rule, follow


class SustainedRise(Rule):
    """A rise arms a timer unless one is armed; a reading that is no rise disarms it; a timer that runs out is an alert."""

    memory = "deadline bigint, level int, armed_seq bigint"
    results = "armed_seq bigint, fire_us bigint"

    def __init__(self, delay_s: int) -> None:
        self.delay = delay_s * SECOND

    def event(self, memory: dict[str, Any], event: dict[str, Any]) -> list[tuple]:
        if event["vc"] is None:
            return []
        if memory["level"] is not None and event["vc"] <= memory["level"]:
            memory["deadline"] = None
        elif memory["deadline"] is None:
            memory.update(deadline=event["at"] + self.delay, armed_seq=event["seq"])
        memory["level"] = event["vc"]
        return []

    def expired(self, memory: dict[str, Any], deadline: int) -> list[tuple]:
        return [(memory["armed_seq"], deadline)]


class Silence(Rule):
    """A key that sends nothing for a while is reported at its deadline, and once more when it is back."""

    memory = "deadline bigint, seq bigint, since bigint, alerted bigint"
    results = "last_seq bigint, silent_us bigint, alert_us bigint, back_us bigint"

    def __init__(self, limit_s: int) -> None:
        self.limit = limit_s * SECOND

    def event(self, memory: dict[str, Any], event: dict[str, Any]) -> list[tuple]:
        back = [] if memory["alerted"] is None else [(memory["seq"], memory["since"], memory["alerted"], event["at"])]
        memory.update(deadline=event["at"] + self.limit, seq=event["seq"], since=event["at"], alerted=None)
        return back

    def expired(self, memory: dict[str, Any], deadline: int) -> list[tuple]:
        memory["alerted"] = deadline
        return [(memory["seq"], memory["since"], deadline, None)]


class UnpaidOrder(Rule):
    """An order must be paid by its very next event, in time; else it is reported when the time is up."""

    memory = "deadline bigint, create_seq bigint"
    results = "create_seq bigint, pay_seq bigint, status string"

    def __init__(self, limit_s: int) -> None:
        self.limit = limit_s * SECOND

    def event(self, memory: dict[str, Any], event: dict[str, Any]) -> list[tuple]:
        paid = memory["deadline"] is not None and event["event_type"] == "pay"
        found = [(memory["create_seq"], event["seq"], "paid")] if paid else []
        created = event["event_type"] == "create"
        memory.update(deadline=event["at"] + self.limit if created else None, create_seq=event["seq"] if created else None)
        return found

    def expired(self, memory: dict[str, Any], deadline: int) -> list[tuple]:
        found = [(memory["create_seq"], None, "timeout")]
        memory["create_seq"] = None
        return found


class PaymentMatch(Rule):
    """A row waits for one of the other side, which uses it up; a newer row of its own side takes its place."""

    memory = "deadline bigint, side int, order_id bigint, seq bigint"
    results = "order_id bigint, order_seq bigint, receipt_seq bigint"

    def __init__(self, keep_s: int | None) -> None:
        self.keep = keep_s

    def event(self, memory: dict[str, Any], event: dict[str, Any]) -> list[tuple]:
        if memory["side"] is not None and memory["side"] != event["side"]:
            order, receipt = (memory, event) if event["side"] else (event, memory)
            found = [(order["order_id"], order["seq"], receipt["seq"])]
            memory.update(dict.fromkeys(memory))
            return found
        memory.update(side=event["side"], order_id=event["order_id"], seq=event["seq"],
                      deadline=None if self.keep is None else event["at"] + self.keep * SECOND)
        return []

    def expired(self, memory: dict[str, Any], deadline: int) -> list[tuple]:
        memory.update(dict.fromkeys(memory))
        return []


class EachTimer(Rule):
    """Every event is a timer that fires at its time; equal ones fire once."""

    memory = "deadline bigint, last bigint"
    results = "fire_us bigint"

    def event(self, memory: dict[str, Any], event: dict[str, Any]) -> list[tuple]:
        if memory["last"] == event["at"]:
            return []
        memory["last"] = event["at"]
        return [(event["at"],)]


def _time(name: str) -> Column:
    return F.timestamp_micros(name)


def sustained_rises(readings: DataFrame, delay_s: int = 5) -> DataFrame:
    """Alerts for rises that no equal or lower reading follows within ``delay_s`` of arrival: ``sensor_id, armed_seq, fire_at``."""
    found = follow(readings.withWatermark("arrived_at", "0 seconds"), ["sensor_id"], F.unix_micros("arrived_at"), ["seq"], ["vc"],
                   SustainedRise(delay_s))
    return found.select("sensor_id", "armed_seq", _time("fire_us").alias("fire_at"))


def silent_sensors(readings: DataFrame, limit_s: int = 3600) -> DataFrame:
    """Sensors, by their trimmed lower-case id, that sent nothing for ``limit_s``: ``sensor_id, last_seq, silent_since, alert_at, back_at``.

    An outage is written at its deadline with ``back_at`` null, and again once
    the sensor is back; the row with a ``back_at`` replaces the other.
    """
    named = readings.withColumn("sensor_id", F.translate(F.trim("sensor_id"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    found = follow(named.withWatermark("arrived_at", "0 seconds"), ["sensor_id"], F.unix_micros("arrived_at"), ["seq"], [], Silence(limit_s))
    return found.select("sensor_id", "last_seq", _time("silent_us").alias("silent_since"), _time("alert_us").alias("alert_at"),
                        _time("back_us").alias("back_at"))


def unpaid_orders(orders: DataFrame, limit_s: int = 900, disorder: str = "6 hours") -> DataFrame:
    """Orders paid by their next event within ``limit_s``, and those timed out: ``order_id, create_seq, pay_seq, status``.

    ``disorder`` is how late events may arrive and still be put in their place; timeouts are reported that much later.
    """
    timed = orders.withColumn("_time", F.timestamp_seconds("event_time")).withWatermark("_time", disorder)
    return follow(timed, ["order_id"], F.col("event_time") * SECOND, ["arrived_at", "seq"], ["event_type"], UnpaidOrder(limit_s))


def matched_payments(orders: DataFrame, receipts: DataFrame, keep_s: int | None = None) -> DataFrame:
    """Payments and receipts of two streams, matched on payment id as they arrive: ``tx_id, order_id, order_seq, receipt_seq``.

    The watermark is that of the slower stream, so neither runs ahead of the
    other. A row waits for ``keep_s`` at most, or until it is matched if None.
    """
    clock = lambda stream: stream.withWatermark("arrived_at", "0 seconds")
    sides = clock(orders).select("tx_id", "arrived_at", F.lit(0).alias("side"), "seq", "order_id").unionByName(
        clock(receipts).select("tx_id", "arrived_at", F.lit(1).alias("side"), "seq", F.lit(None).cast("bigint").alias("order_id")))
    return follow(sides.where("tx_id IS NULL OR tx_id <> ''"), ["tx_id"], F.unix_micros("arrived_at"), ["side", "seq"], ["order_id"],
                  PaymentMatch(keep_s))


def reading_timers(readings: DataFrame, after_s: int = 5, disorder: str = "6 hours") -> DataFrame:
    """An event-time timer ``after_s`` after each reading, equal ones of a sensor firing once: ``sensor_id, fire_ts``."""
    timed = readings.withColumn("_time", F.timestamp_seconds("ts")).withWatermark("_time", disorder)
    fired = follow(timed, ["sensor_id"], (F.col("ts") + after_s) * SECOND, [], [], EachTimer())
    return fired.select("sensor_id", F.expr("fire_us div 1000000").alias("fire_ts"))


def arrival_timers(readings: DataFrame, after_s: int = 5) -> DataFrame:
    """A timer ``after_s`` after each reading's arrival, equal ones of a sensor firing once: ``sensor_id, fire_at``."""
    fired = follow(readings.withWatermark("arrived_at", "0 seconds"), ["sensor_id"], F.unix_micros("arrived_at") + after_s * SECOND, [], [],
                   EachTimer())
    return fired.select("sensor_id", _time("fire_us").alias("fire_at"))
