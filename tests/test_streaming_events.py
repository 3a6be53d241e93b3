"""Keyed event rules: hand-checked cases, the same results however a stream is cut, and streams that are stopped and resumed."""

import os
import random

import pyarrow as pa
import pytest

from eventide.sources.tables import SCHEMAS
from eventide.streaming import alerts, orders
from eventide.streaming.runner import file_stream, run_available
from helpers import EPOCH, arrival

YEAR = 366 * 86_400
START = int(EPOCH.timestamp())


def levels(*rows):
    return [(at, {"seq": i, "vc": vc}) for i, (at, vc) in enumerate(rows, 1)]


def resumed(spark, folder, job, *landings, end_of_events=START + YEAR):
    """What ``job`` writes from tables that land in several steps, each a dictionary of rows, with a restart after each."""
    for number, tables in enumerate(landings):
        for name, rows in tables.items():
            last = [None] * len(SCHEMAS[name].split(", "))
            columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
            last[columns.index("arrived_at")] = arrival(YEAR)
            for column in {"ts", "event_time"} & set(columns):
                last[columns.index(column)] = end_of_events
            heartbeat = [tuple(last)] if number == len(landings) - 1 else []
            spark.createDataFrame([*rows, *heartbeat], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))
        streams = [file_stream(spark, os.path.join(folder, name), SCHEMAS[name]) for name in landings[0]]
        run_available(job(*streams), os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))
    return spark.read.parquet(os.path.join(folder, "out"))


def order(seq, order_id, kind, tx_id, at):
    return seq, order_id, kind, tx_id, START + at, arrival(at + 0.5)


def test_unpaid_orders_on_a_stream(spark, scratch_dir):
    # Order 2 is paid exactly when its time is up; order 3 has another event first; order 5's payment arrives before its create.
    first = [order(1, 1, "create", "", 100), order(2, 2, "create", "", 100), order(3, 3, "create", "", 120), order(8, 5, "pay", "e", 150)]
    second = [order(4, 1, "pay", "a", 999), order(5, 2, "pay", "b", 1000), order(6, 3, "cancel", "", 300), order(7, 4, "create", "", 400),
              order(9, 5, "create", "", 140)]
    got = resumed(spark, scratch_dir, alerts.unpaid_orders, {"order_events": first}, {"order_events": second})
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 4, "paid"), (2, 2, None, "timeout"), (4, 7, None, "timeout"), (5, 9, 8, "paid")]


def receipt(seq, tx_id, at):
    return seq, tx_id, "card", START + at, arrival(at)


def test_payments_match_receipts_across_a_restart(spark, scratch_dir):
    # c: the newer order takes the waiting one's place. d: the second receipt has nothing left to match.
    first = {"order_events": [order(1, 1, "pay", "a", 1), order(2, 2, "pay", "c", 2), order(3, 3, "create", "", 3), order(4, 4, "pay", "d", 4)],
             "receipts": [receipt(1, "b", 2), receipt(2, "d", 6)]}
    second = {"order_events": [order(5, 5, "pay", "b", 9), order(6, 6, "pay", "c", 10)],
              "receipts": [receipt(3, "a", 11), receipt(4, "c", 12), receipt(5, "d", 13)]}
    got = resumed(spark, scratch_dir, alerts.matched_payments, first, second)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, 1, 3), ("b", 5, 5, 1), ("c", 6, 6, 4), ("d", 4, 4, 2)]


def test_orders_are_tracked_whichever_log_is_first(spark, scratch_dir):
    folder = lambda name: os.path.join(scratch_dir, name)
    # 1 is confirmed by a receipt that came first, 2 is paid too late, 3 is cancelled after it was paid, 4 is never paid, 5 has no create.
    landings = [
        {"order_events": [order(1, 1, "create", "", 0), order(2, 2, "create", "", 0), order(3, 3, "create", "", 5), order(4, 3, "PAY", "z", 9)],
         "receipts": [receipt(1, "x", 1)]},
        {"order_events": [order(5, 1, "pay", "x", 20), order(6, 2, "pay", "y", 900), order(7, 3, "cancel", "", 30), order(8, 4, "create", "", 40),
                          order(9, 5, "pay", "w", 50), order(10, 1, "pay", "x", 20)],
         "receipts": [receipt(2, "x", 30), receipt(3, "y", 901)]}]
    for number, tables in enumerate(landings):
        for name, rows in tables.items():
            beat = [(None, None, None, None, START + YEAR, arrival(YEAR))[:len(rows[0]) - 1] + (arrival(YEAR),)] if number else []
            spark.createDataFrame([*rows, *beat], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder(name))
        orders.track_orders(spark, folder("order_events"), folder("receipts"), SCHEMAS, folder("table"))
    got = sorted(tuple(r) for r in orders.tracked_orders(spark, folder("table")).collect())
    s = START
    assert got == [(1, "confirmed", s, s + 20, "x", s + 1), (2, "timeout", s, s + 900, "y", s + 901), (3, "cancelled", s + 5, s + 9, "z", None),
                   (4, "timeout", s + 40, None, None, None), (5, "paid", None, s + 50, "w", None)]


class Pages(dict):
    """A group's map state, in memory."""

    getValue, updateValue = dict.get, dict.__setitem__

    def removeKey(self, key):
        self.pop(key, None)
