"""Hand-checked cases of the order, payment and login jobs, and of jobs that write two outputs. All rows are made up for the tests."""

import datetime as dt

from eventide.plans import log_jobs as L
from eventide.plans import pattern_jobs as P
from eventide.plans import sensor_jobs as S
from helpers import arrival, bag, readings, write_tables


def orders(spark, folder, rows, receipts=()):
    """Order events ``(order_id, type, tx_id, event_time)`` and receipts ``(tx_id, arrival)``; events arrive 10 s apart."""
    events = [(i + 1, order, kind, tx, at, arrival(10 * i)) for i, (order, kind, tx, at) in enumerate(rows)]
    slips = [(i + 1, tx, "card", 0, arrival(at)) for i, (tx, at) in enumerate(receipts)]
    return write_tables(spark, folder, order_events=events, receipts=slips)


def test_payment_at_exactly_the_limit_times_out(spark, scratch_dir):
    base = orders(spark, scratch_dir, [(1, "create", None, 0), (1, "pay", "a", 899), (2, "create", None, 0), (2, "pay", "b", 900),
                                       (3, "create", None, 5), (4, "create", None, 0), (4, "cancel", None, 10)])
    got = sorted(map(tuple, L.order_payment_timeout(spark, base).collect()))
    assert got == [(1, 1, 2, "paid"), (2, 3, None, "timeout"), (3, 5, None, "timeout")]
    routed = sorted(map(tuple, L.order_payment_routed(spark, base).collect()), key=lambda r: r[1])
    assert routed == [("paid", 1, 1, 0, 2, 899, "a", None), ("timeout", 2, 3, 0, None, None, None, 900),
                      ("timeout", 3, 5, 5, None, None, None, 905)]


def test_a_resent_receipt_waits_for_another_payment(spark, scratch_dir):
    base = orders(spark, scratch_dir, [(1, "pay", "a", 0), (2, "pay", "b", 0), (3, "pay", "", 0)],
                  [("a", 1), ("a", 2), ("c", 3), ("b", 4)])
    # The receipt of b arrives before its payment, the second one of a finds no payment.
    assert sorted(map(tuple, L.reconcile_payments(spark, base).collect())) == [("a", 1, 1, 1), ("b", 2, 2, 4)]
    issues = {(r["issue"], r["order_id"], r["tx_id"], r["receipts"]) for r in L.payment_exceptions(spark, base).collect()}
    assert issues == {("repeated_receipt", 1, "a", 2), ("no_id", 3, None, 0), ("no_payment", None, "c", 1)}


def test_failures_exactly_two_seconds_apart_are_no_burst(spark, scratch_dir):
    kinds = [("fail", 10), ("fail", 11), ("fail", 12), ("success", 12), ("fail", 13)]
    rows = [(i + 1, 7, None, kind, at, arrival(i)) for i, (kind, at) in enumerate(kinds)]
    base = write_tables(spark, scratch_dir, login_events=rows)
    assert sorted(map(tuple, L.failed_login_bursts(spark, base).collect())) == [(7, 1, 2, 2, 10, 11), (7, 2, 3, 2, 11, 12)]
    assert list(map(tuple, L.login_takeovers(spark, base).collect())) == [(7, 4, 12, None, 3, 10)]


def test_lateral_left_keeps_ids_without_pieces(spark, scratch_dir):
    base = readings(spark, scratch_dir, [("a_b", 1, 1), ("__", 2, 1)])
    got = [(r["seq"], r["word"]) for r in S.lateral_left(spark, base).collect()]
    assert sorted(got, key=str) == [(1, "a"), (1, "b"), (2, None)]


def test_processing_time_is_the_clock(spark, scratch_dir):
    base = readings(spark, scratch_dir, [("a", 1, 1), ("b", 2, None)])
    start = dt.datetime.now()
    df = S.processing_time_column(spark, base)
    stamps = {v for r in df.collect() for c, v in r.asDict().items() if c not in S.READING_COLS}
    assert len(stamps) == 1 and abs(stamps.pop() - start) < dt.timedelta(days=1, minutes=5)


def test_both_outputs_are_written(spark, scratch_dir):
    # The third reading is equal to the second and cancels its alert; the last comes hours too late.
    base = readings(spark, scratch_dir, [("a", 9000, 1), ("a", 9001, 9), ("a", 9002, 9), ("b", 9003, 4), ("b", 10, None)])
    rise = S.sustained_rise_routed(spark, base).collect()
    assert sorted((r["output"], r["seq"]) for r in rise) == [("alert", 4), *(("main", i) for i in range(1, 6))]
    assert bag(S.sustained_rise_written(spark, base).collect()) == bag(S.sustained_rise_alert(spark, base).collect())
    assert bag(S.route_by_threshold_written(spark, base).collect()) == bag(S.route_by_threshold(spark, base).collect())
    assert bag(P.seq_timeouts_written(spark, base).collect()) == bag(P.seq_timeouts(spark, base).collect())
    assert [r["seq"] for r in S.late_rows_written(spark, base).collect()] == [5]
    assert sum(r["cnt"] for r in S.windowed_counts_written(spark, base).collect()) == 4
