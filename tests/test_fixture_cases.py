"""Small exact cases: tiny sensor logs with hand-checked results for each job family."""

import pytest

from eventide.plans import pattern_jobs as P
from eventide.plans import sensor_jobs as S
from helpers import readings

# Six readings reused by the aggregate and window cases: (id, seconds, level).
SQL_ROWS = [("sensor_1", 1, 10), ("sensor_1", 2, 20), ("sensor_2", 3, 30),
            ("sensor_1", 4, 40), ("sensor_1", 5, 50), ("sensor_2", 6, 60)]
# The pattern sequence: A = sensor_1, B = sensor_2; seq is the line number.
PATTERN_ROWS = [("sensor_1", 1, 10), ("sensor_1", 2, 20), ("sensor_2", 3, 30),
                ("sensor_1", 4, 40), ("sensor_2", 5, 50), ("sensor_1", 6, 60)]
# Rows 4 and 5 share a time; row 3 ends a loop with level 30 while being an A itself.
GREEDY_ROWS = [("sensor_1", 1, 10), ("sensor_1", 2, 20), ("sensor_1", 3, 30), ("sensor_2", 4, 30),
               ("sensor_1", 4, 400), ("sensor_2", 5, 50), ("sensor_2", 6, 60)]
# The first pair spans exactly the 3 s limit.
WITHIN_ROWS = [("sensor_1", 1, 10), ("sensor_2", 4, 30), ("sensor_1", 4, 40), ("sensor_2", 5, 50)]


@pytest.fixture()
def sql_dir(spark, scratch_dir):
    return readings(spark, scratch_dir, SQL_ROWS)


def by_sensor(rows, value):
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        out.setdefault(r["sensor_id"], []).append(r[value])
    return out


def test_running_sum(spark, sql_dir):
    got = by_sensor(S.running_sum(spark, sql_dir).collect(), "total")
    assert got == {"sensor_1": [10, 30, 70, 120], "sensor_2": [30, 90]}


def test_changelog(spark, sql_dir):
    rows = S.aggregate_changelog(spark, sql_dir).where("sensor_id = 'sensor_1'").orderBy("seq", "change_no").collect()
    signed = [(1 if r["is_add"] else -1) * r["vc_sum"] for r in rows]
    assert signed == [10, -10, 30, -30, 70, -70, 120]


def test_over_rows_and_range(spark, sql_dir):
    assert by_sensor(S.over_rows(spark, sql_dir).collect(), "total") == {
        "sensor_1": [10, 30, 70, 110], "sensor_2": [30, 90]}
    assert by_sensor(S.over_range(spark, sql_dir).collect(), "total") == {
        "sensor_1": [10, 30, 60, 90], "sensor_2": [30, 60]}


def _spans(df, start, end, measure):
    return sorted((r["sensor_id"], int(r[start].timestamp()), int(r[end].timestamp()), r[measure])
                  for r in df.collect())


def test_event_time_windows(spark, sql_dir):
    assert _spans(S.tumble_sum(spark, sql_dir), "window_start", "window_end", "vc_sum") == [
        ("sensor_1", 0, 5, 70), ("sensor_1", 5, 10, 50), ("sensor_2", 0, 5, 30), ("sensor_2", 5, 10, 60)]
    assert _spans(S.slide_sum(spark, sql_dir), "window_start", "window_end", "vc_sum") == [
        ("sensor_1", -2, 2, 10), ("sensor_1", 0, 4, 30), ("sensor_1", 2, 6, 110), ("sensor_1", 4, 8, 90),
        ("sensor_2", 0, 4, 30), ("sensor_2", 2, 6, 30), ("sensor_2", 4, 8, 60), ("sensor_2", 6, 10, 60)]
    assert _spans(S.session_sum(spark, sql_dir), "session_start", "session_end", "vc_sum") == [
        ("sensor_1", 1, 7, 120), ("sensor_2", 3, 5, 30), ("sensor_2", 6, 8, 60)]
    assert _spans(S.session_dynamic_gap(spark, sql_dir), "session_start", "session_end", "vc_sum") == [
        ("sensor_1", 1, 10, 120), ("sensor_2", 3, 12, 90)]


def test_top_n(spark, sql_dir):
    assert by_sensor(S.running_top_n(spark, sql_dir).collect(), "top3") == {
        "sensor_1": [[10], [20, 10], [40, 20, 10], [50, 40, 20]], "sensor_2": [[30], [60, 30]]}
    ranked = sorted((r["sensor_id"], r["rank"], r["vc"]) for r in S.top_n_ranked(spark, sql_dir).collect())
    assert ranked == [("sensor_1", "1", 50), ("sensor_1", "2", 40), ("sensor_2", "1", 60), ("sensor_2", "2", 30)]


def test_jump_alert(spark, sql_dir):
    got = sorted((r["sensor_id"], r["ts"], r["prev_vc"]) for r in S.jump_alert(spark, sql_dir).collect())
    assert got == [("sensor_1", 4, 20), ("sensor_2", 3, 0), ("sensor_2", 6, 30)]


def test_count_windows(spark, scratch_dir):
    base = readings(spark, scratch_dir, SQL_ROWS + [("sensor_2", 6, 60)] * 5)
    full = sorted((r["sensor_id"], r["row_no"], r["vc_sum"]) for r in S.count_slide_full(spark, base).collect())
    assert full == [("sensor_1", 4, 120), ("sensor_2", 4, 210), ("sensor_2", 6, 240)]


def test_count_slide_partial_and_tumble(spark, scratch_dir):
    base = readings(spark, scratch_dir, [("sensor_9", i, 1) for i in range(8)])
    partial = [r["vc_sum"] for r in S.count_slide_partial(spark, base).orderBy("row_no").collect()]
    assert partial == [2, 4, 5, 5]
    released = sorted(r["seq"] for r in S.count_tumble(spark, base).collect())
    assert released == [1, 2, 3, 4, 5]


@pytest.fixture()
def pattern_dir(spark, scratch_dir):
    return readings(spark, scratch_dir, PATTERN_ROWS)


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_single_step_patterns(spark, pattern_dir):
    assert _pairs(P.seq_single(spark, pattern_dir)) == [(1,), (2,), (4,), (6,)]
    assert sorted(r["seq"] for r in S.seq_conditions(spark, pattern_dir).collect()) == [1, 2, 3, 4, 6]


def test_loops(spark, pattern_dir):
    assert _pairs(P.seq_times(spark, pattern_dir)) == [(1, 2), (2, 4), (4, 6)]
    ranges = sorted(tuple(r["seqs"]) for r in P.seq_times_range(spark, pattern_dir).collect())
    assert ranges == sorted([(1,), (2,), (4,), (6,), (1, 2), (2, 4), (4, 6), (1, 2, 4), (2, 4, 6)])
    more = sorted(tuple(r["seqs"]) for r in P.seq_one_or_more(spark, pattern_dir, within_s=10).collect())
    assert more == sorted(ranges + [(1, 2, 4, 6)])
    two = sorted(tuple(r["seqs"]) for r in P.seq_times_or_more(spark, pattern_dir, within_s=10).collect())
    assert two == sorted(x for x in more if len(x) >= 2)
    until = sorted(tuple(r["seqs"]) for r in P.seq_until(spark, pattern_dir).collect())
    assert until == [(1,), (1, 2), (2,)]


def test_contiguity(spark, pattern_dir):
    assert _pairs(P.seq_next(spark, pattern_dir)) == [(2, 3), (4, 5)]
    assert _pairs(P.seq_not_next(spark, pattern_dir)) == [(1,)]
    assert _pairs(P.seq_followed_by(spark, pattern_dir)) == [(1, 3), (2, 3), (4, 5)]
    assert _pairs(P.seq_followed_by_any(spark, pattern_dir, within_s=10)) == [(1, 3), (1, 5), (2, 3), (2, 5), (4, 5)]
    assert _pairs(P.seq_consecutive(spark, pattern_dir)) == [(1, 2)]
    assert _pairs(P.seq_combinations(spark, pattern_dir, within_s=10)) == [
        (1, 2), (1, 4), (1, 6), (2, 4), (2, 6), (4, 6)]
    assert _pairs(P.seq_group(spark, pattern_dir)) == [(2, 3, 4, 5)]


def test_greedy_and_optional(spark, scratch_dir):
    base = readings(spark, scratch_dir, GREEDY_ROWS)
    greedy = sorted((tuple(r["loop_seqs"]), r["end_seq"]) for r in P.seq_greedy(spark, base).collect())
    assert greedy == [((1, 2, 3), 4), ((2, 3), 4), ((3,), 4)]
    optional = sorted((tuple(r["loop_seqs"]), r["b_seq"]) for r in P.seq_optional(spark, base).collect())
    assert optional == sorted([((2, 3), 4), ((3, 5), 6), ((), 4), ((), 6), ((), 7)])


def test_within_and_timeouts(spark, scratch_dir):
    base = readings(spark, scratch_dir, WITHIN_ROWS)
    assert _pairs(P.seq_within(spark, base)) == [(3, 4)]
    assert _pairs(P.seq_timeouts(spark, base)) == [(1, 4)]


def test_late_data(spark, scratch_dir):
    times = [1, 4, 7, 8, 2, 5, 11, 12, 3, 30]
    base = readings(spark, scratch_dir, [("sensor_1", t, 1) for t in times])
    emitted = sorted((int(r["window_start"].timestamp()), r["emit_no"], r["cnt"], r["trigger_seq"])
                     for r in S.allowed_lateness(spark, base).collect())
    assert emitted == [(0, 1, 2, 3), (0, 2, 3, 5), (5, 1, 3, 8), (10, 1, 2, 10), (30, 1, 1, None)]
    late = [(r["seq"], int(r["window_start"].timestamp())) for r in S.late_rows_output(spark, base).collect()]
    assert late == [(9, 0)]
    counts = sorted((int(r["window_start"].timestamp()), r["cnt"])
                    for r in S.windowed_count_late_data(spark, base).collect())
    assert counts == [(0, 3), (5, 3), (10, 2), (30, 1)]
