"""Property tests: pattern jobs against brute-force models on generated sequences."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.plans import pattern_jobs as P
from helpers import readings

SENSORS = ["sensor_1", "sensor_2", "sensor_3"]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(SENSORS), st.integers(0, 6), st.sampled_from([None, 10, 30, 30, 45])),
    min_size=1, max_size=14)


def _sequence(raw):
    """Rows (sensor, ts, vc) in arrival order, event times out of order and tied; returns the rows
    and their seq numbers sorted by (ts, arrival)."""
    out = [(sid, ts, vc) for sid, ts, vc in raw]
    order = sorted(range(len(out)), key=lambda i: (out[i][1], i))
    return out, [i + 1 for i in order]


def _models(rows, order):
    sid = {i + 1: r[0] for i, r in enumerate(rows)}
    vc = {i + 1: r[2] for i, r in enumerate(rows)}
    nxt = {order[k]: order[k + 1] for k in range(len(order) - 1)}
    a_seq = [s for s in order if sid[s] == "sensor_1"]
    times = {(x, y) for x, y in zip(a_seq, a_seq[1:])}
    nexts = {(s, nxt[s]) for s in a_seq if s in nxt and sid[nxt[s]] == "sensor_2"}
    followed = set()
    for k, s in enumerate(order):
        if sid[s] == "sensor_1":
            later = [b for b in order[k + 1:] if sid[b] == "sensor_2"]
            if later:
                followed.add((s, later[0]))
    greedy = set()
    for p, last in enumerate(a_seq):
        end = nxt.get(last)
        if end is None or vc[end] != 30:
            continue
        for size in range(1, 4):
            if p - size + 1 < 0 or (sid[end] == "sensor_1" and size < 3):
                continue
            greedy.add((tuple(a_seq[p - size + 1:p + 1]), end))
    return times, nexts, followed, greedy


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=rows_strategy)
def test_patterns_match_models(spark, raw):
    import tempfile

    rows, order = _sequence(raw)
    base = readings(spark, tempfile.mkdtemp(prefix="eventide-prop-"), rows)
    times, nexts, followed, greedy = _models(rows, order)
    assert {tuple(r) for r in P.seq_times(spark, base).collect()} == times
    assert {tuple(r) for r in P.seq_next(spark, base).collect()} == nexts
    assert {tuple(r) for r in P.seq_followed_by(spark, base).collect()} == followed
    assert {(tuple(r["loop_seqs"]), r["end_seq"]) for r in P.seq_greedy(spark, base).collect()} == greedy
