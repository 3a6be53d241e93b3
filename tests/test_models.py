"""Jobs without a SQL statement, checked against brute-force Python models on generated logs."""

import random

from eventide.plans import sensor_jobs as S
from helpers import arrival, write_tables

MICROS = 1_000_000


def _log(seed, n=400):
    """A generated reading log: a hot sensor, a few cold ones, ties, nulls, disorder and late rows."""
    rng = random.Random(seed)
    rows, t, level = [], 0.0, {}
    for seq in range(1, n + 1):
        t += rng.choice([0, 0.5, 1, 2, 3, 6])
        sid = "sensor_1" if rng.random() < 0.5 else rng.choice(["sensor_2", "sensor_3", " sensor_3"])
        level[sid] = max(0, level.get(sid, 20) + rng.choice([-3, -1, 0, 0, 1, 2, 3]))
        vc = None if rng.random() < 0.05 else level[sid]
        ts = int(t) - rng.choice([0, 0, 0, 1, 2, 4, 9, 20])
        rows.append((seq, sid, ts, vc, arrival(t)))
    return rows


def _rise_model(rows, delay_us=5 * MICROS):
    out, state = set(), {}
    for seq, sid, _ts, vc, at in sorted(rows, key=lambda r: (r[4], r[0])):
        if vc is None:
            continue
        t = int(at.timestamp() * MICROS)
        prev, armed = state.get(sid, (None, None))
        if armed and armed[0] <= t:
            out.add((sid, armed[1], armed[0]))
            armed = None
        if prev is None or vc > prev:
            armed = armed or (t + delay_us, seq)
        else:
            armed = None
        state[sid] = (vc, armed)
    for sid, (_v, armed) in state.items():
        if armed:
            out.add((sid, armed[1], armed[0]))
    return out


def test_sustained_rise_matches_model(spark, scratch_dir):
    rows = _log(11)
    base = write_tables(spark, scratch_dir, sensor_readings=rows)
    got = {(r["sensor_id"], r["armed_seq"], int(r["fire_at"].timestamp() * MICROS))
           for r in S.sustained_rise_alert(spark, base).collect()}
    assert got == _rise_model(rows)


def _lateness_model(rows, size=5, delay=2, lateness=3):
    emits, state, m = [], {}, None
    for seq, sid, ts, _vc, _at in sorted(rows, key=lambda r: (r[4], r[0])):
        start = ts - ts % size
        end = start + size
        w = state.setdefault((sid, start), {"n": 0, "emits": 0, "fired": False})
        if m is None or m - delay < end:
            w["n"] += 1
        elif m - delay < end + lateness:
            w["n"] += 1
            w["emits"] += 1
            w["fired"] = True
            emits.append((sid, start, w["emits"], w["n"], seq))
        m = ts if m is None else max(m, ts)
        for (k_sid, k_start), k in state.items():
            if not k["fired"] and k["n"] > 0 and k_start + size <= m - delay:
                k["fired"] = True
                k["emits"] += 1
                emits.append((k_sid, k_start, k["emits"], k["n"], seq))
    for (k_sid, k_start), k in state.items():
        if not k["fired"] and k["n"] > 0:
            emits.append((k_sid, k_start, 1, k["n"], None))
    return sorted(emits, key=repr)


def test_allowed_lateness_matches_model(spark, scratch_dir):
    rows = _log(5)
    base = write_tables(spark, scratch_dir, sensor_readings=rows)
    got = sorted(((r["sensor_id"], int(r["window_start"].timestamp()), r["emit_no"], r["cnt"], r["trigger_seq"])
                  for r in S.allowed_lateness(spark, base).collect()), key=repr)
    assert got == _lateness_model(rows)


def test_arrival_delay_profile_matches_exact_quantiles(spark, scratch_dir):
    import numpy as np

    rows = _log(3, n=300)
    base = write_tables(spark, scratch_dir, sensor_readings=rows)
    got = {r["sensor_id"]: r for r in S.arrival_delay_profile(spark, base).collect()}
    for sid in {r[1] for r in rows}:
        delays = sorted(int(r[4].timestamp() * 1000) - r[2] * 1000 for r in rows if r[1] == sid)
        row = got[sid]
        assert row["readings"] == len(delays) and row["max_delay_ms"] == delays[-1]
        assert row["p50_delay_ms"] == delays[int(np.ceil(0.5 * len(delays))) - 1]
        assert abs(row["late_share"] - sum(d > 2000 for d in delays) / len(delays)) < 1e-9
