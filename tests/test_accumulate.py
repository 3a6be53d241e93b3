"""A caller's own aggregates: the same results however a key's rows are cut, and on keys that are null or spread over tasks."""

import random

from eventide.operators.accumulate import accumulate
from eventide.plans.level_jobs import LargestRises


def brute(series):
    """The two largest rises among all runs that can't be extended."""
    runs = [[series[0]]]
    for point in series[1:]:
        if point[1] > runs[-1][-1][1]:
            runs[-1].append(point)
        else:
            runs.append([point])
    rises = sorted((r[0][1] - r[-1][1], r[0][0], r[-1][0]) for r in runs if len(r) > 1)[:2]
    return [(rank, start, end, -gain) for rank, (gain, start, end) in enumerate(rises, 1)]


def test_largest_rises_merge_at_any_cut():
    rng = random.Random(1)
    rises = LargestRises()
    for _ in range(300):
        series = [(t, rng.randrange(12)) for t in range(rng.randint(1, 25))]
        states = [rises.create()]
        for ts, vc in series:
            if rng.random() < 0.3:
                states.append(rises.create())
            states[-1] = rises.add(states[-1], {"ts": ts, "vc": vc})
        state = states[0]
        for later in states[1:]:
            state = rises.merge(state, later)
        assert rises.finish(state) == brute(series) and len(state) <= 4


def test_accumulate_spreads_a_key_over_tasks(spark):
    rng = random.Random(2)
    rows = [(name, t, rng.randrange(50)) for name in ("hot", None) for t in range(400 if name else 30)] + [("flat", 1, 5), ("flat", 2, 5)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "name string, ts long, vc int").repartition(6)
    got = sorted((tuple(r) for r in accumulate(table, ["name"], ["ts"], ["vc"], LargestRises()).collect()), key=str)
    want = [(name, *rise) for name in ("hot", None) for rise in brute([r[1:] for r in rows if r[0] == name])]
    assert got == sorted(want, key=str)
    assert accumulate(table.where("ts < 0"), ["name"], ["ts"], ["vc"], LargestRises()).count() == 0


def test_accumulate_completes_many_keys_in_one_pass(spark):
    """A task goes through its keys in one call, however many there are, also where a key is a time."""
    table = spark.range(30_000).selectExpr("timestamp_seconds(id div 2) AS at", "id AS ts", "cast(id % 2 AS int) AS vc")
    found = accumulate(table, ["at"], ["ts"], ["vc"], LargestRises())
    assert "FlatMapGroups" not in found._jdf.queryExecution().toString()
    assert found.where("unix_seconds(at) * 2 = start_ts AND end_ts = start_ts + 1").count() == found.count() == 15_000
