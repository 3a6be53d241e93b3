"""Parsers, splitters, partitioning properties and the distinct-count estimate."""

import os

from pyspark.sql import functions as F

from eventide.functions.parsing import parse_sensor_csv, parse_sensor_json
from eventide.functions.text import comma_space_tokens, space_words, split_drop_trailing
from eventide.plans import sensor_jobs as S
from eventide.plans import shop_jobs


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_csv(spark):
    # Made-up message values covering the malformed shapes a topic can carry.
    values = ["s1,5,3", "s1,-5,-1", "s1,5", "s1,5,3,4", ",5,3", "s1, 5,3", "s1,5,3\r", "s1,+5,3",
              "s1,5,3000000000", "s1,99999999999999999999,3", "s1,5,3.0", "", "sénsor,5,3"]
    got = [(r.valid, r.sensor_id, r.ts, r.vc) for r in _one(spark, parse_sensor_csv, values)]
    assert got[0] == (True, "s1", 5, 3)
    assert got[1] == (True, "s1", -5, -1)
    assert [g[0] for g in got[2:12]] == [False] * 10
    assert got[12] == (True, "sénsor", 5, 3)


def test_strict_json(spark):
    # Made-up message values: valid shapes first, then each invalid shape.
    values = ['{"id":"s1","ts":5,"vc":3}', '{"vc":null,"ts":5,"id":"s1","x":1}', '{"id":"s1","ts":5}',
              '{"id":"s1","ts":"5","vc":3}', '{"id":"s1","ts":5,"vc":3.5}', '{"id":null,"ts":5}',
              '{"ts":5}', '[1,2]', '{"id":"s1","ts":5,', '{"id":"s1","ts":5,"vc":3000000000}', '{"id":7,"ts":5}']
    got = [(r.valid, r.sensor_id, r.ts, r.vc) for r in _one(spark, parse_sensor_json, values)]
    assert got[:3] == [(True, "s1", 5, 3), (True, "s1", 5, None), (True, "s1", 5, None)]
    assert all(not g[0] for g in got[3:])


def test_splitters(spark):
    assert _one(spark, lambda c: split_drop_trailing(c, "_"), ["sensor_1", "_a__b__", "_", "", "a_\r"]) == [
        ["sensor", "1"], ["", "a", "", "b"], [], [], ["a", "\r"]]
    assert _one(spark, space_words, ["  a  b\tc ", "", "   "]) == [["a", "b\tc"], [], []]
    assert _one(spark, comma_space_tokens, ["a,b c,,d ", ",,"]) == [["a", "b", "c", "d"], []]


def test_partitioning_keeps_rows_and_groups_keys(spark, small_dir):
    rows = S.sensor_readings(spark, small_dir)
    total = rows.count()
    by_key = S.partition_by_key(spark, small_dir, n=5)
    assert by_key.count() == total
    assert by_key.groupBy("sensor_id").agg(F.countDistinct("part").alias("p")).where("p > 1").count() == 0
    random_a = S.partition_random(spark, small_dir, n=5, seed=7).select("seq", "part")
    random_b = S.partition_random(spark, small_dir, n=5, seed=7).select("seq", "part")
    assert sorted(random_a.collect()) == sorted(random_b.collect())
    even = S.partition_even(spark, small_dir, n=6)
    sizes = [r["count"] for r in even.groupBy("part").count().collect()]
    assert sum(sizes) == total and max(sizes) - min(sizes) <= 0.01 * total / 6 + 1


def test_distinct_estimate_within_bound(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = shop_jobs.unique_visitors(spark, base).first()["uv"]
    estimate = shop_jobs.unique_visitors_approx(spark, base).first()["uv_estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_ordered_rule_lookup_equals_broadcast(spark, small_dir, monkeypatch):
    from eventide.operators import joins
    from eventide.sources.tables import rule_changes, sensor_readings

    data, rules = sensor_readings(spark, small_dir), rule_changes(spark, small_dir)
    small = joins.latest_rule(data, rules, "arrived_at", ["arrived_at", "seq"], ["seq"], "value")
    monkeypatch.setattr(joins, "BROADCAST_RULES", 10)
    ordered = joins.latest_rule(data, rules, "arrived_at", ["arrived_at", "seq"], ["seq"], "value")
    assert sorted(map(tuple, small.select("seq", "rule_value").collect())) == sorted(map(tuple, ordered.select("seq", "rule_value").collect()))


def test_table_is_read_though_a_view_has_its_name(spark, small_dir, odd_dir):
    S.sql_view(spark, odd_dir).count()
    assert S.catalog_table_query(spark, small_dir).count() == S.sensor_readings(spark, small_dir).count()


def test_user_mean_in_sql(spark, small_dir):
    S.udaf_avg(spark, small_dir)
    assert spark.sql("SELECT level_mean(t, n) FROM VALUES (10L, 2L), (5L, 1L) AS v(t, n)").first()[0] == 5.0


def test_stopped_stream_raises(spark, small_dir, scratch_dir):
    import pytest

    from eventide.sources.tables import SCHEMAS
    from eventide.streaming.runner import run_available, table_stream

    stream = table_stream(spark, small_dir, "sensor_readings", SCHEMAS["sensor_readings"])
    with pytest.raises(TimeoutError):
        run_available(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", timeout_s=0.001)


def test_all_pairs_can_be_read_from_the_ranges(spark, scratch_dir):
    from eventide.plans import pattern_jobs
    from helpers import readings

    names = [1, 2, 1, 3, 1, 2, 2, 1, 2, 1]
    base = readings(spark, scratch_dir, [(f"sensor_{n}", 100 * i, 1) for i, n in enumerate(names)])
    later = lambda a, b: sorted((i + 1, j + 1) for i, x in enumerate(names) for j, y in enumerate(names) if i < j and (x, y) == (a, b))

    def pairs(rows):
        at = {r["pos"]: r["seq"] for r in rows if r["pos"] is not None}
        return sorted((r["seq"], at[p]) for r in rows if r["from_pos"] is not None for p in range(r["from_pos"], r["to_pos"] + 1))

    assert pairs(pattern_jobs.follower_ranges(spark, base).collect()) == later(1, 2)
    assert pairs(pattern_jobs.later_ranges(spark, base).collect()) == later(1, 1)
    assert pairs(pattern_jobs.stretch_ranges(spark, base).collect()) == sorted(later(1, 1) + [(i + 1, i + 1) for i, n in enumerate(names) if n == 1])
