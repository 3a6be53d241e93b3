"""Streaming jobs: a restarted word count equals the batch count; append-only output equals the batch filter."""

import os



from eventide.operators.reports import word_count
from eventide.streaming.jobs import current_word_counts, run_word_count, stream_sensor_filter
from helpers import arrival, bag, readings

# Made-up text lines, with repeats, empty lines, tabs and two spellings of one word.
LINES = ["a b  a", "", "   ", "b\tc a", "café café café", "a", "x y z", "a b"]


def test_restarted_word_count_counts_each_line_once(spark, scratch_dir):
    source, sink, ckpt = (os.path.join(scratch_dir, d) for d in ("source", "sink", "checkpoint"))
    rows = [(i + 1, line, arrival(i)) for i, line in enumerate(LINES)]
    for part in range(4):
        chunk = rows[part * 2:(part + 1) * 2]
        spark.createDataFrame(chunk, "line_id bigint, line string, arrived_at timestamp").coalesce(1) \
            .write.mode("append").parquet(source)
        if part == 1:
            run_word_count(spark, source, sink, ckpt)
    run_word_count(spark, source, sink, ckpt)
    streamed = bag(current_word_counts(spark, sink).collect())
    batch = bag(word_count(spark.createDataFrame(rows, "line_id bigint, line string, arrived_at timestamp"))
                .collect())
    assert streamed == batch
    assert dict(current_word_counts(spark, sink).collect())["a"] == 5


def test_append_only_stream_equals_batch_filter(spark, scratch_dir):
    base = readings(spark, scratch_dir, [("sensor_1", 1, 5), ("sensor_2", 2, 6), ("sensor_1", 3, None),
                                         (" sensor_1", 4, 7), ("sensor_1", 5, 8)])
    got = sorted(tuple(r) for r in stream_sensor_filter(spark, base).collect())
    assert got == [(1, "sensor_1", 1, 5), (3, "sensor_1", 3, None), (5, "sensor_1", 5, 8)]


def test_stateful_running_levels_equal_batch(spark, scratch_dir):
    from eventide.plans import sensor_jobs
    from eventide.sources.tables import SCHEMAS
    from eventide.streaming.runner import file_stream, run_available
    from eventide.streaming.stateful import STATE_STORE_CONF, running_levels

    for k, v in STATE_STORE_CONF.items():
        spark.conf.set(k, v)
    rows = [("sensor_1", 1, 10), ("sensor_2", 2, 30), ("sensor_1", 3, 25), ("sensor_1", 4, None),
            ("sensor_2", 5, 31), ("sensor_1", 6, 12), ("sensor_2", 7, 50), ("sensor_1", 8, 13)]
    base = readings(spark, os.path.join(scratch_dir, "table"), rows)
    table = spark.read.parquet(os.path.join(base, "sensor_readings.parquet"))
    source = os.path.join(scratch_dir, "landing")
    for lo in range(1, 9, 3):
        table.where(f"seq >= {lo} AND seq < {lo + 3}").coalesce(1).write.mode("append").parquet(source)
    stream = file_stream(spark, source, SCHEMAS["sensor_readings"], max_files_per_trigger=1)
    out = os.path.join(scratch_dir, "out")
    run_available(running_levels(stream), out, os.path.join(scratch_dir, "ckpt"))
    streamed = spark.read.parquet(out)
    totals = bag(streamed.select("seq", "sensor_id", "vc", "total").collect())
    assert totals == bag(sensor_jobs.running_sum(spark, base).collect())
    jumps = bag(streamed.where("jump").select("seq", "sensor_id", "vc", "prev_vc").collect())
    assert jumps == bag(sensor_jobs.jump_alert(spark, base).select("seq", "sensor_id", "vc", "prev_vc").collect())


def test_streamed_late_rows_equal_batch_when_each_reading_is_a_batch(spark, scratch_dir):
    from eventide.plans import sensor_jobs
    from eventide.sources.tables import SCHEMAS
    from eventide.streaming.lateness import tag_late_readings
    from eventide.streaming.runner import file_stream, run_available

    times = [1, 4, 7, 8, 2, 5, 11, 12, 3, 30]
    base = readings(spark, os.path.join(scratch_dir, "table"), [("sensor_1", t, 1) for t in times])
    table = spark.read.parquet(os.path.join(base, "sensor_readings.parquet"))
    source = os.path.join(scratch_dir, "landing")
    for seq in range(1, len(times) + 1):
        table.where(f"seq = {seq}").coalesce(1).write.mode("append").parquet(source)
    stream = file_stream(spark, source, SCHEMAS["sensor_readings"], max_files_per_trigger=1)
    out = os.path.join(scratch_dir, "tagged")
    run_available(tag_late_readings(stream), out, os.path.join(scratch_dir, "ckpt"))
    streamed = sorted(r["seq"] for r in spark.read.parquet(out).where("too_late").collect())
    batch = sorted(r["seq"] for r in sensor_jobs.late_rows_output(spark, base).collect())
    assert streamed == batch == [9]
