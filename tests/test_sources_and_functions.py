"""Text and CSV readers, the registered table function, and a watermarked stream."""

import os

from pyspark.sql import functions as F

from eventide.functions.udfs import register_split_pieces
from eventide.sources.files import read_delimited, read_lines
from eventide.streaming.jobs import stream_window_counts
from eventide.streaming.runner import file_stream, run_available


def test_text_and_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("sensor_1,1,10\nsensor_2,2,-3\nbroken,x,1\nsensor_1,3\n")
    assert [r.value for r in read_lines(spark, path).collect()][:2] == ["sensor_1,1,10", "sensor_2,2,-3"]
    rows = read_delimited(spark, path, "id string, ts bigint, vc int").collect()
    assert [(r.id, r.ts, r.vc) for r in rows] == [("sensor_1", 1, 10), ("sensor_2", 2, -3)]


def test_registered_table_function(spark):
    register_split_pieces(spark)
    spark.createDataFrame([("sensor_1",), ("_a__",), ("_",)], "id string").createOrReplaceTempView("ids")
    got = spark.sql("SELECT id, p.pos, p.word FROM ids, LATERAL split_pieces(id) p").collect()
    assert sorted(tuple(r) for r in got) == [("_a__", 1, ""), ("_a__", 2, "a"), ("sensor_1", 1, "sensor"),
                                             ("sensor_1", 2, "1")]


def test_watermarked_stream_counts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "events")
    rows = [("s1", 1), ("s1", 2), ("s2", 3), ("s1", 6), ("s1", 30)]
    spark.createDataFrame(rows, "id string, ts long").withColumn("t", F.timestamp_seconds("ts")) \
        .coalesce(1).write.parquet(source)
    stream = file_stream(spark, source, "id string, ts long, t timestamp")
    out = os.path.join(scratch_dir, "out")
    run_available(stream_window_counts(stream, ["id"], "t", "5 seconds", "2 seconds"), out,
                  os.path.join(scratch_dir, "ckpt"), output_mode="update")
    got = spark.read.parquet(out).groupBy("id", "window_start").agg(F.max("cnt").alias("cnt"))
    assert sorted((r.id, int(r.window_start.timestamp()), r.cnt) for r in got.collect()) == [
        ("s1", 0, 2), ("s1", 5, 1), ("s1", 30, 1), ("s2", 0, 1)]


def test_window_label(spark):
    from eventide.functions.time import window_label

    df = spark.createDataFrame([(0, 5)], "s long, e long").select(
        F.timestamp_seconds("s").alias("s"), F.timestamp_seconds("e").alias("e"))
    assert df.select(window_label("s", "e")).first()[0] == "[1970-01-01 00:00:00, 1970-01-01 00:00:05)"
