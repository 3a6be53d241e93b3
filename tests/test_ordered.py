import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Scan, sequence_scan


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot key holding about half of the rows, a few cold ones, a null key
        key = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        v = None if rng.random() < 0.1 else rng.randint(-5, 50)
        rows.append((i, key, rng.randint(0, 30), v))
    return rows


def test_keyed_scan_matches_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "seq long, k string, t long, v int")
    scans = [Scan("s", "sum", F.col("v")), Scan("c", "count", F.col("v")),
             Scan("mx", "max", F.col("v")), Scan("mxe", "max", F.col("v"), inclusive=False),
             Scan("mn", "min", F.col("v")), Scan("f", "first", F.col("v")),
             Scan("p", "prev", F.col("v")), Scan("nx", "next", F.col("v"))]
    got = sequence_scan(df, ["k"], ["t", "seq"], scans, n_chunks=13)
    w = Window.partitionBy("k").orderBy("t", "seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum("v").over(run).alias("s"), F.count("v").over(run).alias("c"),
                     F.max("v").over(run).alias("mx"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mxe"),
                     F.min("v").over(run).alias("mn"), F.first("v").over(run).alias("f"),
                     F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("nx"),
                     F.row_number().over(w).alias("_pos"))
    cols = ["seq", "s", "c", "mx", "mxe", "mn", "f", "p", "nx", "_pos"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_global_scan_matches_single_window(spark):
    df = spark.createDataFrame(_rows(300, 3), "seq long, k string, t long, v int")
    scans = [Scan("mxe", "max", F.col("t"), inclusive=False), Scan("p", "prev", F.col("k")),
             Scan("nx", "next", F.col("seq"))]
    got = sequence_scan(df, [], ["t", "seq"], scans, n_chunks=9)
    w = Window.orderBy("t", "seq")
    want = df.select("seq", F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mxe"),
                     F.lag("k").over(w).alias("p"), F.lead("seq").over(w).alias("nx"),
                     F.row_number().over(w).alias("_pos"))
    cols = ["seq", "mxe", "p", "nx", "_pos"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), chunks=st.integers(1, 23), n=st.integers(1, 300))
def test_scan_matches_windows_for_any_chunking(spark, seed, chunks, n):
    df = spark.createDataFrame(_rows(n, seed), "seq long, k string, t long, v int")
    got = sequence_scan(df, ["k"], ["t", "seq"], [Scan("s", "sum", F.col("v")), Scan("p", "prev", F.col("v")),
                                                  Scan("nx", "next", F.col("seq"))], n_chunks=chunks)
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.select("seq", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.lag("v").over(w).alias("p"), F.lead("seq").over(w).alias("nx"),
                     F.row_number().over(w).alias("_pos"))
    cols = ["seq", "s", "p", "nx", "_pos"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
