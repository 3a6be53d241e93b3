"""Session helpers: the checkpoint folder and fresh scratch folders."""

from eventide.session import require_checkpoint_dir, scratch_path, shuffle_partitions


def test_checkpoint_folder_and_scratch_paths(spark):
    folder = require_checkpoint_dir(spark)
    assert folder
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(folder.rstrip("/")) and "/eventide-runs/job-" in a
    assert shuffle_partitions(spark) == 4


def test_table_stream_reads_a_single_file_table(spark, data_dir, scratch_dir):
    import os

    from eventide.sources.tables import SCHEMAS
    from eventide.streaming.runner import run_available, table_stream

    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch_dir, "copy")
    run_available(table_stream(spark, base, "rule_changes", SCHEMAS["rule_changes"]), out,
                  os.path.join(scratch_dir, "ckpt"))
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(base, "rule_changes.parquet")).count()
