"""Plan checks: filters and column pruning reach the Parquet scan; native jobs stay in the JVM."""

import re

from eventide.plans import sensor_jobs, shop_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> str:
    return re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)


def test_filter_and_projection_reach_the_scan(spark, small_dir):
    plan = _plan(sensor_jobs.filter_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(vc)]" in plan
    views = _plan(shop_jobs.page_views(spark, small_dir))
    assert "EqualTo(behavior,pv)" in views
    assert _read_schema(views) == "struct<behavior:string>"
    words = _plan(text_jobs.word_count(spark, small_dir))
    assert _read_schema(words) == "struct<line:string>"


def test_native_jobs_have_no_python_nodes(spark, small_dir):
    for job in (sensor_jobs.group_sum, sensor_jobs.tumble_sum, sensor_jobs.dedup_first,
                shop_jobs.top_ads_per_province, text_jobs.word_count):
        plan = _plan(job(spark, small_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan
        assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan


def test_grouped_jobs_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(shop_jobs.ad_clicks_by_province(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
