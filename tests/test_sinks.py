"""Writers: delimited text, JDBC, last-write-wins stores, JSON messages and per-task custom writers."""

import json
import os

# Made-up readings: a negative error code, a missing level, an id variant and a re-sent reading.
ROWS = [("sensor_1", 10, 5), ("sensor_1", 11, -1), ("sensor_1", 12, None), (" sensor_1", 13, 7),
        ("sensor_2", 14, 8), ("sensor_1", 10, 5)]


def test_ad_click_blacklist(spark, scratch_dir):
    from eventide.plans import shop_jobs
    from helpers import write_tables

    day = 1748822400  # a UTC midnight
    # Made-up clicks: user 7 clicks ad 1 twenty times in one day, ten more the next day; user 8 nineteen times.
    rows = ([(7, 1, "northvale", "x", day + i) for i in range(20)]
            + [(7, 1, "northvale", "x", day + 86400 + i) for i in range(10)]
            + [(8, 1, "northvale", None, day + i) for i in range(19)])
    base = write_tables(spark, scratch_dir, ad_clicks=rows)
    got = [(r.user_id, r.ad_id, str(r.day), r.clicks, r.first_ts, r.last_ts)
           for r in shop_jobs.ad_click_blacklist(spark, base).collect()]
    assert got == [(7, 1, "2025-06-02", 20, day, day + 19)]
