"""Shop, marketing and advertising reports.

Values are compared exactly as stored: ``'PV'`` is not a page view, and a
province or channel spelled differently is a separate group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import reports
from eventide.operators.ordered import Scan, sequence_scan
from eventide.sources.tables import ad_clicks, app_events, user_behavior

PAGE_VIEWS_SQL = "SELECT COUNT(*) AS pv FROM user_behavior WHERE behavior = 'pv'"


def page_views(spark: SparkSession, base: str) -> DataFrame:
    """Total page views."""
    return reports.page_views(user_behavior(spark, base))


UNIQUE_VISITORS_SQL = "SELECT COUNT(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users with a page view."""
    return reports.unique_visitors(user_behavior(spark, base))


def unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based estimate of distinct page-viewing users (about 1% standard error)."""
    return reports.unique_visitors_approx(user_behavior(spark, base))


HOURLY_PAGE_VIEWS_SQL = """
SELECT to_timestamp(ts - ts % 3600) AS window_start, to_timestamp(ts - ts % 3600 + 3600) AS window_end,
       COUNT(*) AS pv FROM user_behavior WHERE behavior = 'pv' GROUP BY ts - ts % 3600"""


def hourly_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views per one-hour event-time window."""
    return reports.hourly_page_views(user_behavior(spark, base))


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT to_timestamp(ts - ts % 3600) AS window_start, to_timestamp(ts - ts % 3600 + 3600) AS window_end,
       COUNT(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv' GROUP BY ts - ts % 3600"""


def hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct page-viewing users per one-hour event-time window."""
    return reports.hourly_unique_visitors(user_behavior(spark, base))


RUNNING_DISTINCT_COUNT_SQL = """
WITH v AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, MIN(ts) AS ts FROM v GROUP BY user_id),
t AS (SELECT DISTINCT ts FROM v)
SELECT t.ts, CAST((SELECT COUNT(*) FROM f WHERE f.ts <= t.ts) AS BIGINT) AS uv FROM t"""


def running_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Running exact number of distinct page-viewing users, per distinct time."""
    return reports.running_distinct_users(user_behavior(spark, base))


MARKETING_BY_CHANNEL_SQL = "SELECT channel, behavior, COUNT(*) AS cnt FROM app_events GROUP BY channel, behavior"


def marketing_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """App marketing events per channel and behaviour."""
    return reports.count_by(app_events(spark, base), ["channel", "behavior"])


MARKETING_BY_BEHAVIOR_SQL = "SELECT behavior, COUNT(*) AS cnt FROM app_events GROUP BY behavior"


def marketing_by_behavior(spark: SparkSession, base: str) -> DataFrame:
    """App marketing events per behaviour over all channels."""
    return reports.count_by(app_events(spark, base), ["behavior"])


AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, COUNT(*) AS clicks FROM ad_clicks GROUP BY province, ad_id"


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Ad clicks per province and ad."""
    return reports.count_by(ad_clicks(spark, base), ["province", "ad_id"], "clicks")


TOP_ADS_PER_PROVINCE_SQL = """
SELECT province, CAST(rnk AS INTEGER) AS rank, ad_id, clicks FROM (
  SELECT province, ad_id, clicks, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS rnk
  FROM (SELECT province, ad_id, COUNT(*) AS clicks FROM ad_clicks GROUP BY province, ad_id)) WHERE rnk <= 2"""


def top_ads_per_province(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The two most-clicked ads per province (ties to the smaller ad id)."""
    counts = reports.count_by(ad_clicks(spark, base), ["province", "ad_id"], "clicks")
    return reports.top_per_group(counts, "province", "ad_id", "clicks", n)


AD_CLICK_BLACKLIST_SQL = """
SELECT user_id, ad_id, CAST(to_timestamp(ts - ts % 86400) AS DATE) AS day, COUNT(*) AS clicks,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM ad_clicks GROUP BY user_id, ad_id, ts - ts % 86400 HAVING COUNT(*) >= 20"""


def ad_click_blacklist(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    """Users who clicked one ad at least ``limit`` times within a UTC day (repeats counted).

    These are the candidates for a click-fraud blacklist. One grouped pass with
    partial aggregation, so a very active user or ad is reduced inside each task.
    """
    from pyspark.sql import functions as F

    clicks = ad_clicks(spark, base)
    day = F.col("ts") - F.pmod(F.col("ts"), F.lit(86400))
    return (clicks.groupBy("user_id", "ad_id", day.alias("_d"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("clicks") >= limit)
            .select("user_id", "ad_id", F.to_date(F.timestamp_seconds("_d")).alias("day"), "clicks",
                    "first_ts", "last_ts"))


TRENDING_ITEMS_SQL = """
WITH v AS (SELECT ts - ts % 300 - 300 * k AS w, item_id, COUNT(*) AS views
           FROM user_behavior, range(12) r(k) WHERE behavior = 'pv' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, item_id) AS rank FROM v)
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 3600) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 3"""


def trending_items(spark: SparkSession, base: str, n: int = 3, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """The ``n`` most-viewed items of each hour, every five minutes; the smaller item id wins a tie.

    Views are counted per item and slide first, so only counts are copied into
    the windows that hold them.
    """
    slide = F.col("ts") - F.pmod(F.col("ts"), F.lit(slide_s))
    counts = user_behavior(spark, base).where("behavior = 'pv'").groupBy("item_id", slide.alias("_slide")).agg(F.count("*").alias("_n"))
    starts = F.sequence(F.col("_slide") - (size_s - slide_s), F.col("_slide"), F.lit(slide_s).cast("bigint"))
    views = counts.select("item_id", "_n", F.explode(starts).alias("_w")).groupBy("_w", "item_id").agg(F.sum("_n").alias("views"))
    rank = F.row_number().over(Window.partitionBy("_w").orderBy(F.desc("views"), "item_id"))
    return views.withColumn("rank", rank).where(F.col("rank") <= n).select(
        F.timestamp_seconds("_w").alias("window_start"), F.timestamp_seconds(F.col("_w") + size_s).alias("window_end"), "rank", "item_id", "views")


INSTALL_ATTRIBUTION_SQL = """
WITH i AS (SELECT DISTINCT user_id, channel, ts FROM app_events WHERE behavior = 'install'),
c AS (SELECT i.user_id, i.channel, i.ts, arg_min(a.ad_id, (-a.ts, a.ad_id)) AS ad_id
      FROM i LEFT JOIN ad_clicks a ON a.user_id = i.user_id AND a.ts * 1000 <= i.ts AND a.ts * 1000 > i.ts - 86400000
      GROUP BY ALL)
SELECT channel, ad_id, COUNT(*) AS installs FROM c GROUP BY ALL"""


def install_attribution(spark: SparkSession, base: str, within_ms: int = 86_400_000) -> DataFrame:
    """Installs per channel and ad, each credited to the user's last ad click in the 24 hours before it.

    Installs and clicks form one sequence per user, in which a running maximum
    carries the last click forward: no install meets more than one click.
    """
    installs = app_events(spark, base).where("behavior = 'install'").select(
        "user_id", F.col("ts").alias("at"), F.lit(1).alias("side"), F.lit(None).cast("bigint").alias("ad_id"), "channel").distinct()
    clicks = ad_clicks(spark, base).select(
        "user_id", (F.col("ts") * 1000).alias("at"), F.lit(0).alias("side"), "ad_id", F.lit(None).cast("string").alias("channel")).distinct()
    click = F.when(F.col("side") == 0, F.struct(F.col("at").alias("at"), (-F.col("ad_id")).alias("ad")))
    seen = sequence_scan(clicks.unionByName(installs), ["user_id"], ["at", "side", "ad_id", "channel"], [Scan("_last", "max", click)], position=None)
    credited = F.when(F.col("_last.at") > F.col("at") - within_ms, -F.col("_last.ad"))
    return seen.where("side = 1").groupBy("channel", credited.alias("ad_id")).agg(F.count("*").alias("installs"))


PURCHASE_FUNNEL_SQL = """
WITH p AS (SELECT category_id, user_id, item_id, MIN(ts) AS seen FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT p.*, (SELECT MIN(ts) FROM user_behavior b WHERE b.category_id = p.category_id AND b.user_id = p.user_id
                   AND b.item_id = p.item_id AND b.behavior = 'cart' AND b.ts >= p.seen) AS cart,
             (SELECT MAX(ts) FROM user_behavior b WHERE b.category_id = p.category_id AND b.user_id = p.user_id
              AND b.item_id = p.item_id AND b.behavior = 'buy' AND b.ts >= p.seen) AS buy FROM p)
SELECT category_id, COUNT(*) AS viewed, COUNT(cart) AS carted, COUNT(buy) AS bought, COUNT(*) FILTER (WHERE buy >= cart) AS cart_bought
FROM c GROUP BY category_id"""


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per category, viewed items that the same user then put in the cart or bought, and carts that led to a purchase.

    A path is one user's item. Its first view and last cart and purchase settle
    all but the last count; for that, carts are matched with the span between
    first view and last purchase.
    """
    path = ["category_id", "user_id", "item_id"]
    events = user_behavior(spark, base)

    def at(kind: str) -> Column:
        return F.when(F.col("behavior") == kind, F.col("ts"))

    paths = events.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy(*path).agg(
        F.min(at("pv")).alias("seen"), F.max(at("cart")).alias("cart"), F.max(at("buy")).alias("buy")).where("seen is not null")
    led = events.where("behavior = 'cart'").select(*path, "ts").join(paths.where("buy >= seen"), path).where("ts between seen and buy")
    led = led.select(*path).distinct().groupBy("category_id").agg(F.count("*").alias("cart_bought"))
    reached = paths.groupBy("category_id").agg(F.count("*").alias("viewed"), F.count_if(F.expr("cart >= seen")).alias("carted"),
                                               F.count_if(F.expr("buy >= seen")).alias("bought"))
    return reached.join(led, "category_id", "left").select(
        "category_id", "viewed", "carted", "bought", F.coalesce("cart_bought", F.lit(0)).alias("cart_bought"))
