"""Jobs over the login, order and payment-receipt logs.

Order of a key's events is ``(event_time, arrived_at, seq)``; arrival order is
``(arrived_at, seq)``. Event types compare exactly ('FAIL' and 'PAY' are other
types).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins
from eventide.operators.ordered import Scan, sequence_scan
from eventide.session import scratch_path
from eventide.sinks.writers import write_outputs
from eventide.sources.tables import login_events, order_events, receipts

EVENT_ORDER = ["event_time", "arrived_at", "seq"]

FAILED_LOGIN_BURSTS_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, arrived_at, seq) AS pos
           FROM login_events),
f AS (SELECT *, pos - row_number() OVER (PARTITION BY user_id ORDER BY event_time, arrived_at, seq) AS run
      FROM e WHERE event_type = 'fail')
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, CAST(b.pos - a.pos + 1 AS INTEGER) AS n_fails,
       a.event_time AS first_time, b.event_time AS last_time
FROM f a JOIN f b ON a.user_id = b.user_id AND a.run = b.run AND b.pos > a.pos
WHERE b.event_time - a.event_time < 2"""


def failed_login_bursts(spark: SparkSession, base: str, within_s: int = 2) -> DataFrame:
    """Every stretch of two or more adjacent failed logins of a user spanning under 2 s.

    Failures are numbered within their user's sequence (position) and within
    the user's failures; adjacent failures share ``position - failure number``
    (a run id). The second numbering runs on a subset of the first pass's
    chunks, so it needs no new range exchange. A stretch is then a pair of
    failures of one run less than ``within_s`` apart: a band join on the run
    and a time bucket of that width (and the next bucket), which only pairs
    failures that are close in time, so the work follows the matches.
    """
    ev = login_events(spark, base).select("user_id", "event_type", *EVENT_ORDER)
    pos = sequence_scan(ev, ["user_id"], EVENT_ORDER, [], position="_pos", keep_chunks=True)
    fails = pos.where(F.col("event_type") == "fail")
    # Failures are a subset of the user's sequence, so they reuse its chunks.
    fails = sequence_scan(fails, ["user_id"], EVENT_ORDER, [], position="_fpos")
    fails = fails.select("user_id", (F.col("_pos") - F.col("_fpos")).alias("_run"), "_fpos", "seq", "event_time",
                         F.floor(F.col("event_time") / within_s).cast("bigint").alias("_bk"))
    first = fails.select("user_id", "_run", "_bk", F.col("_fpos").alias("_p1"), F.col("seq").alias("first_seq"),
                         F.col("event_time").alias("first_time"))
    last = fails.select("user_id", "_run", F.col("_fpos").alias("_p2"), F.col("seq").alias("last_seq"),
                        F.col("event_time").alias("last_time"),
                        F.explode(F.array(F.col("_bk"), F.col("_bk") - 1)).alias("_bk"))
    pairs = first.join(last, ["user_id", "_run", "_bk"]).where(
        (F.col("_p2") > F.col("_p1")) & (F.col("last_time") - F.col("first_time") < within_s))
    return pairs.select("user_id", "first_seq", "last_seq",
                        (F.col("_p2") - F.col("_p1") + 1).cast("int").alias("n_fails"), "first_time", "last_time")


ORDER_PAYMENT_TIMEOUT_SQL = """
WITH e AS (SELECT *, lead(event_type) OVER w AS nt, lead(event_time) OVER w AS nts, lead(seq) OVER w AS nseq
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, arrived_at, seq))
SELECT order_id, seq AS create_seq, nseq AS pay_seq, 'paid' AS status FROM e
WHERE event_type = 'create' AND nts IS NOT NULL AND nts - event_time < 900 AND nt = 'pay'
UNION ALL
SELECT order_id, seq, CAST(NULL AS BIGINT), 'timeout' FROM e
WHERE event_type = 'create' AND (nts IS NULL OR nts - event_time >= 900)"""


def order_payment_outputs(spark: SparkSession, base: str, limit_s: int = 900) -> tuple[DataFrame, DataFrame]:
    """Paid creates (main output) and timed-out creates (second output).

    Each create is judged by its order's very next event: a ``pay`` under the
    limit is paid, no next event within the limit is a timeout, anything else
    ends the partial match silently.
    """
    ev = order_events(spark, base).select("order_id", "event_type", *EVENT_ORDER)
    nxt = F.struct(F.col("event_type").alias("t"), F.col("event_time").alias("at"), F.col("seq").alias("seq"))
    s = sequence_scan(ev, ["order_id"], EVENT_ORDER, [Scan("_n", "next", nxt)], position=None)
    creates = s.where(F.col("event_type") == "create")
    in_time = F.col("_n").isNotNull() & (F.col("_n.at") - F.col("event_time") < limit_s)
    paid = creates.where(in_time & (F.col("_n.t") == "pay")).select(
        "order_id", F.col("seq").alias("create_seq"), F.col("_n.seq").alias("pay_seq"), F.lit("paid").alias("status"))
    timeout = creates.where(~in_time).select(
        "order_id", F.col("seq").alias("create_seq"), F.lit(None).cast("bigint").alias("pay_seq"),
        F.lit("timeout").alias("status"))
    return paid, timeout


def order_payment_timeout(spark: SparkSession, base: str) -> DataFrame:
    """Both outputs of the unpaid-order job as one table with a ``status`` column."""
    paid, timeout = order_payment_outputs(spark, base)
    return paid.unionByName(timeout)


RECONCILE_PAYMENTS_SQL = """
WITH RECURSIVE m AS (
  SELECT tx_id, 0 AS side, arrived_at, seq, order_id FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
  UNION ALL SELECT tx_id, 1, arrived_at, seq, NULL FROM receipts),
o AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY arrived_at, side, seq) AS pos FROM m),
walk(tx_id, pos, side, seq, order_id, w_side, w_seq, w_order, matched) AS (
  SELECT tx_id, pos, side, seq, order_id, side, seq, order_id, false FROM o WHERE pos = 1
  UNION ALL
  SELECT o.tx_id, o.pos, o.side, o.seq, o.order_id,
         CASE WHEN walk.w_side IS NOT NULL AND walk.w_side <> o.side THEN NULL ELSE o.side END,
         CASE WHEN walk.w_side IS NOT NULL AND walk.w_side <> o.side THEN walk.w_seq ELSE o.seq END,
         CASE WHEN walk.w_side IS NOT NULL AND walk.w_side <> o.side THEN walk.w_order ELSE o.order_id END,
         walk.w_side IS NOT NULL AND walk.w_side <> o.side
  FROM walk JOIN o ON o.tx_id = walk.tx_id AND o.pos = walk.pos + 1)
SELECT tx_id, CASE WHEN side = 0 THEN order_id ELSE w_order END AS order_id,
       CASE WHEN side = 0 THEN seq ELSE w_seq END AS order_seq,
       CASE WHEN side = 1 THEN seq ELSE w_seq END AS receipt_seq
FROM walk WHERE matched"""


def reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    """Match payment events with provider receipts on payment id, whichever arrives first.

    Order events with a null or empty payment id are dropped; every other
    order event (any type) and every receipt takes part.
    """
    orders = (order_events(spark, base).where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
              .select("tx_id", "arrived_at", F.col("seq").alias("order_seq"), "order_id"))
    recs = receipts(spark, base).select("tx_id", "arrived_at", F.col("seq").alias("receipt_seq"))
    orders = orders.withColumn("_tie", F.col("order_seq"))
    recs = recs.withColumn("_tie", F.col("receipt_seq"))
    m = joins.reconcile(orders, recs, "tx_id", "arrived_at", "_tie", ["order_id", "order_seq"], ["receipt_seq"])
    return m.select("tx_id", "order_id", "order_seq", "receipt_seq")


UNION_TAGGED_SQL = """
SELECT 'order' AS source, seq, tx_id, event_type, event_time, arrived_at FROM order_events
UNION ALL
SELECT 'receipt', seq, tx_id, pay_channel, event_time, arrived_at FROM receipts"""


def union_tagged(spark: SparkSession, base: str) -> DataFrame:
    """Order events and receipts mapped to one common type with a source tag."""
    cols = ["seq", "tx_id", "event_type", "event_time", "arrived_at"]
    o = order_events(spark, base).select(F.lit("order").alias("source"), *cols)
    r = receipts(spark, base).select(F.lit("receipt").alias("source"), "seq", "tx_id",
                                     F.col("pay_channel").alias("event_type"), "event_time", "arrived_at")
    return o.unionByName(r)


HOURLY_ORDER_FUNNEL_SQL = """
WITH t AS (SELECT order_id, seq, event_type, event_time, arrived_at,
                  lead(event_type) OVER w AS nt, lead(event_time) OVER w AS nts
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, arrived_at, seq))
SELECT to_timestamp(event_time - event_time % 3600) AS hour,
       COUNT(*) FILTER (WHERE event_type = 'create') AS created,
       COUNT(*) FILTER (WHERE event_type = 'pay') AS pay_events,
       COUNT(*) FILTER (WHERE event_type = 'cancel') AS cancelled,
       COUNT(*) FILTER (WHERE event_type = 'create' AND nt = 'pay' AND nts - event_time < 900) AS paid_in_time
FROM t GROUP BY event_time - event_time % 3600"""


def hourly_order_funnel(spark: SparkSession, base: str, limit_s: int = 900) -> DataFrame:
    """Per hour of event time: orders created, payment events, cancellations, and creates paid in time.

    "Paid in time" is the unpaid-order rule (the order's very next event is a
    ``pay`` less than ``limit_s`` later), so the funnel and the timeout job
    agree. The next-event lookup is the chunked scan; the hourly counts are a
    partial aggregate.
    """
    ev = order_events(spark, base).select("order_id", "event_type", *EVENT_ORDER)
    nxt = F.struct(F.col("event_type").alias("t"), F.col("event_time").alias("at"))
    s = sequence_scan(ev, ["order_id"], EVENT_ORDER, [Scan("_n", "next", nxt)], position=None)
    et = F.col("event_type")
    in_time = (et == "create") & (F.col("_n.t") == "pay") & (F.col("_n.at") - F.col("event_time") < limit_s)
    hour = F.col("event_time") - F.pmod(F.col("event_time"), F.lit(3600))
    return (s.groupBy(hour.alias("_h"))
            .agg(F.count(F.when(et == "create", 1)).alias("created"),
                 F.count(F.when(et == "pay", 1)).alias("pay_events"),
                 F.count(F.when(et == "cancel", 1)).alias("cancelled"),
                 F.count(F.when(in_time, 1)).alias("paid_in_time"))
            .select(F.timestamp_seconds("_h").alias("hour"), "created", "pay_events", "cancelled", "paid_in_time"))


ORDER_PAYMENT_ROUTED_SQL = """
WITH e AS (SELECT *, lead(event_type) OVER w AS nt, lead(event_time) OVER w AS nts, lead(seq) OVER w AS nseq, lead(tx_id) OVER w AS ntx
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, arrived_at, seq))
SELECT 'paid' AS output, order_id, seq AS create_seq, event_time AS create_time, nseq AS pay_seq, nts AS pay_time, ntx AS tx_id,
       CAST(NULL AS BIGINT) AS timeout_time
FROM e WHERE event_type = 'create' AND nts - event_time < 900 AND nt = 'pay'
UNION ALL
SELECT 'timeout', order_id, seq, event_time, NULL, NULL, NULL, event_time + 900
FROM e WHERE event_type = 'create' AND (nts IS NULL OR nts - event_time >= 900)"""


def order_payment_routed(spark: SparkSession, base: str, limit_s: int = 900) -> DataFrame:
    """Paid orders with their payment and timed-out orders with their deadline, each written to its own folder.

    The rule is that of ``order_payment_outputs``; ``output`` tells the two apart.
    """
    ev = order_events(spark, base).select("order_id", "event_type", "tx_id", *EVENT_ORDER)
    nxt = F.struct("event_type", "event_time", "seq", "tx_id")
    creates = sequence_scan(ev, ["order_id"], EVENT_ORDER, [Scan("_n", "next", nxt)], position=None).where("event_type = 'create'")
    in_time = F.col("_n").isNotNull() & (F.col("_n.event_time") - F.col("event_time") < limit_s)
    status = F.when(~in_time, "timeout").when(F.col("_n.event_type") == "pay", "paid")
    judged = creates.select(status.alias("output"), "order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("create_time"), "_n")
    paid = F.col("output") == "paid"
    rows = judged.where("output is not null").select(
        "output", "order_id", "create_seq", "create_time", F.when(paid, F.col("_n.seq")).alias("pay_seq"),
        F.when(paid, F.col("_n.event_time")).alias("pay_time"), F.when(paid, F.col("_n.tx_id")).alias("tx_id"),
        F.when(~paid, F.col("create_time") + limit_s).alias("timeout_time"))
    written = write_outputs({name: rows.where(F.col("output") == name) for name in ("paid", "timeout")}, scratch_path(spark, "order-payments"))
    return written["paid"].unionByName(written["timeout"])


PAYMENT_EXCEPTIONS_SQL = """
WITH p AS (SELECT DISTINCT order_id, nullif(tx_id, '') AS tx_id FROM order_events WHERE lower(event_type) = 'pay'),
r AS (SELECT nullif(tx_id, '') AS tx_id, COUNT(*) AS n FROM receipts GROUP BY 1)
SELECT 'no_id' AS issue, order_id, tx_id, 0 AS receipts FROM p WHERE tx_id IS NULL
UNION ALL
SELECT CASE WHEN n IS NULL THEN 'no_receipt' ELSE 'repeated_receipt' END, order_id, p.tx_id, coalesce(n, 0)
FROM p LEFT JOIN r ON p.tx_id = r.tx_id WHERE p.tx_id IS NOT NULL AND (n IS NULL OR n > 1)
UNION ALL
SELECT 'no_payment', NULL, tx_id, n FROM r WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id)"""


def payment_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Payments and receipts that do not pair up one to one, for settlement.

    Issues are ``no_id``, ``no_receipt``, ``repeated_receipt`` and
    ``no_payment``. Receipts are counted per payment id before the join, and
    payments without an id, which pair with nothing, stay out of it.
    """
    tx = F.nullif(F.col("tx_id"), F.lit("")).alias("tx_id")
    payments = order_events(spark, base).where(F.lower("event_type") == "pay").select("order_id", tx).distinct()
    counts = receipts(spark, base).groupBy(tx).agg(F.count("*").alias("receipts"))
    no_id = payments.where("tx_id is null").select(F.lit("no_id").alias("issue"), "order_id", "tx_id", F.lit(0).cast("bigint").alias("receipts"))
    both = payments.where("tx_id is not null").withColumn("_paid", F.lit(True)).join(counts, "tx_id", "full")
    issue = (F.when(F.col("_paid").isNull(), "no_payment").when(F.col("receipts").isNull(), "no_receipt")
             .when(F.col("receipts") > 1, "repeated_receipt"))
    rest = both.select(issue.alias("issue"), "order_id", "tx_id", F.coalesce("receipts", F.lit(0)).alias("receipts"))
    return no_id.unionByName(rest.where("issue is not null"))


LOGIN_TAKEOVERS_SQL = """
WITH e AS (SELECT *, COUNT(*) FILTER (WHERE event_type IS DISTINCT FROM 'fail') OVER (
             PARTITION BY user_id ORDER BY event_time, arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
           FROM login_events)
SELECT s.user_id, s.seq AS success_seq, s.event_time AS success_time, s.ip, COUNT(*) AS n_fails, MIN(f.event_time) AS first_fail_time
FROM e s JOIN e f ON s.user_id = f.user_id AND s.run = f.run
WHERE s.event_type = 'success' AND f.event_type = 'fail' AND f.event_time >= s.event_time - 60
GROUP BY ALL HAVING COUNT(*) >= 3"""


def login_takeovers(spark: SparkSession, base: str, least: int = 3, within_s: int = 60) -> DataFrame:
    """Successful logins directly after ``least`` or more failures within ``within_s`` seconds: signs of a guessed password.

    Failures of one unbroken run, and the event that ends it, have equally many
    other events of the user before them. Each run ends once, so the join on
    that number gives at most one row a failure.
    """
    ev = login_events(spark, base).select("user_id", "ip", "event_type", *EVENT_ORDER)
    failed = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    runs = sequence_scan(ev, ["user_id"], EVENT_ORDER, [Scan("_others", "sum", F.when(failed, 0).otherwise(1))], position=None)
    fails = runs.where(failed).select("user_id", F.col("_others").alias("_run"), F.col("event_time").alias("_at"))
    won = runs.where("event_type = 'success'").select(
        "user_id", (F.col("_others") - 1).alias("_run"), F.col("seq").alias("success_seq"), F.col("event_time").alias("success_time"), "ip")
    counted = won.join(fails, ["user_id", "_run"]).where(F.col("_at") >= F.col("success_time") - within_s)
    return counted.groupBy("user_id", "success_seq", "success_time", "ip").agg(
        F.count("*").alias("n_fails"), F.min("_at").alias("first_fail_time")).where(F.col("n_fails") >= least)
