"""Join-like jobs: two-sided matching, as-of rule lookup, lateral splits, unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import split_drop_trailing
from eventide.operators.ordered import Scan, sequence_scan

def reconcile(left: DataFrame, right: DataFrame, key: str, arrival: str, tie: str,
              left_payload: list[str], right_payload: list[str]) -> DataFrame:
    """Match rows of two streams on ``key``, whichever side arrives first.

    Both sides are merged in arrival order ``(arrival, side, tie)`` with the
    left side first on equal arrival. An arriving row matches a waiting row of
    the other side and consumes it; otherwise it waits, replacing its own
    side's waiting row. Hence a row matches its predecessor for the same key
    exactly when the sides differ and the predecessor did not itself just
    match: inside a stretch of side changes the matches alternate. Two chunked
    scans give each row its predecessor and the start of its stretch, so a key
    with very many rows is still spread over many tasks.

    Returns ``key`` and the payload columns of both matched rows.
    """
    l_struct = F.struct(*[F.col(c) for c in left_payload])
    r_struct = F.struct(*[F.col(c) for c in right_payload])
    l = left.select(F.col(key).alias("_key"), F.lit(0).alias("_side"), F.col(arrival).alias("_arr"),
                    F.col(tie).alias("_tie"), l_struct.alias("_lp"),
                    F.lit(None).cast(right.select(r_struct).schema[0].dataType).alias("_rp"))
    r = right.select(F.col(key).alias("_key"), F.lit(1).alias("_side"), F.col(arrival).alias("_arr"),
                     F.col(tie).alias("_tie"),
                     F.lit(None).cast(left.select(l_struct).schema[0].dataType).alias("_lp"),
                     r_struct.alias("_rp"))
    merged = l.unionByName(r)
    order = ["_arr", "_side", "_tie"]
    prev = F.struct(F.col("_side"), F.col("_lp"), F.col("_rp"))
    s1 = sequence_scan(merged, ["_key"], order, [Scan("_prev", "prev", prev)], position="_pos", keep_chunks=True)
    s1 = s1.withColumn("_change", F.coalesce(F.col("_side") != F.col("_prev._side"), F.lit(False)))
    s2 = sequence_scan(s1, ["_key"], order,
                       [Scan("_stretch", "max", F.when(~F.col("_change"), F.col("_pos")))], position=None)
    matched = s2.where(F.col("_change") & (((F.col("_pos") - F.col("_stretch")) % 2) == 1))
    lp = F.when(F.col("_side") == 0, F.col("_lp")).otherwise(F.col("_prev._lp"))
    rp = F.when(F.col("_side") == 1, F.col("_rp")).otherwise(F.col("_prev._rp"))
    return matched.select(F.col("_key").alias(key), lp.alias("_l"), rp.alias("_r")).select(
        key, *[F.col(f"_l.{c}").alias(c) for c in left_payload],
        *[F.col(f"_r.{c}").alias(c) for c in right_payload])


# Control tables of up to so many rows are sent to every task.
BROADCAST_RULES = 1000


def latest_rule(data: DataFrame, rules: DataFrame, time: str, rule_order: list[str], tie: list[str], value: str) -> DataFrame:
    """Attach to each data row the ``value`` of the last rule at or before its ``time``, as ``rule_value``.

    For control tables of up to 1,000 rows, validity ranges ``[from, to)`` are
    built with a ``lead`` and broadcast to every task, which compares each row
    with all of them. Larger ones go through :func:`latest_rule_ordered`.
    """
    if len(rules.select(F.lit(1)).head(BROADCAST_RULES + 1)) > BROADCAST_RULES:
        return latest_rule_ordered(data, rules, time, rule_order, tie, value)
    w = Window.orderBy(*rule_order)
    ranges = rules.select(F.col(time).alias("_from"), F.lead(time).over(w).alias("_to"),
                          F.col(value).alias("rule_value"))
    cond = (data[time] >= ranges["_from"]) & (ranges["_to"].isNull() | (data[time] < ranges["_to"]))
    return data.join(F.broadcast(ranges), cond, "left").drop("_from", "_to")


def latest_rule_ordered(data: DataFrame, rules: DataFrame, time: str, rule_order: list[str], tie: list[str],
                        value: str) -> DataFrame:
    """:func:`latest_rule` for rules of any number, as one ordered scan over both tables; ``tie`` makes the order of data rows total."""
    row, rule = F.struct(*data.columns), F.struct(*rule_order, F.col(value).alias("v"))
    row_type, rule_type = data.select(row).schema[0].dataType, rules.select(rule).schema[0].dataType
    merged = rules.select(F.col(time).alias("_t"), F.lit(0).alias("_kind"), F.struct(*rule_order).cast("string").alias("_tie"),
                          F.lit(None).cast(row_type).alias("_row"), rule.alias("_rule")).unionByName(
        data.select(F.col(time).alias("_t"), F.lit(1).alias("_kind"), F.struct(*tie).cast("string").alias("_tie"),
                    row.alias("_row"), F.lit(None).cast(rule_type).alias("_rule")))
    scanned = sequence_scan(merged, [], ["_t", "_kind", "_tie"], [Scan("_last", "max", F.col("_rule"))], position=None)
    return scanned.where("_kind = 1").select("_row.*", F.col("_last.v").alias("rule_value"))


def rule_branch(rule_value: Column) -> Column:
    """Branch chosen by a control value: exactly '1', exactly '2', or anything else."""
    return (F.when(rule_value == "1", F.lit("branch_1")).when(rule_value == "2", F.lit("branch_2"))
            .otherwise(F.lit("other")))


def lateral_split(df: DataFrame, column: str, delimiter: str, keep_empty: bool) -> DataFrame:
    """Join each row with the pieces of ``column`` cut at ``delimiter`` (``pos``, ``word``).

    Trailing empty pieces are dropped, leading and inner ones kept. With
    ``keep_empty`` a row yielding no piece is kept once with null ``pos`` and
    ``word`` (a left lateral join); otherwise it disappears (an inner one).
    """
    pieces = split_drop_trailing(F.col(column), delimiter)
    gen = F.posexplode_outer(pieces) if keep_empty else F.posexplode(pieces)
    out = df.select("*", gen.alias("pos", "word"))
    return out.withColumn("pos", (F.col("pos") + 1).cast("int"))
