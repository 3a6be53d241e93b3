"""A Merkle manifest of a dataset: one root that vouches for every row, and the siblings that prove a row is part of it.

The rows of a group (a source, say) are the leaves of a tree, in order; 16
consecutive nodes become one node until one is left. The groups' roots, in
order, are the leaves of one more tree. A tree is cut into blocks of up to 4,096
leaves that tasks build on their own; block roots are the leaves of the next
tier. A block keeps its digests in van Emde Boas order: the tree is split at half
its height, the upper part is stored first and then each lower part in turn, each
of them laid out in the same way, so a path from leaf to root touches few
stretches of memory whatever the size of a cache line or page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.operators.ordered import sequence_scan

RUN = 16
BLOCK_LEVELS = 4  # of nodes, leaves included
BLOCK = RUN ** (BLOCK_LEVELS - 1)

_BLOCKS = "tree string, block long, more boolean, leaves int, digests binary, top binary"
_WAY = "tree string, block long, steps array<struct<before: string, after: string>>, subroot string, root string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@lru_cache(maxsize=64)
def layout(levels: int, leaves: int) -> tuple[np.ndarray, ...]:
    """The address of every node of a tree filled from the left: one array for each level, the root's first."""
    if levels == 1:
        return (np.arange(leaves),)
    below = levels - levels // 2
    span = RUN ** (below - 1)
    parts = -(-leaves // span)
    upper = layout(levels // 2, -(-parts // RUN))
    start, whole, last = sum(map(len, upper)), layout(below, span), layout(below, leaves - (parts - 1) * span)
    begins = start + sum(map(len, whole)) * np.arange(parts)[:, None]
    lower = tuple(np.concatenate([(begins[:-1] + w).ravel(), begins[-1] + x]) for w, x in zip(whole, last))
    return (*upper, *lower)


def _levels(leaves: int, alone: bool) -> int:
    """Levels of a block: full height beside others, else as many as its leaves need."""
    levels = BLOCK_LEVELS
    while alone and levels > 1 and leaves <= RUN ** (levels - 2):
        levels -= 1
    return levels


def _build(table: pa.Table) -> pa.Table:
    """The nodes of one block from its leaves."""
    leaves = np.frombuffer(b"".join(table.sort_by("position")["digest"].to_pylist()), "V32")
    where = layout(_levels(len(leaves), not table["more"][0].as_py()), len(leaves))
    digests = np.empty(sum(map(len, where)), "V32")
    digests[where[-1]] = leaves
    for parents, nodes in zip(where[-2::-1], where[:0:-1]):
        row = digests[nodes].tobytes()
        digests[parents] = np.frombuffer(b"".join(hashlib.sha256(row[i:i + 32 * RUN].hex().encode()).digest()
                                                  for i in range(0, len(row), 32 * RUN)), "V32")
    return pa.table({**{c: table[c][:1] for c in ("tree", "block", "more")}, "leaves": pa.array([len(leaves)], pa.int32()),
                     "digests": [digests.tobytes()], "top": [digests[0].tobytes()]})


def _siblings(digests: np.ndarray, where: tuple[np.ndarray, ...]) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of a block, what stands before and after it and its ancestors in their runs, lowest first."""
    rows = [digests[nodes].tobytes().hex() for nodes in where[:0:-1]]
    for leaf in range(len(where[-1])):
        steps = []
        for row in rows:
            run = leaf // RUN * RUN * 64
            steps.append((row[run:leaf * 64], row[leaf * 64 + 64:run + RUN * 64]))
            leaf //= RUN
        yield steps


def _opened(blocks: pa.Table) -> Iterator[list[tuple[str, str]]]:
    """The way from each leaf of a block to the root of everything."""
    block = {name: blocks[name][0].as_py() for name in ("leaves", "digests", "more", "steps")}
    above = [(s["before"], s["after"]) for s in block["steps"]]
    where = layout(_levels(block["leaves"], not block["more"]), block["leaves"])
    return (steps + above for steps in _siblings(np.frombuffer(block["digests"], "V32"), where))


def _pass_down(table: pa.Table) -> pa.Table:
    """The way to the root for every block below the leaves of this one."""
    ways = [[{"before": b, "after": a} for b, a in steps] for steps in _opened(table)]
    tree, subroot, root = (pa.array([table[c][0].as_py()] * len(ways), pa.string()) for c in ("tree", "subroot", "root"))
    first = table["block"][0].as_py() * BLOCK
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": tree, "block": pa.array(range(first, first + len(ways)), pa.int64()),
                     "steps": pa.array(ways, kind), "subroot": subroot, "root": root})


def _prove(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Hash each row's siblings, and its claimed digest together with them."""
    ways = list(_opened(blocks))
    proofs, folded = [], []
    for position, digest in zip(rows["position"].to_pylist(), rows["claim"].to_pylist()):
        steps = ways[position % BLOCK]
        proofs.append(hashlib.sha256("".join(b + a for b, a in steps).encode()).hexdigest())
        for before, after in steps:
            digest = hashlib.sha256(f"{before}{digest}{after}".encode()).hexdigest()
        folded.append(digest)
    subroot, root = (pa.array([blocks[c][0].as_py()] * len(rows), pa.string()) for c in ("subroot", "root"))
    return pa.table({"kept": rows["kept"], "leaf": rows["leaf"], "subroot": subroot, "root": root,
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of the trees over ``nodes(tree, position, digest)``, lowest tier first."""
    tiers = []
    while True:
        placed = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
        # A block is alone in its tree if it is the first and no other follows it. The join has the keys of the grouping, so one exchange serves both.
        followed = nodes.filter((F.col("position") > 0) & (F.col("position") % BLOCK == 0)).select(
            "tree", (F.floor(F.col("position") / BLOCK) - 1).alias("block"), F.lit(True).alias("_next"))
        placed = placed.join(followed, ["tree", "block"], "left").withColumn("more", (F.col("block") > 0) | F.col("_next").isNotNull())
        tiers.append(stored(placed.drop("_next").groupBy("tree", "block").applyInArrow(_build, _BLOCKS), "blocks"))
        # Trees of one block are done; the block roots of the others are the leaves of the next tier.
        nodes = tiers[-1].filter("more").select("tree", F.col("block").alias("position"), F.col("top").alias("digest"))
        if not nodes.head(1):
            return tiers


def _ways(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest tier's blocks with their way to the root, given that of each tree's own root in ``tops``."""
    ways = None
    for tier in reversed(tiers):
        own = tier.filter("not more").join(tops, "tree")
        if ways is not None:
            own = own.unionByName(tier.filter("more").join(ways, ["tree", "block"]))
        ways = own.groupBy("tree", "block").applyInArrow(_pass_down, _WAY)
    return own


def prove_rows(rows: DataFrame, group: str, order: str, keep: list[str]) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's ``claim`` against it.

    ``rows`` holds ``leaf`` and ``claim``, the hex digests of a row as recorded
    and as found now (see :func:`row_digest`). Leaves of a ``group`` ascend by
    ``order`` (then by digest), groups by their name in UTF-8 bytes, null first in
    both. Returns ``keep`` and, in hex: ``leaf``; ``subroot``, the group's root;
    ``root``; ``proof_sha256``, the hash of all siblings on the way up; and
    ``folded_root``, which equals ``root`` if the claim is true. Repeated rows are
    leaves of their own; a lone leaf is its group's root; no rows give no rows.
    """
    # The prefix puts null before the empty name and keeps the order of all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[F.col(c) for c in keep]).alias("kept")
    hashed = stored(rows.select(tree.alias("tree"), F.col(order).alias("_order"), "leaf", "claim", kept), "leaves")
    placed = sequence_scan(hashed, ["tree"], ["_order", "leaf"], [], position="_at")
    leaves = stored(placed.select("tree", "leaf", "claim", "kept", (F.col("_at") - 1).alias("position")), "leaves")

    lower = _tiers(leaves.select("tree", "position", F.unhex("leaf").alias("digest")))
    subroots = reduce(DataFrame.unionByName, [tier.filter("not more").select("tree", "top") for tier in lower])
    named = stored(sequence_scan(subroots, [], ["tree"], [], position="_at"), "subroots")
    upper = _tiers(named.select(F.lit("").alias("tree"), (F.col("_at") - 1).alias("position"), F.col("top").alias("digest")))

    start = F.array().cast("array<struct<before: string, after: string>>")
    summit = upper[-1].select("tree", start.alias("steps"), F.lit("").alias("subroot"), _hex("top").alias("root"))
    found = _ways(upper, summit).groupBy("tree", "block").applyInArrow(_pass_down, _WAY)
    tops = named.join(found.select("block", "steps", "root"), F.col("_at") - 1 == F.col("block")).select(
        "tree", "steps", _hex("top").alias("subroot"), "root")
    blocks = _ways(lower, tops)
    asked = leaves.withColumn("block", F.floor(F.col("position") / BLOCK))
    texts = [F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")]
    proven = asked.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _prove, asked.select("kept", "leaf", *texts).schema)
    return proven.select("kept.*", "leaf", "subroot", "root", "proof_sha256", "folded_root")


def _hex(name: str) -> Column:
    return F.lower(F.hex(name))
