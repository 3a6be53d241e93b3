"""SimHash near-duplicates: fingerprints of word shingles, linked by a self-join of binary tries.

Two fingerprints that differ in at most ``distance`` bits agree on all but
``distance`` of ``BLOCKS`` blocks of bits. Each distinct fingerprint is sent to
one place for every choice of blocks that may agree, and what meets there is one
trie, joined with itself: pairs of nodes are descended together, one bit a
level, and dropped when their differing bits exceed the budget. A task reports
the components it finds instead of all pairs, and a distributed union-find puts
them together. Copies count once from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored

SEED = 42
# With two blocks more than the distance, agreeing blocks have about 21 bits at a distance of 4.
SPARE_BLOCKS = 2
# Node pairs that are descended at a time, which bounds a task's memory.
FRONTIER = 1 << 19


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of all runs of ``shingle`` words (0 for no word)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(last))
    ones = sum(np.unpackbits(hashes[i:i + FRONTIER].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), FRONTIER))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (a signed long) of every row; ``text_key`` hashes the text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints, pa.int64())],
                                             ["doc_id", "text_key", "fingerprint"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInArrow(compute, "doc_id long, text_key long, fingerprint long")


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each ``a`` and ``b``; every element points at its set's smallest one."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(parent, b, a)
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    return parent


def trie_components(prints: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked to, within its group.

    ``prints`` (uint64) is sorted within ``groups``, whose members stand
    together. A trie node is a range of rows with a common prefix; where its
    next bit changes follows from a running count of that bit.
    """
    n = len(prints)
    parent = np.arange(n)
    bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    lo, hi = bounds[:-1], bounds[1:]
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    ones = {}
    todo = [(0, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            todo += [(depth, part) for part in np.array_split(pairs, pairs.shape[1] // FRONTIER + 1, axis=1)]
            continue
        a, a_end, b, b_end, far = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= distance
        parent = _unite(parent, x[near], y[near])
        a, a_end, b, b_end, far = pairs[:, ~single]
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate(([0], np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)))
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        other = a != b  # a node paired with itself has its mixed pair once
        below = np.concatenate([np.stack([a, a_mid, b, b_mid, far]), np.stack([a_mid, a_end, b_mid, b_end, far]),
                                np.stack([a, a_mid, b_mid, b_end, far + 1]),
                                np.stack([a_mid, a_end, b, b_mid, far + 1])[:, other]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)
                      & ~((below[0] == below[2]) & (below[1] - below[0] == 1))]
        if below.shape[1]:
            todo.append((depth + 1, below))
    return parent


def _masks(distance: int) -> list[int]:
    """Bit masks of every choice of blocks on which two near fingerprints may agree."""
    edges = np.linspace(0, 64, distance + SPARE_BLOCKS + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(blocks, SPARE_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``distance`` bits apart."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["place"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches]
        if not parts:
            return
        places, values = (np.concatenate(x) for x in zip(*parts))
        values = values.view(np.uint64)
        order = np.lexsort((values, places))
        places, values = places[order], values[order]
        parent = trie_components(values, places, distance)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        values = values.view(np.int64)
        yield pa.record_batch({"a": values[linked], "b": values[parent[linked]]})

    def place(i: int, mask: int) -> Column:
        return F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))

    places = F.array(*[place(i, m) for i, m in enumerate(_masks(distance))])
    sent = prints.select("fingerprint", F.explode(places).alias("place")).repartition("place")
    return sent.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, text_key, fingerprint, component_id, root`` of every row.

    ``root`` is the smallest fingerprint of the group and so identifies it.
    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``distance`` differing bits lead to. Null and empty texts have fingerprint 0
    and are linked like others; rows without an id join groups but never name
    one unless no other does.
    """
    rows = stored(with_fingerprints(docs, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id", "root")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest ``doc_id`` (none: last); columns stay."""
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    first = near_duplicates(docs, shingle, distance).groupBy("root").agg(F.min(place).alias("first")).select("first.*")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_key"))
    return docs.alias("d").join(first.alias("f"), same, "left_semi").dropDuplicates(["doc_id", "text"])
