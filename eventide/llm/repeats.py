"""Finding what documents share without moving their texts more than once.

Documents are dealt into parts. A part sends only sampled anchors, packed into
one array for each shard of hash values; a shard tells each part which of its
anchors other documents have too. Repeats are then settled among the few windows
around such anchors. A passage that very many documents share is one entry for
each part, however often it occurs there.

Anchors are runs of ``block`` units. In a window, the anchors that start
``stride`` units apart form a chain, and the one with the least hash stands for
it. Equal windows choose equal anchors, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).max
# Units of short documents that are worked on together.
RUN = 1 << 20
# Bytes of text in a part, and bytes of text whose anchors or repeats one shard compares.
PART, SHARD = 4 << 20, 16 << 20


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def rolling(units: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` units."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    bits = max(16, len(units).bit_length())
    up, down = _powers(BASE, bits), _powers(pow(BASE, -1, 1 << 64), bits)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(units * up[:len(units)], dtype=np.uint64)))
    h = (sums[length:] - sums[:-length]) * down[:len(units) - length + 1]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def sliding(values: np.ndarray, count: int, stride: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over ``count`` values that stand ``stride`` apart, from each position on."""
    width = 1
    while 2 * width <= count:
        values = pick(values[:-width * stride], values[width * stride:])
        width *= 2
    rest = (count - width) * stride
    return pick(values[:-rest], values[rest:]) if rest else values


def runs(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Cut documents into runs of about ``RUN`` units; a longer one is a run of its own."""
    start = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > RUN:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, len(lengths)


def chains(units: np.ndarray, window: int, block: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hashes by position, and the least one of the chain that starts there."""
    anchors = rolling(units, block)
    count = (window - block - stride + 1) // stride + 1
    return anchors, sliding(anchors, count, stride, np.minimum)


def chosen(anchors: np.ndarray, least: np.ndarray, stride: int) -> np.ndarray:
    """Positions of the anchors that stand for any chain they are in."""
    count = (len(anchors) - len(least)) // stride + 1
    edge = np.zeros(len(anchors) - len(least), np.uint64)
    return np.flatnonzero(anchors == sliding(np.concatenate((edge, least, edge)), count, stride, np.maximum))


def with_parts(docs: DataFrame) -> tuple[DataFrame, int]:
    """``part, doc_id, text``, and the number of shards: both follow the bytes of text, at any number of partitions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(size // PART + 1)).cast("int")
    return docs.select(part.alias("part"), "doc_id", "text"), size // SHARD + 1


def packed(part: int, shards: int, hashes: np.ndarray, **more: np.ndarray) -> pa.Table:
    """One row for each shard of hash values, with the values and what belongs to them as lists."""
    shard = (hashes >> np.uint64(40)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1)).astype(np.int32)
    lists = {k: pa.ListArray.from_arrays(ends, v[order].view(np.int64)) for k, v in {"hashes": hashes, **more}.items()}
    table = pa.table({"shard": pa.array(np.arange(shards, dtype=np.int32)), "part": pa.array(np.full(shards, part, np.int32)), **lists})
    return table.filter(pa.array(np.diff(ends) > 0))


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a list column, one after another."""
    return table[name].combine_chunks().flatten().to_numpy().view(np.uint64) if table.num_rows else np.zeros(0, np.uint64)


def owners(table: pa.Table) -> np.ndarray:
    """The row of ``table`` that each value of its lists belongs to."""
    return np.repeat(np.arange(table.num_rows), table["hashes"].combine_chunks().value_lengths().to_numpy())


def regrouped(table: pa.Table, kept: np.ndarray, hashes: np.ndarray, **more: np.ndarray) -> pa.Table:
    """``part`` and lists of the values at ``kept``."""
    ends = np.searchsorted(owners(table)[kept], np.arange(table.num_rows + 1)).astype(np.int32)
    lists = {k: pa.ListArray.from_arrays(ends, v[kept].view(np.int64)) for k, v in {"hashes": hashes, **more}.items()}
    return pa.table({"part": table["part"].combine_chunks(), **lists}).filter(pa.array(np.diff(ends) > 0))


def shared_anchors(parts: DataFrame, shards: int, split, window: int, block: int, stride: int) -> DataFrame:
    """``part, hashes``: a part's anchors that occur in two or more documents, at a multiple of ``stride`` in one.

    ``split(texts)`` turns texts into arrays of units.
    """
    flags = np.uint64(3)

    def sample(table: pa.Table) -> pa.Table:
        found = [np.zeros((2, 0), np.uint64)]
        units = split(table["text"].to_pylist())
        for first, last in runs([len(u) for u in units]):
            for i in range(first, last):
                if len(units[i]) >= window:
                    anchors, least = chains(units[i], window, block, stride)
                    at = chosen(anchors, least, stride)
                    aligned = (at % stride == 0).astype(np.uint64) * np.uint64(2)
                    hashes = np.unique((anchors[at] & ~flags) | aligned)
                    found.append(np.stack([hashes, np.full(len(hashes), i, np.uint64)]))
        hashes, docs = np.concatenate(found, axis=1)
        order = np.lexsort((docs, hashes & ~flags))
        hashes, docs = hashes[order], docs[order]
        value = hashes & ~flags
        start = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1]))) if len(value) else np.zeros(0, int)
        end = np.append(start[1:], len(value))
        several = docs[start] != docs[end - 1] if len(value) else np.zeros(0, bool)
        merged = np.bitwise_or.reduceat(hashes, start) if len(value) else value
        return packed(table["part"][0].as_py(), shards, merged | several.astype(np.uint64))

    def meet(table: pa.Table) -> pa.Table:
        hashes = flat(table, "hashes")
        _, where, count = np.unique(hashes & ~flags, return_inverse=True, return_counts=True)
        several = (count > 1) | (np.bincount(where, hashes & np.uint64(1)) > 0)
        aligned = np.bincount(where, hashes & np.uint64(2)) > 0
        return regrouped(table, np.flatnonzero((several & aligned)[where]), hashes & ~flags)

    sampled = parts.groupBy("part").applyInArrow(sample, "shard int, part int, hashes array<long>")
    return sampled.groupBy("shard").applyInArrow(meet, "part int, hashes array<long>")


def near_shared(units: np.ndarray, shared: np.ndarray, window: int, block: int, stride: int) -> np.ndarray:
    """Starts of the windows that hold a chain whose anchor is among ``shared`` (sorted)."""
    if len(units) < window or not len(shared):
        return np.zeros(0, np.int64)
    least = chains(units, window, block, stride)[1] & ~np.uint64(3)
    hit = shared[np.minimum(np.searchsorted(shared, least), len(shared) - 1)] == least
    return np.flatnonzero(sliding(hit, stride, 1, np.logical_or)[:len(units) - window + 1])


def covered(starts: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a window that begins at one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.cumsum(edges[:-1]) > 0
