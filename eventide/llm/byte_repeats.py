"""Removing byte strings that an earlier document has, by interval expansion on a Burrows-Wheeler transform.

Parts send the stretches around anchors that other documents share (see
``repeats``), each distinct stretch once. A shard takes its stretches bin by bin,
by the anchor they stand around, so that little is in memory at a time. It sorts
the suffixes of a bin, takes their Burrows-Wheeler transform and extends all
intervals backward, breadth first: after step n the borders between intervals are
the places where neighbouring suffixes share fewer than n bytes. Sorting has found
the borders of the first steps already. It stops at the least length that counts,
and what is still together repeats.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from eventide.llm import repeats

WINDOW, ANCHOR = 50, 20
# Bins of anchors in a shard; the transform needs many times the bytes of a bin in memory.
BINS = 16
# Stands between stretches; no UTF-8 text has this byte.
BREAK = b"\xff"
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _units(texts: list[str | None]) -> list[np.ndarray]:
    return [BYTE_VALUES[np.frombuffer(_bytes(t), np.uint8)] for t in texts]


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Starts of all suffixes of ``text`` (uint8), sorted by their first ``depth`` bytes at least.

    Also, where neighbours share fewer than ``known`` bytes, and ``known``, which is below ``depth``.
    """
    n, width = len(text), 8
    known, rank = 0, np.zeros(n, np.uint64)
    padded = np.concatenate((text, np.zeros(width, np.uint8))).astype(np.uint64)
    key = sum(padded[i:n + i] << np.uint64(56 - 8 * i) for i in range(width))
    while True:
        order = np.argsort(key)
        if width >= depth:
            ordered = rank[order]
            return order, np.concatenate(([True], ordered[1:] != ordered[:-1])), known
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        later = np.zeros(n, np.uint64)
        later[:max(0, n - width)] = rank[width:]
        key, known, width = rank << np.uint64(32) | later, width, width * 2


def common_prefix_groups(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts, and for each the number of its group: suffixes that share ``least`` bytes."""
    order, border, known = suffix_order(text, least + 1)
    transform = text[order - 1]
    # Where the suffix that starts one byte later stands, by the ranks of equal bytes in the transform.
    step = np.argsort(transform, kind="stable")
    together = np.flatnonzero(~border)
    if not known:
        head = transform[step]
        border[1:] = head[1:] != head[:-1]
        together, known = np.flatnonzero(~border), 1
    for _ in range(least - known):
        group = np.cumsum(border, dtype=np.int32)
        same = group[step[together]] == group[step[together - 1]]
        if same.all():
            break
        border[together[~same]] = True
        together = together[same]
    return order, np.cumsum(border) - 1


def _stretches(units: np.ndarray, shared: np.ndarray, window: int, anchor: int) -> list[tuple[int, int, int]]:
    """``(anchor hash, first window, last window)`` of the windows around each shared anchor."""
    starts = repeats.near_shared(units, shared, window, anchor, 1)
    if not len(starts):
        return []
    least = repeats.chains(units, window, anchor, 1)[1][starts]
    cuts = np.flatnonzero((np.diff(starts) != 1) | (least[1:] != least[:-1])) + 1
    first = np.concatenate(([0], cuts))
    return list(zip(least[first].tolist(), starts[first].tolist(), starts[np.append(cuts, len(starts)) - 1].tolist()))


def earliest_owners(least: dict[bytes, int], window: int) -> dict[bytes, tuple[int, list[int], list[int]]]:
    """For each stretch, given its smallest ``doc_id``: its hash, and from which offsets on windows begin in which document first."""
    text = np.frombuffer(BREAK.join(least) + BREAK, np.uint8)
    order, group = common_prefix_groups(text, window)
    sizes = np.fromiter(map(len, least), np.int64, len(least))
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    ids = np.repeat(np.fromiter(least.values(), np.int64, len(least)), sizes + 1)
    whole = np.arange(len(text)) + window < np.repeat(begins[1:], sizes + 1)
    first = np.full(group[-1] + 1, repeats.NO_ID)
    np.minimum.at(first, group, np.where(whole, ids, repeats.NO_ID)[order])
    earliest = np.empty(len(text), np.int64)
    earliest[order] = first[group]
    told = {}
    for s, a, n in zip(least, begins.tolist(), sizes.tolist()):
        own = earliest[a:a + n - window + 1]
        change = np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1))
        told[s] = xxhash.xxh3_64_intdigest(s) - (1 << 63), change.tolist(), own[change].tolist()
    return told


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` with the UTF-8 bytes that remain, as binary.

    A byte goes if it lies in a string of ``window`` bytes that also starts in a
    document with a smaller ``doc_id``. Null and empty texts have no bytes; rows
    with the same id do not count as earlier than each other, and rows without
    an id come after all others; extra columns are ignored.
    """
    parts, shards = repeats.with_parts(docs)
    hits = repeats.shared_anchors(parts, shards, _units, window, anchor, 1)

    def each(table: pa.Table, shared: np.ndarray):
        ids = table["doc_id"].combine_chunks().fill_null(repeats.NO_ID).to_pylist()
        for doc_id, text in zip(ids, table["text"].to_pylist()):
            data = _bytes(text)
            yield doc_id, data, _stretches(BYTE_VALUES[np.frombuffer(data, np.uint8)], shared, window, anchor)

    def offer(table: pa.Table, hits: pa.Table) -> pa.Table:
        known: dict[bytes, list[int]] = {}
        for doc_id, data, found in each(table, np.unique(repeats.flat(hits, "hashes"))):
            for value, first, last in found:
                entry = known.setdefault(data[first:last + window], [(value >> 40) % shards, doc_id, doc_id, (value >> 40) // shards % BINS])
                entry[1], entry[2] = min(entry[1], doc_id), max(entry[2], doc_id)
        rows: dict[int, tuple[list, list, list, list]] = {}
        for stretch, (shard, low, high, place) in known.items():
            for values, v in zip(rows.setdefault(shard, ([], [], [], [])), (stretch, low, high, place)):
                values.append(v)
        part = table["part"][0].as_py() if table.num_rows else 0
        return pa.table([list(rows), [part] * len(rows), *([r[i] for r in rows.values()] for i in range(4))], schema=pa.schema(
            [("shard", pa.int32()), ("part", pa.int32()), ("stretches", pa.list_(pa.binary())), ("low", pa.list_(pa.int64())),
             ("high", pa.list_(pa.int64())), ("bins", pa.list_(pa.int32()))]))

    def settle(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table[c].to_pylist() for c in ("part", "stretches", "low", "high", "bins"))))
        bins: dict[int, dict[bytes, int]] = {}
        for _, stretches, low, _, places in rows:
            for s, doc_id, place in zip(stretches, low, places):
                least = bins.setdefault(place, {})
                least[s] = min(doc_id, least.get(s, doc_id))
        told = {}
        for least in bins.values():
            told |= earliest_owners(least, window)
        out = []
        for part, stretches, _, high, _ in rows:
            keys, offsets, ids_ = [], [], []
            for s, doc_id in zip(stretches, high):
                key, at, earlier = told[s]
                if min(earlier) < doc_id:
                    keys += [key] * len(at)
                    offsets += at
                    ids_ += earlier
            out.append((part, keys, offsets, ids_))
        lists = pa.list_(pa.int64())
        return pa.table([list(c) for c in zip(*out)], schema=pa.schema(
            [("part", pa.int32()), ("keys", lists), ("offsets", lists), ("ids", lists)]))

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        shared = [np.zeros(0, np.uint64)]
        earlier: dict[int, list[tuple[int, int]]] = {}
        for anchors, keys, offsets, ids in zip(*(told[c].to_pylist() for c in ("hashes", "keys", "offsets", "ids"))):
            if anchors is not None:
                shared.append(np.array(anchors, np.int64).view(np.uint64))
            else:
                for k, o, i in zip(keys, offsets, ids):
                    earlier.setdefault(k, []).append((o, i))
        rows = []
        for doc_id, data, found in each(table, np.unique(np.concatenate(shared))):
            edges = None
            for _, first, last in found:
                runs = earlier.get(xxhash.xxh3_64_intdigest(data[first:last + window]) - (1 << 63))
                for (at, least), (end, _) in pairwise([*runs, (last - first + 1, 0)]) if runs else ():
                    if least < doc_id:
                        edges = np.zeros(len(data) + 1, np.int64) if edges is None else edges
                        edges[first + at] += 1
                        edges[first + end - 1 + window] -= 1
            if edges is None:
                rows.append((len(data), 0, 0, data))
            else:
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        columns = list(zip(*rows)) or [[], [], [], []]
        return pa.table({"doc_id": table["doc_id"], **{n: pa.array(c, pa.int64()) for n, c in zip(("n_bytes", "n_removed", "n_spans"), columns)},
                         "kept": pa.array(columns[3], pa.binary())})

    offered = parts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        offer, "shard int, part int, stretches array<binary>, low array<long>, high array<long>, bins array<int>")
    settled = offered.groupBy("shard").applyInArrow(settle, "part int, keys array<long>, offsets array<long>, ids array<long>")
    told = hits.unionByName(settled, allowMissingColumns=True)
    return parts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
