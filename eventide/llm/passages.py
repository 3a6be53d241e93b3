"""Removing passages that an earlier document has: fixed blocks as anchors, extended to maximal exact repeats.

The index holds non-overlapping blocks of each document's words; every rolling
run of words of every document probes it (both thinned by the same rule, see
``repeats``). Around the hits, whole windows are compared, and windows that
follow each other join into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from eventide.llm import repeats

WINDOW, BLOCK = 50, 5


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _units(texts: list[str | None]) -> list[np.ndarray]:
    digest = xxhash.xxh3_64_intdigest
    return [np.fromiter(map(digest, w), np.uint64, len(w)) for w in map(words, texts)]


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].combine_chunks().fill_null(repeats.NO_ID).to_numpy()


def _candidates(table: pa.Table, hits: pa.Table, window: int, block: int) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Words' hashes by document; document, start and hash of each window that may repeat."""
    shared = np.unique(repeats.flat(hits, "hashes"))
    units = _units(table["text"].to_pylist())
    found = [np.zeros((3, 0), np.uint64)]
    for i, u in enumerate(units):
        starts = repeats.near_shared(u, shared, window, block, block)
        if len(starts):
            found.append(np.stack([np.full(len(starts), i, np.uint64), starts.astype(np.uint64), repeats.rolling(u, window)[starts]]))
    document, start, value = np.concatenate(found, axis=1)
    return units, document.astype(np.int64), start.astype(np.int64), value


def _first_ids(ids: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, the least id that has each, and where each value stands among them."""
    distinct, where = np.unique(value, return_inverse=True)
    least = np.full(len(distinct), repeats.NO_ID)
    np.minimum.at(least, where, ids)
    return distinct, least, where


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` with the words that remain, joined by one space.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``. Null and empty texts have no words;
    rows with the same id do not count as earlier than each other, and rows
    without an id come after all others; extra columns are ignored.
    """
    parts, shards = repeats.with_parts(docs)
    hits = repeats.shared_anchors(parts, shards, _units, window, block, block)

    def offer(table: pa.Table, hits: pa.Table) -> pa.Table:
        part = hits["part"][0].as_py() if hits.num_rows else 0
        _, document, _, value = _candidates(table, hits, window, block)
        distinct, least, _ = _first_ids(_ids(table)[document], value)
        return repeats.packed(part, shards, distinct, ids=least)

    def settle(table: pa.Table) -> pa.Table:
        value, ids = repeats.flat(table, "hashes"), repeats.flat(table, "ids").view(np.int64)
        _, least, where = _first_ids(ids, value)
        return repeats.regrouped(table, np.flatnonzero(least[where] < ids), value, ids=least[where])

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        ids = _ids(table)
        both = earlier.filter(pc.is_valid(earlier["anchors"])), earlier.filter(pc.is_valid(earlier["ids"]))
        units, document, start, value = _candidates(table, both[0].select(["anchors"]).rename_columns(["hashes"]), window, block)
        distinct, least, where = _first_ids(ids[document], value)
        known, first = repeats.flat(both[1], "hashes"), repeats.flat(both[1], "ids").view(np.int64)
        at = np.searchsorted(distinct, known)
        least[at] = np.minimum(least[at], first)
        repeated = least[where] < ids[document]
        document, start = document[repeated], start[repeated]
        ends = np.searchsorted(document, np.arange(len(units) + 1))
        removed, kept = np.zeros(len(units), np.int64), []
        for i, text in enumerate(table["text"].to_pylist()):
            w = words(text)
            if ends[i] < ends[i + 1]:
                gone = repeats.covered(start[ends[i]:ends[i + 1]], window, len(w))
                removed[i] = gone.sum()
                w = [x for x, g in zip(w, gone.tolist()) if not g]
            kept.append(b" ".join(w).decode("utf-8", "surrogatepass"))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array([len(u) for u in units], pa.int64()),
                         "n_removed": removed, "text": pa.array(kept, pa.string())})

    offered = parts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        offer, "shard int, part int, hashes array<long>, ids array<long>")
    settled = offered.groupBy("shard").applyInArrow(settle, "part int, hashes array<long>, ids array<long>")
    told = hits.withColumnRenamed("hashes", "anchors").unionByName(settled, allowMissingColumns=True)
    return parts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")
