"""Near-duplicate embeddings: an inverted file with product quantisation finds pairs, exact cosines confirm them.

Equal vectors are first reduced to one. Coarse centres cut the space into lists,
and a vector is also sought in every list whose centre is nearly as close as its
own. In a list, vectors are compared by codes of their residuals: distances come
from tables of one entry for each subspace and codeword, less the known error of
the code, so no pair within the bound is missed there. What passes is compared
by its exact cosine.

Vectors within half the allowed angle of their centre are a list's core: any two
of them are linked, so a large group of near copies is counted, not compared.
Lists are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import stored

SAMPLE = 16_384  # vectors that the centres and codewords are fitted on
LISTS = 1_024  # at most
LIST_ROWS = 128  # aimed at
NEARLY = 0.1  # a list is searched if its centre's cosine is at most so much below the best
SUBSPACE = 4
CODEWORDS = 256
BLOCK = 2_048  # rows of a list, and of those sought in it, that a task compares at once
SLACK = 1e-6  # for rounding

_CODED = "codes binary, error double, cell int, cells array<int>"


@dataclass
class Quantiser:
    centres: np.ndarray  # (lists, width), unit length
    codewords: np.ndarray  # (subspaces, words, SUBSPACE)

    def residuals(self, units: np.ndarray, lists: np.ndarray | int) -> np.ndarray:
        return (units - self.centres[lists]).reshape(len(units), -1, SUBSPACE)


def _units(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors in double precision, scaled to length 1 and filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)  # so that squares stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _centred(points: np.ndarray, centres: np.ndarray, rounds: int) -> np.ndarray:
    """k-means: centres moved to the mean of the points closest to them."""
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts, sums / np.maximum(counts, 1), centres)
    return centres


def fit(units: np.ndarray, lists: int, similarity: float) -> Quantiser:
    """Centres and codewords from a sample of unit vectors. No two centres start in one group of near-duplicates."""
    seeds = units[:1]
    for start in range(1, len(units), 256):
        for unit in units[start:start + 256][(units[start:start + 256] @ seeds.T).max(axis=1) < similarity]:
            if len(seeds) < lists and (seeds @ unit).max() < similarity:
                seeds = np.vstack([seeds, unit])
    centres = _centred(units, seeds, 8)
    lengths = np.linalg.norm(centres, axis=1, keepdims=True)
    model = Quantiser(np.where(lengths > SLACK, centres / np.maximum(lengths, SLACK), seeds), np.empty(0))
    rests = model.residuals(units, (units @ model.centres.T).argmax(axis=1))
    model.codewords = np.stack([_centred(rests[:, s], rests[:CODEWORDS, s], 5) for s in range(rests.shape[1])])
    return model


def _encode(model: Quantiser, width: int, similarity: float):
    """A function that adds to each vector its code, its own cell and the cells to search. List i has the cells 2i and, for its core, 2i + 1."""
    angle = math.acos(similarity)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch["embedding"], width)
            near = units @ model.centres.T
            own = near.argmax(axis=1)
            best = near[np.arange(len(own)), own]
            rests = model.residuals(units, own)
            words = [((rests[:, s, None] - model.codewords[s]) ** 2).sum(axis=2).argmin(axis=1) for s in range(rests.shape[1])]
            errors = np.sqrt(sum(((rests[:, s] - model.codewords[s][w]) ** 2).sum(axis=1) for s, w in enumerate(words)))
            codes = np.stack(words, axis=1).astype(np.uint8)
            core = best >= math.cos(angle / 2) + SLACK
            sought = near >= best[:, None] - NEARLY
            # Beyond one and a half angles from the centre, nothing in the core is within reach.
            cores = sought & (near >= math.cos(min(1.5 * angle, math.pi)) - SLACK)
            cores[np.arange(len(own))[core], own[core]] = False
            cells = [np.concatenate([2 * np.flatnonzero(a), 2 * np.flatnonzero(b) + 1]) for a, b in zip(sought, cores)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors), pa.array(2 * own + core, pa.int32()),
                 pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "codes", "error", "cell", "cells"])
    return encode


def linked_pairs(model: Quantiser, sought: np.ndarray, units: np.ndarray, codes: np.ndarray, errors: np.ndarray, of_list: int,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``sought`` and one of ``units``, which are coded in list ``of_list``, with a cosine of ``similarity`` or more."""
    reach = math.sqrt(2 - 2 * similarity) + SLACK
    # Tables need columns only for the codewords that occur here.
    used = [np.unique(codes[:, s], return_inverse=True) for s in range(codes.shape[1])]
    words = [model.codewords[s][own] for s, (own, _) in enumerate(used)]
    found = [(np.empty(0, np.int64),) * 2]
    for start in range(0, len(sought), 128):
        rests = model.residuals(sought[start:start + 128], of_list)
        squares = np.repeat((rests ** 2).sum(axis=(1, 2))[:, None], len(codes), axis=1)
        for s, (_, column) in enumerate(used):
            squares += ((words[s] ** 2).sum(axis=1) - 2 * rests[:, s] @ words[s].T)[:, column]
        close = np.sqrt(np.maximum(squares, 0)) - errors <= reach
        rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        a, b = np.nonzero((sought[start + rows] @ units[columns].T >= similarity) & close[np.ix_(rows, columns)])
        found.append((start + rows[a], columns[b]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _compare(model: Quantiser, width: int, similarity: float):
    """A function that counts the links between two blocks of vectors and labels what they connect."""
    def compare(sought: pa.Table, rows: pa.Table) -> pa.Table:
        a, b = ({c: t[c].to_numpy() for c in ("node", "weight", "cell", "dims")} for t in (sought, rows))
        if not len(sought) or not len(rows):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "label": pa.array([], pa.int64())})
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(len(rows), -1)
        i, j = linked_pairs(model, _units(sought["embedding"], width), _units(rows["embedding"], width), codes, rows["error"].to_numpy(),
                            b["cell"][0] // 2, similarity)
        # Pairs that are found from both ends count once.
        cells = rows["cells"].combine_chunks()
        owner = np.repeat(np.arange(len(rows)), cells.value_lengths().to_numpy())
        many = 2 * len(model.centres)
        both = np.isin(j * many + a["cell"][i], owner * many + cells.flatten().to_numpy())
        first = (a["cell"][i] < b["cell"][j]) | ((a["cell"][i] == b["cell"][j]) & (a["node"][i] < b["node"][j]))
        kept = (a["node"][i] != b["node"][j]) & (a["dims"][i] == b["dims"][j]) & (first | ~both)
        i, j = i[kept], j[kept]
        nodes, at = np.unique(np.concatenate([a["node"][i], b["node"][j]]), return_inverse=True)
        left, right = at[:len(i)], at[len(i):]
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, left, b["weight"][j])
        np.add.at(links, right, a["weight"][i])
        labels, before = np.arange(len(nodes)), None
        while not np.array_equal(labels, before):
            before = labels.copy()
            np.minimum.at(labels, left, labels[right])
            np.minimum.at(labels, right, labels[left])
        return pa.table({"node": nodes, "links": links, "label": nodes[labels]})
    return compare


def _links(nodes: DataFrame, model: Quantiser, width: int, similarity: float) -> DataFrame:
    """``(node, links, label)``: how many vectors each node is linked to, in parts, and a node that it is connected with."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    coded = stored(nodes.mapInArrow(_encode(model, width, similarity), f"{schema}, {_CODED}"), "embedding-codes")
    # One row for each cell, of which there are 2,048 at most.
    sought = coded.select("*", F.explode("cells").alias("to"))
    sizes = coded.groupBy("cell").count().join(sought.groupBy("to").agg(F.count("*").alias("asked")), F.col("cell") == F.col("to"), "left")
    blocks = F.broadcast(sizes.select(F.col("cell").alias("in"), F.ceil(F.col("count") / BLOCK).alias("parts"),
                                      F.ceil(F.coalesce("asked", F.lit(0)) / BLOCK).alias("turns")))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    turn = F.pmod(F.xxhash64("node"), F.col("turns")).alias("turn")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = coded.join(blocks, F.col("cell") == F.col("in")).filter("turns > 0").select(*coded.columns, "in", own, each("turns").alias("turn"))
    asked = sought.select("node", "weight", "dims", "embedding", "cell", "to").join(blocks, F.col("to") == F.col("in"))
    # New aliases tell the two sides apart.
    asked = asked.select(*[F.col(c).alias(c) for c in ("node", "weight", "dims", "embedding", "cell", "in")], each("parts").alias("part"), turn)
    keys = ["in", "part", "turn"]
    compared = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(_compare(model, width, similarity), "node long, links long, label long")
    core = coded.filter("cell % 2 = 1")
    whole = core.groupBy("cell", "dims").agg(F.sum("weight").alias("all"), F.min("node").alias("label"))
    return compared.unionByName(core.join(F.broadcast(whole), ["cell", "dims"]).select("node", (F.col("all") - F.col("weight")).alias("links"), "label"))


def near_duplicates(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link ``vectors(vec_id, embedding)`` with a cosine of ``similarity`` or more: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors that one is linked to, ``component_id``
    is the smallest ``vec_id`` that links lead to, and ``kept`` marks the vectors
    that bear it. Null, zero and empty vectors and those with null, NaN or
    infinite components have no links; vectors of different lengths aren't linked.
    Repeated rows are vectors of their own; null ids come last. The quantiser is
    fitted on up to 16,384 different vectors, chosen by hash; all are indexed.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    # Two hashes tell vectors apart.
    keyed = vectors.select("vec_id", "embedding", F.coalesce(finite, F.lit(False)).alias("valid"),
                           *[F.xxhash64(F.lit(seed), "embedding").alias(f"h{seed}") for seed in (1, 2)])
    one = F.first("embedding").alias("embedding")
    classes = keyed.filter("valid").groupBy("h1", "h2").agg(F.min("vec_id").alias("least"), F.count("*").alias("weight"), one)
    nodes = stored(classes.withColumns({"node": F.monotonically_increasing_id(), "dims": F.size("embedding")}), "embedding-nodes")
    count, width = nodes.agg(F.count("*"), F.coalesce(F.max("dims"), F.lit(1))).first()
    width = -(-width // SUBSPACE) * SUBSPACE
    sample = nodes.orderBy("h1", "h2").select("embedding").limit(SAMPLE).toArrow()
    if count:
        model = fit(_units(sample["embedding"], width), min(LISTS, count // LIST_ROWS + 1), similarity)
        found = stored(_links(nodes.select("node", "weight", "dims", "embedding"), model, width, similarity), "embedding-links")
        roots = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        grouped = nodes.select("node", "h1", "h2", "least", "weight").join(counts, "node", "left").join(roots, "node", "left")
        grouped = grouped.withColumn("root", F.coalesce("root", "node"))
        names = grouped.groupBy("root").agg(F.min("least").alias("name"))
        known = grouped.join(names, "root").select("h1", "h2", "name", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    else:
        known = nodes.select("h1", "h2", F.col("least").alias("name"), F.col("weight").alias("links"))
    joined = keyed.filter("valid").select("vec_id", "h1", "h2").join(known, ["h1", "h2"]).select("vec_id", F.col("links").alias("n_links"), F.col("name").alias("component_id"))
    alone = keyed.filter("not valid").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
