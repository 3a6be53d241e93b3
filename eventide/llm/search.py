"""Ranked lexical search: the highest-scoring documents for each of a set of queries, by BM25 in whole numbers.

Documents are indexed in shards, one for each Arrow batch of rows; a shard lists
for each term of the queries the documents that hold it. Each shard is searched
term at a time, rarest term first: a term's postings add to the documents' scores
(their accumulators). Once the terms that are left cannot lift a new document to
the k-th best score so far, no accumulator is added; the existing ones are still
completed exactly. The best of all shards are then ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.storage import stored

QUERY_BYTES = 16 << 20  # of query texts that are searched for together

# ASCII letters in lower case, digits and all other bytes from 0x80 on; the rest separates terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_PIECE = 1 << 20

_INDEX = ("shard long, docs long, terms long, doc_ids array<{id}>, lengths array<int>, codes array<int>, "
          "starts array<int>, holders array<int>, counts array<int>")


def terms_of(text: str | bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size: runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    body = (text if isinstance(text, bytes) else text.encode()).translate(_TERM_BYTES)
    start = 0
    while start < len(body):
        end = body.find(b" ", start + _PIECE)
        end = len(body) if end < 0 else end
        yield body[start:end].split()
        start = end


def _index(codes: dict[bytes, int]):
    """A function that lists, for each batch of documents, which of them hold the terms in ``codes`` and how often."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            lengths, found = [], []
            for text in batch["text"]:
                length, own = 0, []
                for words in terms_of(text.as_py() or b""):
                    length += len(words)
                    own += [codes[w] for w in words if w in codes]
                lengths.append(length)
                found.append(np.array(own, np.int64))
            holder = np.repeat(np.arange(len(found)), [len(x) for x in found])
            pairs, counts = np.unique(np.concatenate([*found, np.array([], np.int64)]) * len(found) + holder, return_counts=True)
            code, holder = np.divmod(pairs, max(len(found), 1))
            present, starts = np.unique(code, return_index=True)
            one = {"shard": (TaskContext.get().partitionId() << 32) + number, "docs": sum(n > 0 for n in lengths), "terms": sum(lengths)}
            lists = {"doc_ids": batch["doc_id"], "lengths": lengths, "codes": present, "starts": starts, "holders": holder, "counts": counts}
            kinds = {name: batch["doc_id"].type if name == "doc_ids" else pa.int32() for name in lists}
            yield pa.RecordBatch.from_pydict({
                **{name: pa.array([x], pa.int64()) for name, x in one.items()},
                **{name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x, kinds[name]))
                   for name, x in lists.items()}})
    return build


def best_accumulators(postings: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with the ``k`` highest sums of gains, ties with the last included, and all their sums.

    ``postings`` holds, rarest term first, the ascending numbers of the documents
    with a term and what it adds to their scores.
    """
    left = np.cumsum([gains.max(initial=0) for _, gains in reversed(postings)])[::-1]
    score = np.zeros(documents, np.int64)
    alive, adding = np.array([], np.int64), True
    for (holders, gains), most in zip(postings, left):
        if adding and len(alive) >= k:
            # A new document can reach `most` at best, counting this term and all after it.
            adding = most >= np.partition(score[alive], -k)[-k]
        if adding:
            score[holders] += gains
            alive = np.flatnonzero(score)
        else:
            at = np.minimum(np.searchsorted(holders, alive), len(holders) - 1)
            held = holders[at] == alive
            score[alive[held]] += gains[at[held]]
    if len(alive) > k:
        alive = alive[score[alive] >= np.partition(score[alive], -k)[-k]]
    return alive, score[alive]


def _search(queries: list[dict[int, int]], rarity: dict[int, tuple[int, int]], documents: int, terms: int, k: int):
    """A function that finds each query's best documents in a shard; ``rarity`` has each term's frequency and weight."""
    def search(table: pa.Table) -> pa.Table:
        shard = {name: table[name].chunk(0).flatten() for name in ("doc_ids", "lengths", "codes", "starts", "holders", "counts")}
        lengths, codes, starts, holders, counts = (shard[c].to_numpy().astype(np.int64) for c in ("lengths", "codes", "starts", "holders", "counts"))
        damping = 75 + (25 * lengths * documents) // max(terms, 1)
        gains = (1_000_000_000 * counts) // (1000 * counts + 12 * damping[holders])
        span = {code: slice(a, b) for code, a, b in zip(codes.tolist(), starts.tolist(), [*starts.tolist()[1:], len(holders)])}
        found = [pa.table({"query": pa.array([], pa.int64()), "doc_id": shard["doc_ids"][:0], "score": pa.array([], pa.int64())})]
        for number, query in enumerate(queries):
            wanted = sorted((c for c in query if c in span), key=lambda c: rarity[c])
            postings = [(holders[span[c]], gains[span[c]] * (rarity[c][1] * query[c])) for c in wanted]
            best, scores = best_accumulators(postings, len(lengths), k)
            hits = pa.table({"query": pa.array([number] * len(best), pa.int64()), "doc_id": shard["doc_ids"].take(pa.array(best)),
                             "score": pa.array(scores, pa.int64())})
            found.append(hits.sort_by([("score", "descending"), ("doc_id", "ascending")])[:k])
        return pa.concat_tables(found)
    return search


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Rank ``docs(doc_id, text)`` for every row of ``queries(item_id, text)``: ``item_id, rank, doc_id, score``.

    Each query gets its ``k`` best documents with a score above 0, equal scores by
    ascending ``doc_id`` (null last). Queries are taken together up to 16 MB of
    text and the documents are indexed once for each such block. Null and empty
    texts match nothing; a repeated query is answered each time, and repeated
    documents are ranked as documents of their own.
    """
    numbered = stored(queries.select("item_id", "text", F.monotonically_increasing_id().alias("number")), "queries")
    size = numbered.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BYTES + 1
    kind = queries.schema["item_id"]
    found = [_search_block(docs, numbered.filter(F.col("number") % blocks == i).orderBy("number").collect(), kind, k) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _search_block(docs: DataFrame, rows: list[Row], kind: StructField, k: int) -> DataFrame:
    """The best documents for the queries in ``rows``, of which there are few enough to hold."""
    codes: dict[bytes, int] = {}
    queries = []
    for row in rows:
        query: dict[int, int] = {}
        for words in terms_of(row["text"] or ""):
            for word in words:
                code = codes.setdefault(word, len(codes))
                query[code] = query.get(code, 0) + 1
        queries.append(query)
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    index = stored(texts.mapInArrow(_index(codes), _INDEX.format(id=key)), "search-index")
    n, total = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    ends = F.concat(F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))), F.array(F.size("holders")))
    held = index.filter(F.size("codes") > 0).select(F.explode(F.arrays_zip("codes", "starts", ends.alias("ends"))).alias("t"))
    frequencies = held.groupBy("t.codes").agg(F.sum(F.col("t.ends") - F.col("t.starts")).alias("df")).collect()  # one row for each query term
    rarity = {r["codes"]: (r["df"], math.floor(1000 * math.log((2 * n + 2) / (2 * r["df"] + 1)))) for r in frequencies}
    out = StructType([StructField("query", LongType()), StructField("doc_id", docs.schema["doc_id"].dataType), StructField("score", LongType())])
    hits = index.groupBy("shard").applyInArrow(_search(queries, rarity, n, total, k), out)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                              StructType([StructField("query", LongType()), kind]))
    ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")
