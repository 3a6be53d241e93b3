"""The dataset manifest against hashing level by level in plain Python."""

import hashlib
import zlib

import numpy as np
import pytest

from eventide.llm import jobs, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, position int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level):
    """The root over ``level`` and, for each leaf, what stands before and after each node on its way."""
    at, ways = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = i // 16 * 16
            ways[leaf].append(("".join(level[run:i]), "".join(level[i + 1:run + 16])))
            at[leaf] = i // 16
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0], ways


def expected(rows):
    digest = lambda r, text: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)))
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(r, r[1]))):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree([digest(r, r[1]) for r in groups[s]]) for s in names}
    root, tops = tree([subroots[s][0] for s in names])
    out = []
    for name, top in zip(names, tops):
        for row, way in zip(groups[name], subroots[name][1]):
            leaf = folded = digest(row, row[1])
            if row[0] is not None and row[1] and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                folded = digest(row, "".join(c.lower() if c.isascii() else c for c in row[1]))
            for before, after in way + top:
                folded = sha(before + folded + after)
            out.append((row[0], leaf, subroots[name][0], root, sha("".join(b + a for b, a in way + top)), folded, folded == root))
    return out


def check(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    got = [tuple(r) for r in jobs.manifest_proofs(spark, folder).collect()]
    key = lambda r: (r[0] is not None, r)
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    return got


def test_odd_rows(spark, scratch_dir):
    """Nulls in every column, repeated rows, a source named by the empty string, non-ASCII text and clashing columns."""
    rows = [(i, f"Text Number {i} É", "en", "ab"[i % 2], i, "x", 0) for i in range(40)]
    rows += [(None, "No id", None, "a", None, "x", 0), (7, "Text Number 7 É", "en", "b", 7, "x", 0), (100, None, "en", None, 0, None, None),
             (101, "", "de", "", 0, "x", 0), (102, "ONE" * 50_000, "de", "Ä", 150_000, "x", 0), (103, "a:b-", "de", "Ä", 4, "x", 0)]
    got = check(spark, scratch_dir, rows)
    assert {r[-1] for r in got} == {True, False}


def test_trees_of_several_blocks_and_many_groups(spark, scratch_dir):
    rows = [(i, f"T {i}", None, "big" if i < merkle.BLOCK + 300 else f"s{i % 20}", 1, None, None) for i in range(merkle.BLOCK + 400)]
    check(spark, scratch_dir, rows)


def test_empty_table_and_single_row(spark, scratch_dir):
    check(spark, f"{scratch_dir}/one", [(1, "A", "en", "s", 1, None, None)])
    rows = spark.createDataFrame([], "id long, source string, leaf string, claim string")
    assert merkle.prove_rows(rows, "source", "id", ["id"]).count() == 0


@pytest.mark.parametrize("levels, leaves", [(1, 1), (2, 1), (2, 16), (3, 17), (3, 256), (4, 257), (4, 4095), (5, 4097)])
def test_layout_places_every_node_once_and_keeps_lower_trees_together(levels, leaves):
    where = merkle.layout(levels, leaves)
    assert [len(x) for x in where[::-1]] == [max(1, -(-leaves // 16 ** i)) for i in range(levels)]
    assert sorted(np.concatenate(where)) == list(range(sum(map(len, where))))
    if levels == 4:
        # Below the two upper levels, a parent and its children fill one stretch.
        assert where[3][0] == where[2][0] + 1 and where[3][:16].tolist() == list(range(where[3][0], where[3][0] + 16))
