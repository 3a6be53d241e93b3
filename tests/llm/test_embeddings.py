"""Near-duplicate embeddings against comparing all pairs."""

import numpy as np

from eventide.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, node long, weight int"


def expected(rows, similarity=0.9):
    usable = [i for i, (_, e) in enumerate(rows) if e and all(x is not None and np.isfinite(x) for x in e) and any(e)]
    near = np.eye(len(rows), dtype=bool)
    for i in usable:
        for j in usable:
            a, b = (np.float32(rows[k][1]).astype(float) for k in (i, j))
            near[i, j] = len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= similarity
    np.fill_diagonal(near, True)
    labels = [r[0] for r in rows]
    while True:
        lower = [min(labels[j] for j in np.flatnonzero(row)) for row in near]
        if lower == labels:
            return sorted((r[0], int(near[i].sum()) - 1, labels[i], r[0] == labels[i]) for i, r in enumerate(rows))
        labels = lower


def found(spark, rows):
    table = spark.createDataFrame([(i, None if e is None else [None if x is None else float(x) for x in e], 1, 2) for i, e in rows], SCHEMA)
    return sorted(tuple(r) for r in embeddings.near_duplicates(table).collect())


def test_groups_chains_and_odd_vectors(spark):
    """Copies, tight and loose groups, a chain of links, random vectors and vectors that can't be compared (all made up)."""
    rng = np.random.default_rng(1)
    unit = lambda n: (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(rng.normal(size=(n, 16)))
    single = unit(300)
    tight = unit(1) + 0.03 * rng.normal(size=(120, 16))
    loose = unit(1) + 0.09 * rng.normal(size=(120, 16))
    a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    chain = [np.cos(t) * a + np.sin(t) * b for t in np.arange(0, 3, 0.4)]
    vectors = [*single, *tight, *loose, *chain, *[single[0]] * 40, *(3.5 * single[1:4]), single[5][:12], single[5][:12]]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1e30] * 16, [2e30] * 16]
    vectors = [v if v is None else list(v) for v in vectors]
    rows = [(int(i), vectors[int(n)]) for i, n in enumerate(rng.permutation(len(vectors)))]
    assert found(spark, rows) == expected(rows)


def test_empty_table_and_no_usable_vector(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None), (2, [0.0])]) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_codes_keep_nearly_all_links_at_the_bound():
    """Pairs at a cosine of exactly 0.9, the farthest that count, in 64 dimensions."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    y = 0.9001 * x + np.sqrt(1 - 0.9001 ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    model = embeddings.fit(np.concatenate([x[:1500], y[1500:]]), 90, 0.9)
    of_x, of_y = x @ model.centres.T, y @ model.centres.T
    seen = of_x[np.arange(3000), of_y.argmax(axis=1)] >= of_x.max(axis=1) - embeddings.NEARLY
    seen |= of_y[np.arange(3000), of_x.argmax(axis=1)] >= of_y.max(axis=1) - embeddings.NEARLY
    assert seen.mean() > 0.99
