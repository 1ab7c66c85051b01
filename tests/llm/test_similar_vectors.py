import numpy as np

from equicat.llm.similar_vectors import similar_vectors


def brute(rows, least=0.9):
    ids = np.array([i for i, _ in rows])
    m = np.array([v for _, v in rows], dtype=float)
    m /= np.linalg.norm(m, axis=1)[:, None]
    near = m @ m.T >= least - 1e-12
    label = ids.copy()
    while True:
        new = np.array([label[near[i]].min() for i in range(len(ids))])
        if (new == label).all():
            return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
        label = new


def result(df):
    out = {}
    for r in similar_vectors(df).collect():
        assert r["kept"] == (r["vec_id"] == r["component_id"])
        out[r["vec_id"]] = (r["n_links"], r["component_id"])
    return out


def test_links_and_components_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(900, 32))
    near = centres[rng.integers(0, 300, 1500)] + rng.normal(size=(1500, 32)) * rng.uniform(0.05, 0.4, size=(1500, 1))
    rows = list(enumerate(np.vstack([centres, near]).tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, want = result(df), brute(rows)
    assert got.keys() == want.keys()
    found, there = (sum(n for n, _ in x.values()) for x in (got, want))
    assert 0.98 * there <= found <= there and all(got[i][0] <= want[i][0] for i in want)


def test_groups_larger_than_a_leaf_keep_all_links(spark):
    rng = np.random.default_rng(3)
    one, two, far = rng.normal(size=(3, 32))
    spread = rng.normal(size=(6_000, 32)) * np.repeat([0.3, 0.36], 3_000)[:, None]
    rows = np.vstack([one + spread[::2], two + spread[1::2], far + spread[:5] / 9, one + spread[:9]])
    rows = list(enumerate(rows.tolist()))
    assert result(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) == brute(rows)


def test_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(5, 40)] + [(50, [2.0, 4.0]), (51, [-1.0, 2.0]), (52, [1e200, 2e200]), (53, [1e-200, 0.0])]
    bad = [(100, None), (1, [0.0, 0.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (0, [])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").selectExpr("*", "1 as rep", "2 as vector")
    want = brute([(i, [x / max(map(abs, v)) for x in v]) for i, v in rows]) | {i: (0, i) for i, _ in bad}
    assert result(df) == want


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "vec_id long, embedding array<float>")) == {}
