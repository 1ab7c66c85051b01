import numpy as np
import pytest

from equicat.llm.nearest import nearest_vectors


def brute(rows, queries, k):
    ids = np.array(sorted({(i, tuple(v)) for i, v in rows}), dtype=object)
    keys, m = np.array([x[0] for x in ids]), np.array([x[1] for x in ids], dtype=float)
    out = {}
    for q, v in queries:
        s = m @ np.array(v, dtype=float)
        order = [i for i in np.lexsort((keys, -np.round(s, 12))) if keys[i] != q][:k]
        out[q] = [(int(keys[i]), s[i]) for i in order]
    return out


def answers(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_recall_and_order(spark):
    rng = np.random.default_rng(1)
    m = rng.normal(size=(4000, 24)) * rng.uniform(0.5, 2, size=(4000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = answers(nearest_vectors(df, df.where("vec_id % 20 = 0")))
    want = brute(rows, rows[::20], 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({x[0] for x in got[q]} & {x[0] for x in want[q]}) / 20 for q in want]) >= 0.9
    for q in got:
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in got[q]], [m[i] @ m[q] for i, _ in got[q]], atol=1e-12)


def test_copies_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(i, [2.0, 1.0]) for i in range(60, 70)]
    bad = [(100, None), (120, [0.0, 0.0]), (140, [nan, 1.0]), (160, [inf, 1.0]), (180, [None, 1.0]), (200, [])]
    df = spark.createDataFrame(rows + rows[:3] + bad, "vec_id long, embedding array<double>").selectExpr("*", "1 as rank", "2 as ids")
    got = answers(nearest_vectors(df, df.where("vec_id % 20 = 0")))
    assert got == {q: brute(rows, [(q, dict(rows)[q])], 20)[q] for q in (0, 20, 40, 60)}


@pytest.mark.parametrize("n", [0, 1, 7])
def test_few_rows(spark, n):
    df = spark.createDataFrame([(i, [float(i + 1), -1.0]) for i in range(n)], "vec_id long, embedding array<float>")
    got = answers(nearest_vectors(df, df))
    assert {q: len(v) for q, v in got.items()} == ({q: n - 1 for q in range(n)} if n > 1 else {})
