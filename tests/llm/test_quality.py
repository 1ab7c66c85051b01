import math
import random
from collections import Counter, defaultdict

import pytest

from equicat.llm import quality

r = random.Random(13)
WORDS = ["stone", "river", "garden", "winter", "letter", "bridge", "silver", "orange", "candle", "window"]


def good(n):
    return " ".join(r.choices(WORDS, k=n)) + "."


def junk(n):
    return "".join(r.choice("qxzjkv#%&") for _ in range(n))


def plain_costs(trusted, texts):
    """Interpolated modified Kneser-Ney by dictionaries."""
    grams = lambda ts: [("    " + " ".join(t.split()))[i : i + 5] for t in ts for i in range(len(" ".join(t.split())))]
    tables = [Counter(grams(trusted))]
    for n in range(4, 0, -1):
        tables.insert(0, Counter(g[-n:] for g in tables[0]))
    out = {}
    models = []
    for table in tables:
        n1, n2, n3, n4 = (sum(c == i for c in table.values()) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        d = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) if a else 0.5 * i for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        total, freed = defaultdict(int), defaultdict(float)
        for g, c in table.items():
            total[g[:-1]] += c
            freed[g[:-1]] += d[min(c, 3) - 1]
        models.append((table, d, total, freed))
    for g in set(grams(texts)):
        p = 2.0**-12
        for n, (table, d, total, freed) in enumerate(models, 1):
            own = g[-n:]
            if own[:-1] in total:
                c = table[own]
                p = ((c - d[min(c, 3) - 1] if c else 0) + freed[own[:-1]] * p) / total[own[:-1]]
        out[g] = -math.log(p)
    return out


def test_probabilities_equal_plain_model(spark):
    trusted, other = [good(30) for _ in range(8)], ["a  new\ttext", "stone river?", "é漢"]
    rows = spark.createDataFrame([(t, True) for t in trusted] + [(t, False) for t in other], "text string, trains boolean")
    counted = rows.mapInArrow(quality._count_runs, "run long, count long").groupBy("run").sum("count").toDF("run", "count")
    got = {x["run"]: x["cost"] for x in quality.run_probabilities(counted).collect()}
    want = plain_costs(trusted, trusted + other)
    assert len(got) == len(want)
    for gram, cost in want.items():
        run = sum((ord(c) & 4095) << 12 * i for i, c in enumerate(reversed(gram)))
        assert got[run] == pytest.approx(cost, rel=1e-5)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, good(r.choice([20, 100])) if i % 5 else junk(200), "en") for i in range(600)]
    odd = [(900, None, "en"), (901, " \n", "en"), (902, good(30), None), (903, good(30_000), "xx"), (904, junk(300), "xx")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "1 as row", "2 as count")


def test_junk_goes_and_unseen_good_text_stays(spark, docs):
    trusted = docs.where("doc_id < 300 and doc_id % 5 > 0")
    for shared in (quality.SHARED_RUNS, 0):  # by a shared table, and by a join
        rated = {x["doc_id"]: x for x in quality.rate_quality(docs, trusted, shared_runs=shared).collect()}
        assert len(rated) == 605
        assert sum(rated[i]["kept"] == (i % 5 > 0) for i in range(300, 600)) >= 290
        assert [rated[i]["kept"] for i in range(900, 905)] == [False, False, True, True, False]
        assert rated[900]["perplexity"] is None


def test_nothing_trusted_and_empty_table(spark, docs):
    none = docs.where("false")
    assert quality.rate_quality(docs, none).where("kept").count() == 603
    assert quality.rate_quality(none, none).count() == 0
