"""The insults in these tests are made-up words."""

import random

import pytest

from equicat.llm import toxicity

r = random.Random(11)
PLAIN = [f"plain{i}" for i in range(3_000)]
RUDE = [f"rude{i}" for i in range(12)]


def text(length, rude):
    words = r.choices(PLAIN, k=length) + r.choices(RUDE, k=3 if rude else 0)
    r.shuffle(words)
    return " ".join(words).capitalize()


def test_held_out_accuracy(spark):
    rows = [(i, text(r.choice([10, 80, 600]), i % 8 == 0), "x") for i in range(1_600)]
    odd = [(9_000, None, "x"), (9_001, "", "x"), (9_002, text(30_000, False), "x"), (9_003, "RUDE1, rude2!", "x"), (9_003, "RUDE1, rude2!", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxicity string")
    marks = [(i, i % 2, int(i % 8 == 0)) for i in range(800)] + [(5, 1, None), (77_777, 1, 1), (8, 0, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    chain = toxicity.learn_toxicity(docs, labels)
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1  # the second model sees the first one's probability
    scored = toxicity.score_toxicity(docs, chain).collect()
    assert len(scored) == len(rows) + len(odd)
    toxic = {x["doc_id"]: x["toxicity"]["toxic"] >= toxicity.REJECTED for x in scored}
    assert sum(toxic[i] == (i % 8 == 0) for i in range(800, 1_600)) >= 790
    assert toxic[9_003] and not toxic[9_002] and not toxic[9_000] and not toxic[9_001]


@pytest.mark.parametrize("n", [0, 1])
def test_without_labels(spark, n):
    docs = spark.createDataFrame([(1, "some text")][:n], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert len(scored) == n and all(max(x["toxicity"]) < 1e-6 for x in scored)
