import random
from collections import Counter

import pytest

from equicat.llm import near_duplicates as module

r = random.Random(7)
WORDS = [f"word{i}" for i in range(2_000)]


def runs(text):
    w = text.lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))


def similarity(a, b):
    a, b = runs(a), runs(b)
    return sum((a & b).values()) / sum((a | b).values())


def edited(text, edits):
    w = text.split()
    for _ in range(edits):
        w[r.randrange(len(w))] = r.choice(WORDS)
    return " ".join(w)


def groups(df):
    rows = module.near_duplicates(df).collect()
    assert all(x["kept"] == (x["doc_id"] == x["component_id"]) for x in rows)
    return {x["doc_id"]: x["component_id"] for x in rows}


def test_estimates_follow_weighted_similarity():
    pairs = []
    for length in (3, 5, 9, 60, 400, 6_000):
        for edits in (0, 1, 2, length // 40):
            text = " ".join(r.choices(WORDS[: r.choice([4, 2_000])], k=length))
            pairs.append((text, edited(text, edits).upper()))
    texts = [t for p in pairs for t in p]
    lowest = module.sketch(*module.weighted_runs(texts), len(texts))
    for i, (a, b) in enumerate(pairs):
        assert abs(similarity(a, b) - (lowest[2 * i] == lowest[2 * i + 1]).mean()) < 0.14


def test_planted_copies_join_and_others_stay(spark):
    rows, copies = [], {}
    for i in range(0, 1_000, 10):
        text = " ".join(r.choices(WORDS, k=r.choice([40, 200, 900])))
        rows.append((i, text))
        rows.append((i + 1, text.upper() if i % 20 else "  " + text))
        copy = edited(text, max(1, len(text.split()) // 100))
        rows.append((i + 2, copy))
        copies |= {i: i, i + 1: i, i + 2: i if similarity(text, copy) > 0.88 else None}
        passage = " ".join(["shared", "passage"] * 8)
        rows.append((i + 3, " ".join([*r.choices(WORDS, k=60), passage])))
        copies[i + 3] = i + 3
    odd = [(2_000, None), (2_001, ""), (2_002, " \n"), (2_003, "one"), (2_004, "ONE "), (2_005, "")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "1 as weight", "2 as bucket")
    got = groups(df)
    assert len(got) == len(rows) + len(odd)
    assert all(got[i] == c for i, c in copies.items() if c is not None)
    assert [got[i] for i, _ in odd] == [2_000, 2_001, 2_002, 2_003, 2_003, 2_005]


@pytest.mark.parametrize("block_rows", [512, 1])
def test_pairs_close_to_the_limit_are_decided_exactly(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    own, rows, want = random.Random(11), [], {}
    while len(rows) < 240:
        words = own.choices(WORDS, k=200)
        other = list(words)
        for i in own.sample(range(0, 200, 6), 4):
            other[i] = "changed"
        other = other[: own.randrange(194, 201)]
        a, b = " ".join(words), " ".join(other)
        if 0.77 < similarity(a, b) < 0.83:
            want |= {len(rows): len(rows), len(rows) + 1: len(rows) + (similarity(a, b) < 0.8)}
            rows += [(len(rows), a), (len(rows) + 1, b)]
    assert 40 < sum(i != c for i, c in want.items()) < 80
    assert groups(spark.createDataFrame(rows, "doc_id long, text string")) == want


def test_group_larger_than_a_block_stays_connected(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 8)
    text, chain = " ".join(r.choices(WORDS, k=200)), []
    for i in range(60):
        chain.append((i, text))
        text = edited(text, 1)  # neighbours are alike, the ends of the chain are not
    assert similarity(chain[0][1], chain[-1][1]) < 0.5
    assert set(groups(spark.createDataFrame(chain, "doc_id long, text string")).values()) == {0}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(5, "a b c d e f"), (5, "a b c d e f")]])
def test_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(x) for x in module.near_duplicates(df).collect()] == [(i, i, True) for i, _ in rows]
