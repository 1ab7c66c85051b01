import random

import pytest

from equicat.llm import mixing

r = random.Random(19)


def test_shares_stop_at_three_times_a_source():
    assert mixing.share_words([100, 100, 100], [1, 1, 2]) == [75, 75, 150]
    assert mixing.share_words([10, 100, 1_000], [5, 2, 1]) == [30, 300, 780]
    assert mixing.share_words([0, 10], [5, 1]) == [0, 10]
    assert mixing.share_words([], []) == []


def test_flight_keeps_both_totals():
    for n in (1, 2, 3, 50, 2_000):
        words = [r.choice([0, 5, 5, r.randint(1, 900)]) for _ in range(n)]
        chances = [r.random() for _ in range(n)]
        flown = mixing.cube_flight(chances, words, random.Random(n))
        assert sum(0 < p < 1 for p in flown) <= 2
        assert abs(sum(flown) - sum(chances)) < 1e-5
        assert abs(sum(p * w for p, w in zip(flown, words)) - sum(p * w for p, w in zip(chances, words))) < 1e-3


def test_chances_are_kept_on_average():
    words, chances = [3, 8, 8, 1, 20, 7], [0.2, 0.5, 0.7, 0.4, 0.9, 0.3]
    runs = [mixing.cube_flight(chances, words, random.Random(i)) for i in range(4_000)]
    assert all(abs(sum(x[i] for x in runs) / 4_000 - p) < 0.04 for i, p in enumerate(chances))


def test_sources_meet_their_targets_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)
    source = lambda i: ["a", "b", "B", None][min(r.randrange(12), 3)] if i % 3 else "hot"
    rows = [(i, source(i), " ".join(["w"] * r.randint(0, 200))) for i in range(4_000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as chance", "2 as size")
    first, again = (sorted(map(tuple, mixing.mix_sources(d).collect())) for d in (df, df.repartition(3)))
    assert first == again and len(first) == len(rows)
    taken, target = {}, {}
    for doc, size, _, wanted, copies in first:
        assert size == len(rows[doc][2].split()) and 0 <= copies <= 3
        name = rows[doc][1]
        taken[name], target[name] = taken.get(name, 0) + size * copies, wanted
    total = sum(x[1] for x in first)
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[n] - target[n]) <= 0.002 * target[n] + 5 for n in target)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)], [(1, "a", "x y"), (1, "a", "x y"), (2, None, "")]])
def test_small_tables(spark, rows):
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted(x["doc_id"] for x in got) == [x[0] for x in rows]


def test_weights_whose_shares_round_to_whole_copies(spark):
    df = spark.createDataFrame([(i, "w w w", "ab"[i % 2]) for i in range(300)], "doc_id long, text string, source string")
    taken = dict(mixing.mix_sources(df, weights=(0.1, 0.1)).groupBy("copies").count().collect())
    assert taken == {1: 300}
    uneven = mixing.mix_sources(df, weights=(0.1, 0.2)).collect()
    assert abs(sum(x["copies"] for x in uneven) - 300) <= 2
