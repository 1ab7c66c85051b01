import random
import zlib
from itertools import combinations

import pytest

from equicat.llm.sharding import assign_shards, minimax_cuts, write_shards

r = random.Random(17)


def test_cuts_reach_the_smallest_capacity():
    for _ in range(300):
        sizes = [r.choice([1, 2, 3, 9, 30]) for _ in range(r.randint(1, 11))]
        ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
        shards = r.randint(1, 5)
        best = min(
            max(b - a for a, b in zip([0, *cuts], [*cuts, ends[-1]]))
            for n in range(min(shards, len(ends))) for cuts in combinations(ends[:-1], n)
        )
        cuts = [0, *(ends[i] if i >= 0 else 0 for i in minimax_cuts(ends, shards)), ends[-1]]
        assert cuts == sorted(cuts) and max(b - a for a, b in zip(cuts, cuts[1:])) == best


def placed(df, shards):
    rows = assign_shards(df, shards).collect()
    by_shard = {}
    for x in rows:
        by_shard.setdefault(x["shard"], []).append(x)
    for own in by_shard.values():
        assert sorted(x["slot"] for x in own) == list(range(len(own)))
    assert set(by_shard) <= set(range(shards))
    return rows, {s: sum(x["size"] for x in own) for s, own in by_shard.items()}


def test_sizes_are_near_equal_and_copies_stay_together(spark):
    texts = ["é" * r.randint(0, 60) + str(i) for i in range(3_000)]
    rows = list(enumerate(texts + ["the same text"] * 1_500 + [None, None, "", ""]))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as shard", "2 as size")
    found, bytes_ = placed(df, 8)
    assert len(found) == len(rows)
    for x in found:
        text = rows[x["doc_id"]][1]
        assert x["size"] == len((text or "").encode()) + 8
        assert x["text_crc32"] == (None if text is None else zlib.crc32(text.encode()))
    shard_of = {}
    for x in found:
        assert shard_of.setdefault(rows[x["doc_id"]][1], x["shard"]) == x["shard"]
    alone = bytes_.pop(shard_of["the same text"])
    assert alone == 1_500 * 21 and max(bytes_.values()) - min(bytes_.values()) < 600


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(1, "a"), (1, "a"), (2, None)]])
def test_fewer_texts_than_shards(spark, rows):
    assert len(placed(spark.createDataFrame(rows, "doc_id long, text string"), 24)[0]) == len(rows)


def test_written_shards_hold_all_documents(spark, tmp_path):
    df = spark.createDataFrame([(i, f"text {i % 40}") for i in range(100)], "doc_id long, text string")
    write_shards(df, assign_shards(df, 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 100 and back.select("shard").distinct().count() == 4
