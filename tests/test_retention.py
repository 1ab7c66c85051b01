"""Estimated ranges in common against exact sets of made-up NDCs."""

import datetime as dt
import random

from equicat.operators.retention import range_retention, summarize_ranges

DAYS = [dt.date(2026, m, 5) for m in (1, 2, 3)]


def test_estimates_lie_near_exact_numbers(spark):
    r = random.Random(5)
    sets = {(s, d): set(r.sample(range(size), size * 2 // 3)) for s, size in (("BIG", 30_000), ("SMALL", 30), ("ONE", 3)) for d in DAYS}
    rows = [(d, str(n), r.choice([s, f" {s.lower()} "])) for (s, d), ndcs in sets.items() for n in ndcs]
    rows += rows[:50] + [(DAYS[0], "1", None), (DAYS[0], "1", "only once")]
    catalog = spark.createDataFrame(rows, "release date, ndc string, supplier string")
    found = {tuple(x[:3]): tuple(x[3:]) for x in range_retention(summarize_ranges(catalog)).collect()}
    assert len(found) == 9
    for (s, a, b), (kept, total) in found.items():
        one, other = sets[s, a], sets[s, b]
        allowed = 0.05 * len(one | other) if s == "BIG" else 0
        assert abs(kept - len(one & other)) <= allowed and abs(total - len(one | other)) <= allowed
    fewer = range_retention(summarize_ranges(catalog.where("release < '2026-03-01'").repartition(7))).collect()
    assert {tuple(x[:3]): tuple(x[3:]) for x in fewer}.items() <= found.items()
