"""Market coverage against a day-by-day count of made-up packages."""

import datetime as dt
import random

from equicat.operators.market import market_coverage

FIRST = dt.date(2020, 1, 1)


def day(n):
    return (FIRST + dt.timedelta(n)).strftime("%Y%m%d")


def test_equals_daily_count(spark):
    r = random.Random(6)
    ndcs = [f"{i:05d}-0001-01" for i in range(30)]
    release = [(n, r.choice(["a", "b", "c", None]), r.choice(["Acme", " ACME ", "Best", None])) for n in ndcs]
    records = []
    for n in ndcs[:28]:
        for _ in range(r.randint(1, 3)):
            start = r.randint(0, 60)
            records.append((n, r.choice([day(start)] * 6 + [None, "20201332"]), r.choice([day(start + r.randint(-2, 30))] * 4 + [None, "soon"])))
    found = market_coverage(
        spark.createDataFrame(release + release[:3], "ndc string, equiv_code string, supplier string"),
        spark.createDataFrame(records, "ndcpackagecode string, startmarketingdate string, endmarketingdate string"),
    ).collect()

    def readable(text):
        return text is not None and text.isdigit() and text[4:6] <= "12"

    wanted = {}
    for code in "abc":
        for n in range(120):
            on = {p for p, start, end in records if readable(start) and start <= day(n) and (not readable(end) or day(n) <= end)}
            there = [(p, s) for p, c, s in release if c == code and p in on]
            wanted[code, n] = (len(there), len({s.strip().upper() for _, s in there if s}))
    for code in "abc":
        runs = sorted(x for x in found if x["equiv_code"] == code)
        start = next(n for n in range(120) if wanted[code, n][0])
        assert runs[0]["valid_from"] == FIRST + dt.timedelta(start) and runs[-1]["valid_to"] is None
        for run, after in zip(runs, runs[1:]):
            assert run["valid_to"] + dt.timedelta(1) == after["valid_from"] and run[3:] != after[3:]
        for n in range(start, 120):
            on_day = [x for x in runs if x["valid_from"] <= FIRST + dt.timedelta(n) and (x["valid_to"] is None or FIRST + dt.timedelta(n) <= x["valid_to"])]
            assert [tuple(x[3:]) for x in on_day] == [wanted[code, n]]
