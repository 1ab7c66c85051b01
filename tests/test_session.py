"""Session helpers: fresh run folders, staged tables read back unchanged."""

import pytest
from pyspark.sql import functions as F

from equicat.session import drop_staged, run_folder, stage, staged_tables


def test_run_folders_are_new_and_stage_round_trips(spark):
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b
    df = spark.range(5).withColumn("t", F.concat(F.lit("v"), F.col("id").cast("string")))
    back = stage(df, "roundtrip")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_staged_tables_are_dropped_on_request(spark, monkeypatch):
    monkeypatch.setattr("equicat.session._staged", [])  # other tests still read theirs
    back = stage(spark.range(5), "short-lived")
    path = back.inputFiles()[0].rsplit("/", 1)[0]
    assert drop_staged(spark) == 1 and drop_staged(spark) == 0
    assert not spark.sparkContext._jvm.java.io.File(path.removeprefix("file:").replace("//", "")).exists()


def test_a_job_drops_its_own_tables_but_the_last(spark):
    before = stage(spark.range(1), "kept-table")
    mark = staged_tables()
    first, last = stage(spark.range(2), "passing-table"), stage(spark.range(3), "last-table")
    assert drop_staged(spark, mark, but_last=True) == 1
    assert before.count() == 1 and last.count() == 3 and staged_tables() == mark + 1
    with pytest.raises(Exception):
        first.count()
