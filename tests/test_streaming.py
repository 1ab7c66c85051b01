"""Streams over inputs split into several files, stopped and restarted:
results equal the batch answers and no row is taken twice."""

import tempfile

from pyspark.sql import functions as F

from equicat.operators.pricing import build_prices
from equicat.plans import listing, releases
from equicat.sources.tables import SCHEMAS, read_table
from equicat.streaming import jobs as S
from equicat.streaming.tables import read_keyed_table, read_stream, upsert_batch
from helpers import rows_of


def _split(df, order_col, parts, root):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder
    each, and return the folders."""
    bounds = df.select(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    folders = []
    for i in range(parts):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        path = f"{root}/part{i}"
        part.coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _stage_files(spark, folders, source, first=0):
    """Copy each part's data file into the stream folder (one file per
    arrival), numbering arrivals from ``first``."""
    import glob
    import os
    import shutil

    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(folders):
        for j, file in enumerate(sorted(glob.glob(f"{f}/*.parquet"))):
            shutil.copy(file, f"{source}/arrival-{first + i:03d}-{j:03d}.parquet")


def test_listing_ingest_restarts_without_loss_or_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-listing-")
    packages = read_table(spark, sf001, "fda_package")
    products = read_table(spark, sf001, "fda_product")
    parts = _split(packages, "src_order", 3, f"{root}/parts")
    source = f"{root}/source"
    _stage_files(spark, parts[:2], source)
    stream = read_stream(spark, source, SCHEMAS["fda_package"], files_per_batch=1)
    S._run(S.start_listing_ingest(stream, products, f"{root}/table", f"{root}/ck"))
    _stage_files(spark, parts[2:], source, first=2)
    stream = read_stream(spark, source, SCHEMAS["fda_package"], files_per_batch=1)
    S._run(S.start_listing_ingest(stream, products, f"{root}/table", f"{root}/ck"))
    got = read_keyed_table(spark, f"{root}/table", ["ndc"], None).select(*S.STREAM_LISTING_COLUMNS)
    expected = listing.load_listing(spark, sf001).select(*S.STREAM_LISTING_COLUMNS)
    assert rows_of(got) == rows_of(expected)


def test_price_merge_prices_each_row_once_across_restarts(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-prices-")
    cw = read_table(spark, sf001, "ndc_crosswalk").withColumn("k", F.xxhash64(*[F.col(c) for c in SCHEMAS["ndc_crosswalk"].names]))
    lim = read_table(spark, sf001, "asp_limits")
    add = read_table(spark, sf001, "addendum_b")
    parts = _split(cw.withColumn("k", F.abs(F.col("k")) % 1000), "k", 2, f"{root}/parts")
    source = f"{root}/source"
    _stage_files(spark, parts[:1], source)
    schema = SCHEMAS["ndc_crosswalk"].add("k", "long")
    for _ in range(2):
        stream = read_stream(spark, source, schema, files_per_batch=1).drop("k")
        S._run(S.start_price_merge(stream, lim, add, "2026-10-05", f"{root}/table", f"{root}/ck"))
    _stage_files(spark, parts[1:], source, first=1)
    stream = read_stream(spark, source, schema, files_per_batch=1).drop("k")
    S._run(S.start_price_merge(stream, lim, add, "2026-10-05", f"{root}/table", f"{root}/ck"))
    got = spark.read.parquet(f"{root}/table")
    expected = build_prices(read_table(spark, sf001, "ndc_crosswalk"), lim, add, "2026-10-05")
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_release_changes_cover_every_consecutive_pair(spark, sf001):
    got = S.stream_release_changes(spark, sf001)
    cat = read_table(spark, sf001, "published_catalog")
    dates = [r.release for r in cat.select("release").distinct().orderBy("release").collect()]
    for old, new in zip(dates, dates[1:]):
        part = got.where((F.col("old_release") == F.lit(old)) & (F.col("new_release") == F.lit(new)))
        assert rows_of(part.drop("old_release", "new_release")) == rows_of(releases.diff_releases(spark, sf001, old, new))
    assert got.where(F.col("new_release") == F.lit(dates[0])).count() == 0


def test_release_in_parts_and_out_of_order_is_compared_whole(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-parts-")
    cat = read_table(spark, sf001, "published_catalog")
    dates = [r.release for r in cat.select("release").distinct().orderBy("release").collect()][:3]
    half = F.pmod(F.xxhash64("ndc"), F.lit(2))
    for i, (date, part) in enumerate([(0, 0), (2, 0), (0, 1), (2, 1), (1, 0), (1, 1)]):
        path = f"{root}/part{i}"
        cat.where((F.col("release") == F.lit(dates[date])) & (half == part)).coalesce(1).write.parquet(path)
        _stage_files(spark, [path], f"{root}/source", first=i)
        stream = read_stream(spark, f"{root}/source", SCHEMAS["published_catalog"], files_per_batch=1)
        S._run(S.start_release_changes(stream, f"{root}/state", f"{root}/out", f"{root}/ck"))
    got = S.read_release_changes(spark, f"{root}/out", dates)
    for old, new in zip(dates, dates[1:]):
        part = got.where(F.col("new_release") == F.lit(new))
        assert {r.old_release for r in part.select("old_release").distinct().collect()} == {old}
        assert rows_of(part.drop("old_release", "new_release")) == rows_of(releases.diff_releases(spark, sf001, old, new))


def test_keyed_table_compaction_and_replay(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    batches = [
        [("a", 1), ("b", 1)],
        [("b", 2), ("c", 2)],
        [("a", 3)],
        [("d", 4), ("c", 4)],
        [("b", 5)],
    ]
    for i, rows in enumerate(batches):
        upsert_batch(spark, root, spark.createDataFrame(rows, "k string, v long"), ["k"], i, compact_every=2)
    upsert_batch(spark, root, spark.createDataFrame(batches[3], "k string, v long"), ["k"], 3, compact_every=2)
    got = {r.k: r.v for r in read_keyed_table(spark, root, ["k"], None).collect()}
    assert got == {"a": 3, "b": 5, "c": 4, "d": 4}
