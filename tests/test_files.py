"""File round trips in fresh folders; all file contents are made up for the
tests."""

import csv
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from equicat.operators.pricing import build_prices
from equicat.plans.catalog import CATALOG_COLUMNS, publish_catalog, publish_catalog_files_job
from equicat.sources.files import read_listing_csv, read_report_csv, write_csv


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as f:
        f.write(text)


def test_report_csv_skips_preamble_and_keeps_named_columns(spark):
    d = tempfile.mkdtemp(prefix="report-")
    preamble = "\n".join(f"Preamble line {i}, with commas" for i in range(8))
    body = 'HCPCS Code,Short Description,Payment Limit\nJ0001,Caf\xe9 inj,10.600\n\n"J0002","two, parts",N/A\nJ0003 ,x,1\n'
    _write(f"{d}/limits.csv", preamble + "\n" + body, encoding="ISO-8859-1")
    df = read_report_csv(spark, f"{d}/limits.csv", 8, ["HCPCS Code", "Payment Limit"])
    got = [(r["HCPCS Code"], r["Payment Limit"]) for r in df.orderBy("src_order").collect()]
    assert got == [("J0001", "10.600"), ("J0002", None), ("J0003 ", "1")]


def test_report_csv_feeds_the_price_merge(spark):
    d = tempfile.mkdtemp(prefix="reports-")
    pre8 = "\n".join(f"note {i}" for i in range(8)) + "\n"
    pre4 = "\n".join(f"note {i}" for i in range(4)) + "\n"
    _write(f"{d}/cw.csv", pre8 + "_2026_CODE,NDC2,Short Description,Drug Name,PKG SIZE,PKG QTY,BILLUNITSPKG\nJ0001,12345-6789-01,A,B,2,1,1\n", "ISO-8859-1")
    _write(f"{d}/asp.csv", pre8 + "HCPCS Code,Payment Limit\nJ0001,10.6\n", "ISO-8859-1")
    _write(f"{d}/add.csv", pre4 + "HCPCS Code,SI\nJ0001,K\n", "ISO-8859-1")
    cw = read_report_csv(spark, f"{d}/cw.csv", 8, ["_2026_CODE", "NDC2", "Short Description", "Drug Name", "PKG SIZE", "PKG QTY", "BILLUNITSPKG"])
    cw = cw.select(
        F.col("_2026_CODE").alias("hcpcs_code"), F.col("NDC2").alias("ndc2"), F.col("Short Description").alias("short_description"),
        F.col("Drug Name").alias("drug_name"), F.col("PKG SIZE").cast("double").alias("pkg_size"),
        F.col("PKG QTY").cast("double").alias("pkg_qty"), F.col("BILLUNITSPKG").cast("double").alias("billunitspkg"),
    )
    lim = read_report_csv(spark, f"{d}/asp.csv", 8, ["HCPCS Code", "Payment Limit"]).select(
        F.col("HCPCS Code").alias("hcpcs_code"), F.col("Payment Limit").alias("payment_limit"))
    add = read_report_csv(spark, f"{d}/add.csv", 4, ["HCPCS Code", "SI"]).select(F.col("HCPCS Code").alias("hcpcs_code"), F.col("SI").alias("si"))
    row = build_prices(cw, lim, add, "2026-01-01").first()
    assert (row.hcpcs_code, row.asp, row.si, row.pkg_size) == ("J0001", 10.0, "K", 2.0)


def test_csv_round_trip_keeps_nulls_and_order(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([("b", None, 2), ("a", 'say "hi", ok', 1)], "k string, v string, n int")
    write_csv(df, f"{d}/out", order_by=["n"])
    back = read_listing_csv(spark, f"{d}/out", ["k", "v", "n"])
    assert [(r.k, r.v, r.n) for r in back.orderBy("src_order").collect()] == [("a", 'say "hi", ok', "1"), ("b", None, "2")]


def test_published_catalog_is_sorted_by_route_then_code(spark, data_root):
    back = publish_catalog_files_job(spark, f"{data_root}/sf0.001")
    assert back.columns == CATALOG_COLUMNS + ["pre_hash_key"]
    path = tempfile.mkdtemp(prefix="sorted-") + "/catalog"
    publish_catalog(back.repartition(5), path)
    rows = []
    for part in sorted(Path(path).glob("part-*")):
        with part.open(newline="") as file:
            rows += [(r["dosage_route"], r["equiv_code"]) for r in csv.DictReader(file)]
    assert len(rows) == back.count() > 100 and rows == sorted(rows)


def test_price_merge_from_report_files_writes_table_and_audits(spark):
    from equicat.plans.pricing import merge_price_reports

    d = tempfile.mkdtemp(prefix="merge-")
    pre8 = "\n".join(f"note {i}" for i in range(8)) + "\n"
    pre4 = "\n".join(f"note {i}" for i in range(4)) + "\n"
    _write(f"{d}/cw.csv", pre8 + "_2026_CODE,NDC2,Short Description,Drug Name,PKG SIZE,PKG QTY,BILLUNITSPKG\n"
           "J0001,12345-6789-01,A,B,2,1,1\nJ0001,12345,A,B,2,1,1\nQ0002,999,C,D,,,\n", "ISO-8859-1")
    _write(f"{d}/asp.csv", pre8 + "HCPCS Code,Payment Limit\nJ0001,10.6\nQ0002,N/A\n", "ISO-8859-1")
    _write(f"{d}/add.csv", pre4 + "HCPCS Code,SI\nJ0001,K\n", "ISO-8859-1")
    audit = merge_price_reports(spark, f"{d}/cw.csv", f"{d}/asp.csv", f"{d}/add.csv", "2026-01-01", f"{d}/out").first()
    assert (audit.invalid_count, audit.samples) == (1, ["12345"])
    out = spark.read.parquet(f"{d}/out")
    assert out.count() == 3 and out.where("asp = 10.0").count() == 2


def test_sqlite_source_reads_ranges_and_pushes_filters(spark):
    import sqlite3

    from equicat.sources.sqlite import read_sqlite_table

    d = tempfile.mkdtemp(prefix="sqlite-")
    db = f"{d}/terms.db"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE RXNREL (RXCUI1 TEXT, RXCUI2 TEXT, SAB TEXT, RELA TEXT)")
    # made-up terminology edges
    rows = [(str(1000 + i), str(2000 + i % 7), "RXNORM" if i % 3 else "OTHER", "dose_form_of" if i % 2 else "isa") for i in range(500)]
    con.executemany("INSERT INTO RXNREL VALUES (?, ?, ?, ?)", rows)
    con.commit()
    con.close()
    df = read_sqlite_table(spark, db, "RXNREL", partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert sorted(tuple(r)[:4] for r in df.collect()) == sorted(rows)
    assert [r.src_order for r in df.orderBy("src_order").collect()] == list(range(1, 501))
    picked = df.drop("src_order").where((F.col("SAB") == "RXNORM") & (F.col("RELA") == "dose_form_of"))
    expected = [r for r in rows if r[2] == "RXNORM" and r[3] == "dose_form_of"]
    assert sorted(tuple(r) for r in picked.collect()) == sorted(expected)


def test_columns_are_found_by_name_whatever_else_a_file_holds(spark):
    d = tempfile.mkdtemp(prefix="names-")
    _write(f"{d}/listing.csv", 'extra,b,a,more\n1," two\nlines",x,2\n3,"say ""so""",#N/A,4\n', "UTF-8")
    rows = read_listing_csv(spark, f"{d}/listing.csv", ["a", "b"]).orderBy("src_order").collect()
    assert [(r.a, r.b) for r in rows] == [("x", " two\nlines"), (None, 'say "so"')]


def test_each_report_is_read_by_its_own_header(spark):
    d = tempfile.mkdtemp(prefix="reports-")
    _write(f"{d}/q1.csv", "note\nHCPCS Code,Payment Limit\nJ0001,1.5\n", "ISO-8859-1")
    _write(f"{d}/q2.csv", "note\nPayment Limit,x,HCPCS Code\n5.5,y,J0002\n", "ISO-8859-1")
    rows = read_report_csv(spark, f"{d}/*.csv", 1, ["HCPCS Code", "Payment Limit"]).collect()
    assert sorted(tuple(r)[:2] for r in rows) == [("J0001", "1.5"), ("J0002", "5.5")]


def test_several_files_are_read_in_the_order_of_their_names(spark, tmp_path):
    for name, rows in (("b.csv", 3), ("a.csv", 1), ("c.csv", 400)):
        (tmp_path / name).write_text("k,v\n" + "".join(f"{name},{i}\n" for i in range(rows)))
    found = read_listing_csv(spark, str(tmp_path), ["v", "k"]).orderBy("src_order").collect()
    assert [(r["k"], int(r["v"])) for r in found] == [(n, i) for n, rows in (("a.csv", 1), ("b.csv", 3), ("c.csv", 400)) for i in range(rows)]
    assert len({r["src_order"] for r in found}) == 404
