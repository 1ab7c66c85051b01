import hashlib

import pytest
from pyspark.sql import functions as F

from equicat.llm import fill_middle
from equicat.llm.queries import rearrange_documents

ODD = [None, "", "a", "ab", "line\nline\r\n\x00", "naïve 漢字 👩‍👩‍👧", "has <M> inside", "<S", "<" * 9, "S>" * 5, "word " * 30_000]


def expected(doc_id, text):
    """By slicing, character by character."""
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_slicing_and_restores(spark):
    rows = [(i, ODD[i % len(ODD)], "x") for i in range(200)] + [(7, "twice", "x")] * 2 + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restore_text(F.col("output"), F.col("form"))).collect()
    got = sorted(((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found), key=repr)
    assert got == sorted(((i, *expected(i, t)) for i, t, _ in rows), key=repr)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert sorted(r["back"] for r in found) == sorted(t or "" for _, t, _ in rows)


@pytest.mark.parametrize("text, n", [("one two  three ", 3), ("one", 1), (" ", 0)])
def test_cuts_between_other_units(spark, text, n):
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    starts = {0, 4, 9, len(text)} if n == 3 else {0, len(text)}
    for r in fill_middle.fill_in_middle(docs, unit=r"\S+\s*").collect():
        assert r["n"] == n and (n or r["form"] == "plain")
        assert r["form"] == "plain" or {r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]} <= starts


def test_empty_table_and_registered_job(spark, odd):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = rearrange_documents(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, prefix, middle, output = expected(r["doc_id"], texts[r["doc_id"]])
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, prefix, middle)
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
