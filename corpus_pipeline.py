"""From raw documents to token ids for training, in five stages.

Toxic documents go, one document of each group of near duplicates stays, secrets are
blanked out, sources are mixed to their target weights, and the texts of the mix are
encoded. Every stage is written before the next one starts, so a failure repeats one stage
at most, and each stage sees all that the one before it kept. Document ids may be
null or repeated; the mix repeats documents, with their ids, where a source has to grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equicat.llm import bpe_codec, mixing, near_duplicates, secrets, toxicity
from equicat.llm.queries import vocabulary
from equicat.session import drop_staged, stage, staged_tables
from equicat.sources.tables import table_path


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a number ``row_no`` to join by, made from its file and its
    place in it. Anything but a table just read from files is written first."""
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = stage(docs, "numbered-documents")
    placed = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    names = sorted(r["file"] for r in placed.select("file").distinct().collect())  # the driver plans scans from the same list
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "file_no long, file string")
    row_no = F.shiftleft("file_no", 40) + F.col("place")
    return placed.join(F.broadcast(files), "file").select("doc", row_no.alias("row_no"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the table of labels, does not
    reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels), to="toxicity_score")
    return scored.where(F.col("toxicity_score.toxic") < toxicity.REJECTED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    rows, before = numbered(docs), staged_tables()
    found = near_duplicates.near_duplicates(rows.select("row_no", "doc.text"), key="row_no")
    others = stage(found.where(~F.col("kept")).select(F.col("doc_id").alias("row_no")), "near-duplicates")
    drop_staged(spark, before, but_last=True)
    return rows.join(others, "row_no", "left_anti").select("doc.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = secrets.redact_secrets(docs, secrets.learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix takes it. Texts are shuffled once and not sorted,
    however few documents there are."""
    rows, before = numbered(docs), staged_tables()
    mix = mixing.mix_sources(rows.select("row_no", "doc.source", "doc.text"), key="row_no")
    copies = stage(mix.where("copies > 0").select(F.col("doc_id").alias("row_no"), "copies"), "document-copies")
    drop_staged(spark, before, but_last=True)
    return rows.join(copies.hint("shuffle_hash"), "row_no").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the packed token ids of each text of the mix."""
    encoded = bpe_codec.encode_texts(docs, vocabulary())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs, before = spark.read.parquet(table_path(tables_dir, "documents")), staged_tables()
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
        drop_staged(spark, before, but_last=True)
    return STAGES[-1][1](spark, docs, tables_dir)
