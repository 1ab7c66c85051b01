"""Jobs over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equicat.llm import bpe_codec, fill_middle, mixing, near_duplicates, nearest, quality, secrets, sharding, similar_vectors, token_alignment, token_counts, toxicity
from equicat.sources.tables import table_path

SHARDS = 24
CONTEXT_TOKENS = 512


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def vocabulary(path: str | None = None) -> str:
    """The text of a ``tokenizer.json`` file, by default the byte-level BPE
    vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def model_file(path: str | None = None) -> bytes:
    """The bytes of a sentencepiece model file, by default the vocabulary of 32,000 pieces in
    the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512."""
    counted = token_counts.count_tokens(_documents(spark, tables_dir), vocabulary())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text that
    decoding them gives back, to check a tokenized copy of the corpus against."""
    encoded = bpe_codec.encode_texts(_documents(spark, tables_dir), vocabulary())
    return bpe_codec.decode_ids(encoded, vocabulary()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(_documents(spark, tables_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(_documents(spark, tables_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def scan_documents_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: how many each rule finds, a digest of these to
    compare scans by, and the places of all, learned formats included."""
    docs = _documents(spark, tables_dir)
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    counts = [F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    ruled = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id", *counts, F.sha2(_joined(ruled), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    rows = _embeddings(spark, tables_dir)
    return nearest.nearest_vectors(rows, rows.where(F.col("vec_id") % 20 == 0))


def link_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors whose cosine is 0.9 or more, and their components."""
    return similar_vectors.similar_vectors(_embeddings(spark, tables_dir))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir))


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity of each document, in the order of
    the classifier chain, and whether it is rejected as toxic."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.learn_toxicity(docs, labels))
    return scored.select(
        "doc_id", (1 - F.col("toxicity.quality")).alias("low_quality"), F.col("toxicity.toxic").alias("toxic"),
        (F.col("toxicity.toxic") >= toxicity.REJECTED).alias("rejected"),
    )


def rate_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the documents labelled as good,
    the limit of its language, and whether it is kept."""
    good = spark.read.parquet(table_path(tables_dir, "labels")).where("quality = 1 and toxic = 0")
    return quality.rate_quality(_documents(spark, tables_dir), good)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents rearranged for fill-in-the-middle training: form and part lengths, and
    digests of the new text and of the text restored from it."""
    found = fill_middle.fill_in_middle(_documents(spark, tables_dir))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, how common these links
    are in the corpus, and a digest of the groups."""
    found = token_alignment.align_tokens(_documents(spark, tables_dir), vocabulary(), model_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
