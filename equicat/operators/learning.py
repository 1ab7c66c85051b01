"""Learned fill-ins for packages the terminology does not cover.

* Dose form: a multinomial naive Bayes model (Spark MLlib) over hashed
  words of the listed dosage form, route and package description, trained
  on linked packages whose concept has a dose form. Training is one
  aggregation pass per class; the hashed feature space and the class list (a
  fixed vocabulary of dose forms) bound the model size.
* Concept family: back-off frequency tables. For each key level, from most
  to least specific, linked packages vote for the family seen most often
  with that key; an unlinked package takes the answer of the most specific
  level that knows its key. Each level is one group-by and one join, so the
  "model" scales with the data and never leaves the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.operators.sampling import uniform_hash

FEATURE_BITS = 16


def dose_form_text() -> F.Column:
    """Words describing a package: listed form, route and packaging without
    the NDCs in parentheses."""
    desc = F.regexp_replace(F.coalesce(F.col("packagedescription"), F.lit("")), "\\([^)]*\\)", " ")
    return F.lower(F.concat_ws(" ", F.coalesce("dosageformname", F.lit("")), F.coalesce("routename", F.lit("")), desc))


def dose_form_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="df", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z]+"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << FEATURE_BITS),
            NaiveBayes(modelType="multinomial", smoothing=1.0),
        ]
    )


def train_dose_form(labeled: DataFrame):
    """Fit the dose form model on rows with ``text`` and ``df``."""
    return dose_form_pipeline().fit(labeled)


def predict_dose_form(model, rows: DataFrame) -> DataFrame:
    """Add ``predicted_df`` and ``confidence`` (the top class probability)."""
    labels = model.stages[0].labels
    out = model.transform(rows)
    out = IndexToString(inputCol="prediction", outputCol="predicted_df", labels=labels).transform(out)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


BACKOFF_LEVELS = [
    ["substance", "strength_text", "dose_class", "brand", "labeler"],
    ["substance", "strength_text", "dose_class", "brand"],
    ["substance", "strength_text", "dose_class"],
    ["substance", "strength_text"],
    ["substance"],
]


def family_tables(labeled: DataFrame, levels: list[list[str]] = BACKOFF_LEVELS) -> list[DataFrame]:
    """Per level: ``(keys..., family_l, support_l, share_l)`` with the most
    frequent family for each key among labeled rows (ties: smaller family)."""
    tables = []
    for i, keys in enumerate(levels):
        counts = labeled.groupBy(*keys, "family").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy(*keys).agg(
            F.max_by("family", F.struct("n", F.lit(0) - F.col("family").try_cast("decimal(38,0)"), F.col("family"))).alias(f"family_{i}"),
            F.max("n").alias(f"top_{i}"),
            F.sum("n").alias(f"support_{i}"),
        )
        tables.append(best.withColumn(f"share_{i}", F.col(f"top_{i}") / F.col(f"support_{i}")).drop(f"top_{i}"))
    return tables


def impute_family(rows: DataFrame, tables: list[DataFrame], levels: list[list[str]] = BACKOFF_LEVELS) -> DataFrame:
    """Add ``imputed_family``, ``level`` (0 = most specific) and
    ``confidence`` from the most specific level that knows the row's key."""
    out = rows
    for i, (keys, table) in enumerate(zip(levels, tables)):
        out = out.join(table, keys, "left")
    fam = F.coalesce(*[F.col(f"family_{i}") for i in range(len(levels))])
    level = F.coalesce(*[F.when(F.col(f"family_{i}").isNotNull(), F.lit(i)) for i in range(len(levels))])
    conf = F.coalesce(*[F.when(F.col(f"family_{i}").isNotNull(), F.col(f"share_{i}")) for i in range(len(levels))])
    drop = [c for i in range(len(levels)) for c in (f"family_{i}", f"support_{i}", f"share_{i}")]
    return out.withColumn("imputed_family", fam).withColumn("level", level).withColumn("confidence", conf).drop(*drop)


def holdout_flag(id_col: str, fraction: float = 0.2, seed: int = 11) -> F.Column:
    """True for a reproducible ``fraction`` of ids, kept out of training to
    measure accuracy."""
    return uniform_hash(id_col, seed) < F.lit(float(fraction))
