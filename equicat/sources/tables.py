"""Declared schemas and readers for the source tables.

Every job reads its inputs through :func:`read_table`, so column types never
depend on inference. Text columns hold raw source text; cleaning happens in
the operators. ``src_order`` is the record order of the source file and
decides which record counts as "first".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "fda_product": T.StructType(
        _strings(
            "product_id",
            "productndc",
            "producttypename",
            "proprietaryname",
            "nonproprietaryname",
            "dosageformname",
            "routename",
            "labelername",
            "substancename",
            "active_numerator_strength",
            "active_ingred_unit",
            "applicationnumber",
            "marketingcategoryname",
            "deaschedule",
            "startmarketingdate",
        )
        + [T.StructField("src_order", T.LongType(), True)]
    ),
    "fda_package": T.StructType(
        _strings(
            "ndcpackagecode",
            "productndc",
            "packagedescription",
            "startmarketingdate",
            "endmarketingdate",
            "ndc_exclude_flag",
            "sample_package",
        )
        + [T.StructField("src_order", T.LongType(), True)]
    ),
    "rxn_ndc": T.StructType(_strings("ndc", "rxcui", "sab", "suppress")),
    "rxn_conso": T.StructType(
        _strings("rxaui", "rxcui", "lat", "sab", "tty", "code", "str", "suppress")
        + [T.StructField("src_order", T.LongType(), True)]
    ),
    "rxn_rel": T.StructType(
        _strings("rui", "rxcui1", "rxcui2", "rel", "rela", "sab") + [T.StructField("src_order", T.LongType(), True)]
    ),
    "ndc_crosswalk": T.StructType(
        _strings("hcpcs_code", "ndc2", "short_description", "labeler_name", "drug_name", "hcpcs_dosage")
        + [T.StructField(n, T.DoubleType(), True) for n in ("pkg_size", "pkg_qty", "billunits", "billunitspkg")]
    ),
    "asp_limits": T.StructType(_strings("hcpcs_code", "short_description", "hcpcs_code_dosage", "payment_limit")),
    "addendum_b": T.StructType(
        _strings("hcpcs_code", "short_descriptor", "si", "apc", "relative_weight", "payment_rate")
    ),
    "published_catalog": T.StructType(
        [T.StructField("release", T.DateType(), True)]
        + _strings("ndc", "rxcui", "equiv_code")
        + [T.StructField("package_count", T.LongType(), True)]
        + _strings(
            "supplier",
            "description",
            "dosage_form",
            "dosage_route",
            "strength",
            "measure",
            "anda",
            "generic_description",
            "dea",
        )
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the source tables of one folder: ``Tables(spark,
    path).fda_package`` reads that table under its declared schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
