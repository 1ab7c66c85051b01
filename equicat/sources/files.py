"""File sources and sinks: headed listing CSVs, agency report CSVs whose
header follows a preamble, and headed CSV output.

All readers take every column as text under a declared schema (no type
inference), map the usual not-available tokens to null and add
``src_order``, the record order that decides which record is "first".
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equicat.functions.text import trim_ws

# Text that spreadsheet exports use for a missing value.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

REPORT_ENCODING = "ISO-8859-1"


def _na_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *[F.when(F.col(c).isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def read_listing_csv(spark: SparkSession, path: str, columns: list[str], delimiter: str = ",") -> DataFrame:
    """Headed CSV files (listing files, earlier catalogs) as text columns plus
    ``src_order``, which rises with the position in a file and from file to file in the
    order of their names.

    ``columns`` are found by their names, wherever they stand and whatever else the
    file holds; a missing file or column fails the read. The files of a folder must
    have the same header. Quoted text may hold line breaks, so a file is one task."""
    df = (
        spark.read.option("header", True).option("escape", '"').option("delimiter", delimiter)
        .option("enforceSchema", False).option("multiLine", True).csv(path)
    )
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))  # its lower part counts within a task
    rows = df.select(*[F.col(f"`{c}`") for c in columns], F.col("_metadata.file_path").alias("__file"), place.alias("__place"))
    files = spark.createDataFrame(list(enumerate(sorted(r[0] for r in rows.select("__file").distinct().collect()))), "__no long, __file string")
    found = rows.join(F.broadcast(files), "__file").withColumn("src_order", F.shiftleft("__no", 33) + F.col("__place"))
    return _na_to_null(found.select(*columns, "src_order"), columns)


def read_report_csv(
    spark: SparkSession, path: str, header_row: int, columns: list[str], encoding: str = REPORT_ENCODING
) -> DataFrame:
    """Agency reports whose header is record ``header_row`` (from 0, blank lines not
    counted) after a free-text preamble, as text columns plus ``src_order``.

    ``path`` may match several reports; each is read by its own header, whatever the
    order or number of its columns, as one row group of one task. Reports are small. A
    report without the header or one of ``columns`` fails the read. Text is kept as it is.
    """

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for name, content in zip(batch["path"], batch["content"]):
                records = [r for r in csv.reader(io.StringIO(content.decode(encoding), newline="")) if r]
                header = [c.strip() for c in records[header_row]] if len(records) > header_row else []
                if missing := [c for c in columns if c not in header]:
                    raise ValueError(f"{name}: columns not found in record {header_row}: {missing}")
                places = [header.index(c) for c in columns]
                body = [[r[i] if i < len(r) else None for i in places] for r in records[header_row + 1 :]]
                yield pd.DataFrame(body, columns=columns, dtype=object)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = _na_to_null(files.mapInPandas(parse, schema), columns)
    return rows.withColumn("src_order", F.monotonically_increasing_id())


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = False) -> None:
    """Write a headed CSV with empty cells for nulls. With ``order_by`` the
    output is range-partitioned and sorted, so files concatenated in name
    order are globally sorted."""
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", "").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)


def trimmed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim outer white space (including no-break spaces) of some columns."""
    return df.select(*[trim_ws(c).alias(c) if c in columns else F.col(c) for c in df.columns])
