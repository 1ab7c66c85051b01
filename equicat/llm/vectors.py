"""What the vector operators share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector can be compared: neither null, empty nor zero, and without
    null or non-finite components."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared."""
    return rows.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector")).where(is_usable("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors of a column as the rows of a matrix of doubles."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """As :func:`matrix`, each row scaled to length 1."""
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
