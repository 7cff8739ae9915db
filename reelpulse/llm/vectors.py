"""Reading embedding columns: which vectors take part in a comparison, and their values as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for a vector that is not null and has no null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable(vector: str) -> Column:
    """True for a vector with a direction: finite and not zero."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def integers(vector: str, scale: int) -> Column:
    """The vector with each component x as the integer floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def integer_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long integer vectors as a matrix whose squared distances fit 64 bits."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(values) and max(values.max(), -values.min()) >= 1 << 24:
        raise ValueError("components are too large for exact squared distances")
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors can be compared. Vectors of different lengths can't, and are an error."""
    rows = table.where(usable(vector))
    shortest, longest = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if shortest != longest:
        raise ValueError(f"vectors of {shortest} and of {longest} components can't be compared")
    return rows


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
