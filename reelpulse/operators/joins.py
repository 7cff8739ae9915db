"""Join helpers: a checked broadcast of the catalogue, profile lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BROADCAST_MAX_ROWS


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap however
    large the frame is; on a plain table scan it needs no column at all.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, broadcast: bool) -> DataFrame:
    """Hint a broadcast only when the caller has checked the size."""
    return F.broadcast(df) if broadcast else df
