"""Joins whose broadcast side is checked for size first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, as JSON text in bytes, that is broadcast to every task.
BROADCAST_BYTES = 32 << 20


def text_bytes(df: DataFrame) -> int:
    """The size of all rows as JSON text, which bounds what they take as columns but for a few bytes each."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_bytes``.

    The size is measured before planning; above the limit the join falls back to a
    shuffle join, which adaptive execution may still turn into a broadcast once the
    shuffled size is known.
    """
    return big.join(F.broadcast(small) if text_bytes(small) <= max_bytes else small, on, how)
