"""Join helpers with an explicit, checked broadcast decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalogue broadcast to every executor: a product row with its five
# text attributes takes well under 100 bytes, so this stays near 20 MB.
CATALOGUE_BROADCAST_ROWS = 250_000


def join_dimension(
    fact: DataFrame, dim: DataFrame, on: str | list[str], how: str, max_broadcast_rows: int
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when it is small.

    The dimension's row count is measured first (a cheap job on a catalogue
    scan); above ``max_broadcast_rows`` both sides are shuffled and each task keeps
    its share of the dimension in memory. The facts stream past it unsorted, so a
    value that many facts share takes no more memory than any other.
    """
    small = dim.count() <= max_broadcast_rows
    return fact.join(F.broadcast(dim) if small else dim.hint("shuffle_hash"), on, how)
