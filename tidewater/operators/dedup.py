"""Keeping one row per key.

``row_number() = 1`` over a key window is planned by Spark as a
``WindowGroupLimit`` that keeps one row per key inside each map task before
the shuffle, so a hot key does not ship all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence, descending: bool) -> list[Column]:
    out = []
    for c in cols:
        if isinstance(c, Column):
            out.append(c)
        elif descending:
            out.append(F.col(c).desc_nulls_last())
        else:
            out.append(F.col(c).asc_nulls_last())
    return out


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the row with the greatest ``order`` values per key (NULLs lowest)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the row with the least ``order`` values per key (NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
