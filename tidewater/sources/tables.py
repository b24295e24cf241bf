"""Reading the lakehouse tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_config(spark: SparkSession, root: str, name: str,
                active_column: str | None = "is_active") -> DataFrame:
    """Read a config table, keeping only active rows when it has a flag."""
    df = read_table(spark, root, name)
    if active_column and active_column in df.columns:
        df = df.where(F.col(active_column))
    return df


def sized_broadcast(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be small.

    Counting runs a job, so use this for config and master tables whose size
    does not grow with the fact data; larger inputs fall back to a shuffle
    join that adaptive execution can still turn into a broadcast.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def computed_once(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Compute a small aggregate now and broadcast its rows; one with more than ``max_rows`` rows stays as it is."""
    rows = df.limit(max_rows + 1).collect()
    return df if len(rows) > max_rows else F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
