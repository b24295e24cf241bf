"""Cutting lineage through the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import checkpoint_root

#: Spark's setting that removes a query's shuffle files when it ends, instead of when the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's checkpoint folder.

    Later steps then read the same rows even if an executor is lost, and Spark
    deletes the files once nothing refers to them.  The shuffle files behind the
    rows are of no use from then on and go at once, so a job of many steps needs
    the disk of its largest step only.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()      # a plan of its own, as the setting counts when a plan is made
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
