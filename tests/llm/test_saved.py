"""What cutting lineage leaves on disk."""

import time

from pyspark.sql import functions as F

from tidewater.llm import saved as module
from tidewater.llm.saved import saved


def shuffle_files(spark):
    found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f for f in (found.apply(i).getName() for i in range(found.size())) if f.startswith("shuffle_")}


def test_shuffle_files_go_once_rows_are_saved(spark):
    before = shuffle_files(spark)
    table = spark.range(20000).withColumn("k", F.col("id") % 100).groupBy("k").agg(F.count("*").alias("n"))
    setting = spark.conf.get(module.FREE_SHUFFLES, None)
    kept = saved(table)
    for _ in range(100):                # Spark removes them in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert kept.agg(F.sum("n")).first()[0] == 20000 and table.count() == 100
    assert spark.conf.get(module.FREE_SHUFFLES, None) == setting
