"""Table maintenance: compaction of recent partitions and clustered rewrites of the raw events table.

Both write a new location and return the rewritten table; the previous
location stays readable until readers switch to the new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layout import TableStore, cluster_by_range, compact_partitions
from ..sources.tables import read_table
from .network import EVENT_COLUMNS

MAX_RECORDS_PER_FILE = 1_000_000


def raw_events_by_landing_date(events: DataFrame) -> DataFrame:
    """Raw events with the UTC landing date (of ``file_modified``) as the partition column."""
    return events.withColumn("landing_date", F.to_date("file_modified"))


def compact_recent(spark: SparkSession, store: TableStore, events: DataFrame, as_of: dt.date,
                   days: int = 60) -> DataFrame:
    """Rewrite partitions dated in ``[as_of - days, as_of)`` into few large files; rows are unchanged.

    The rewritten partitions go to a location of their own and all others are
    read from where they are, so the cost follows the window and not the table.
    """
    table = store.write("events_raw", raw_events_by_landing_date(events), ["landing_date"])
    rewrite, keep = compact_partitions(table, "landing_date", as_of - dt.timedelta(days=days), as_of,
                                       MAX_RECORDS_PER_FILE)
    recent = store.write("events_raw_compacted", rewrite, ["landing_date"], max_records_per_file=MAX_RECORDS_PER_FILE)
    return recent.unionByName(keep).select(*EVENT_COLUMNS)


def compact_recent_partitions(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    return compact_recent(spark, TableStore(spark, root), read_table(spark, root, "network_events"), as_of)


def cluster_rewrite_events(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite raw events range-partitioned on device id and sorted by (device id, event time)."""
    events = read_table(spark, root, "network_events")
    clustered = cluster_by_range(events, ["device_id", "event_ts"])
    return TableStore(spark, root).write("events_clustered", clustered).select(*EVENT_COLUMNS)
