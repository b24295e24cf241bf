"""Network-event pipeline: raw mediation events -> cleansed events -> cell and site analytics.

The cleansed table drops unusable rows, standardises text and keeps the first
delivered copy of each event.  Analytics on top of it use the regional hex
grid (``functions.hexgrid``) and grid-based spatial joins (``operators.spatial``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_billing_period
from ..functions.hexgrid import cell_centre, hex_cell, neighbour_cells
from ..functions.text import clean_code
from ..operators.dedup import dedup_first
from ..operators.layout import TableStore
from ..operators.spatial import containing_polygons, nearest
from ..sources.tables import read_table

EVENT_COLUMNS = ["event_id", "device_id", "cell_site_id", "latitude", "longitude", "event_type",
                 "signal_strength", "event_ts", "technology", "data_usage_mb", "source_file", "file_modified"]
CLEANSED_COLUMNS = ["event_id", "device_id", "cell_site_id", "latitude", "longitude", "event_type",
                    "signal_strength", "event_ts", "event_date", "technology", "data_usage_mb", "source_file"]
SIGNAL_RANGE = (-140.0, -30.0)


def lateness_seconds() -> F.Column:
    """Whole seconds (truncated) from ``event_ts`` to ``file_modified``."""
    micros = F.unix_micros("file_modified") - F.unix_micros("event_ts")
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("long")


def cleanse_events(raw: DataFrame) -> DataFrame:
    """Valid rows only, text codes standardised, first delivered copy per event id."""
    lat, lon, sig = F.col("latitude"), F.col("longitude"), F.col("signal_strength")
    valid = (F.col("event_id").isNotNull() & F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()
             & lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
             & ~((lat == 0) & (lon == 0))
             & (sig.isNull() | sig.between(*SIGNAL_RANGE)))
    df = dedup_first(raw.where(valid), ["event_id"], ["file_modified", "source_file"])
    return df.select(
        "event_id", "device_id", "cell_site_id", "latitude", "longitude",
        clean_code("event_type").alias("event_type"), "signal_strength", "event_ts",
        F.to_date("event_ts").alias("event_date"),
        clean_code("technology").alias("technology"),
        F.when(F.col("data_usage_mb") >= 0, F.col("data_usage_mb")).alias("data_usage_mb"),
        "source_file")


def with_hex_cells(events: DataFrame, resolutions=(7, 9, 11)) -> DataFrame:
    for r in resolutions:
        events = events.withColumn(f"hex_res{r}", hex_cell("latitude", "longitude", r))
    return events


def raw_health(raw: DataFrame) -> DataFrame:
    """Rows, NULL ids, duplicate ids, exact repeats, latest landing and late rows in one pass.

    Rows are first grouped by all columns (exact repeats collapse with a
    count), then one aggregate derives every figure from the groups.
    """
    late = F.col("file_modified") > F.col("event_ts") + F.expr("INTERVAL 1 HOUR")
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return groups.agg(
        F.sum(n).cast("long").alias("row_count"),
        F.sum(F.when(F.col("event_id").isNull(), n).otherwise(0)).cast("long").alias("null_event_ids"),
        (F.sum(n) - F.countDistinct("event_id")
         - F.max(F.when(F.col("event_id").isNull(), 1).otherwise(0))).cast("long").alias("duplicate_events"),
        F.sum(n - 1).cast("long").alias("exact_repeats"),
        F.max("file_modified").alias("latest_file_modified"),
        F.sum(F.when(late, n).otherwise(0)).cast("long").alias("late_rows"))


def late_profile(raw: DataFrame) -> DataFrame:
    """Per event day: rows, rows over 1 h and 1 day late, worst lateness and files."""
    df = raw.where(F.col("event_ts").isNotNull()).withColumn("_late", lateness_seconds())
    return df.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > 3600).alias("late_1h"),
        F.count_if(F.col("_late") > 86400).alias("late_1d"),
        F.max("_late").alias("max_lateness_s"),
        F.countDistinct("source_file").alias("files"))


def cell_daily_devices(cleansed: DataFrame) -> DataFrame:
    """Events and distinct devices per resolution-9 cell and day.

    Most cells see a few devices a day, where a sketch would be larger and less
    exact than a count; events are first reduced to one row per device.
    """
    devices = with_hex_cells(cleansed, (9,)).groupBy("hex_res9", "event_date", "device_id").agg(
        F.count(F.lit(1)).alias("n"))
    return devices.groupBy("hex_res9", "event_date").agg(
        F.sum("n").alias("events"), F.count("device_id").cast("double").alias("approx_devices"))


def signal_quantiles(cleansed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile signal per reported site (rank error about 1/accuracy)."""
    df = cleansed.where(F.col("cell_site_id").isNotNull() & F.col("signal_strength").isNotNull())
    q = F.percentile_approx("signal_strength", [0.1, 0.5, 0.9], accuracy)
    return (df.groupBy("cell_site_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("cell_site_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def neighbour_counts(cleansed: DataFrame) -> DataFrame:
    """Events per resolution-9 cell, and events and distinct devices over the cell and its six neighbours.

    Events are reduced to (cell, device) counts.  Only the totals of cells go to
    their neighbours; a device's cells are gathered first, so that each cell near
    them counts the device once without pairs of all near cells and devices.
    """
    cells = with_hex_cells(cleansed, (9,))
    pairs = cells.groupBy("hex_res9", "device_id").agg(F.count(F.lit(1)).alias("_n"))
    own = pairs.groupBy("hex_res9").agg(F.sum("_n").cast("long").alias("events"))
    ring = own.select(F.explode(neighbour_cells("hex_res9")).alias("hex_res9"), "events").groupBy("hex_res9").agg(
        F.sum("events").cast("long").alias("ring_events"))
    visited = pairs.where("device_id is not null").groupBy("device_id").agg(F.collect_list("hex_res9").alias("_cells"))
    near = F.array_distinct(F.flatten(F.transform("_cells", lambda cell: neighbour_cells(cell))))
    devices = visited.select(F.explode(near).alias("hex_res9")).groupBy("hex_res9").agg(F.count(F.lit(1)).alias("ring_devices"))
    out = own.join(ring, "hex_res9").join(devices, "hex_res9", "left").fillna(0, ["ring_devices"])
    lat, lon = cell_centre("hex_res9")
    return out.select("hex_res9", "events", "ring_events", "ring_devices",
                      lat.alias("centre_lat"), lon.alias("centre_lon"))


def cost_per_traffic_cell(cleansed: DataFrame, costs: DataFrame,
                          start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Quarterly cost and traffic per resolution-9 cell; cost per GB where traffic exists."""
    ev = with_hex_cells(cleansed.where((F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end))), (9,))
    traffic = ev.groupBy("hex_res9").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("device_id").alias("devices"),
        (F.sum("data_usage_mb") / 1024.0).alias("data_gb"))
    month = parse_billing_period("billing_period")
    c = costs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                    & F.col("cost_amount").isNotNull() & (month >= F.lit(start)) & (month < F.lit(end)))
    spend = (c.withColumn("hex_res9", hex_cell("latitude", "longitude", 9))
             .groupBy("hex_res9").agg(F.sum("cost_amount").alias("total_cost")))
    out = spend.join(traffic, "hex_res9", "full")
    data_gb = F.coalesce("data_gb", F.lit(0.0))
    events = F.coalesce("events", F.lit(0)).cast("long")
    return out.select(
        "hex_res9",
        F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
        events.alias("events"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
        data_gb.alias("data_gb"),
        F.when((data_gb != 0) & (events > 0), F.coalesce("total_cost", F.lit(0.0)) / data_gb).alias("cost_per_gb"))


def nearest_sites(cleansed: DataFrame, sites: DataFrame) -> DataFrame:
    """Nearest site of every event (haversine), ties to the smallest site id, however far."""
    located = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = nearest(cleansed, located, "event_id", "cell_site_id", "_nearest",
                   left_cols=("latitude", "longitude"), right_cols=("latitude", "longitude"))
    joined = cleansed.select("event_id", "cell_site_id").join(best, "event_id", "left")
    return joined.select(
        "event_id", "cell_site_id", F.col("_nearest").alias("nearest_site_id"), "distance_m",
        F.coalesce(F.col("cell_site_id") == F.col("_nearest"), F.lit(False)).alias("matches_reported"))


def site_polygons(cleansed: DataFrame, sites: DataFrame, grid_deg: float = 0.004) -> DataFrame:
    """Smallest site id whose service polygon, and whose sector polygon, strictly contain each event.

    Cells of some 300 m are much smaller than most polygons, so many events lie
    in a cell that a polygon fills, and need no test against its border.
    """
    pts = cleansed.select("event_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    out = cleansed.select("event_id")
    for wkt, name in (("voronoi_polygon_wkt", "polygon_site_id"), ("sub_voronoi_polygon_wkt", "sub_polygon_site_id")):
        polys = sites.select(F.col("cell_site_id").alias("_site"), wkt)
        hits = containing_polygons(pts, polys, wkt, grid_deg)
        best = hits.groupBy("event_id").agg(F.min("_site").alias(name))
        out = out.join(best, "event_id", "left")
    return out


# --- jobs over a folder of tables --------------------------------------------------------

def cleansed_events(spark: SparkSession, root: str) -> DataFrame:
    return cleanse_events(read_table(spark, root, "network_events"))


def network_event_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the cleansed events table, partitioned by event date."""
    return TableStore(spark, root).write("events_cleansed", cleansed_events(spark, root), ["event_date"])


def event_hex_cells(spark: SparkSession, root: str) -> DataFrame:
    return with_hex_cells(cleansed_events(spark, root)).select("event_id", "hex_res7", "hex_res9", "hex_res11")


def raw_event_health(spark: SparkSession, root: str) -> DataFrame:
    return raw_health(read_table(spark, root, "network_events"))


def late_event_profile(spark: SparkSession, root: str) -> DataFrame:
    return late_profile(read_table(spark, root, "network_events"))


def approx_cell_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    return cell_daily_devices(cleansed_events(spark, root))


def approx_signal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return signal_quantiles(cleansed_events(spark, root))


def hex_neighbour_counts(spark: SparkSession, root: str) -> DataFrame:
    return neighbour_counts(cleansed_events(spark, root))


def cost_per_traffic_cell_report(spark: SparkSession, root: str) -> DataFrame:
    return cost_per_traffic_cell(cleansed_events(spark, root), read_table(spark, root, "asset_costs"))


def nearest_site(spark: SparkSession, root: str) -> DataFrame:
    return nearest_sites(cleansed_events(spark, root), read_table(spark, root, "cell_sites"))


def site_polygon_join(spark: SparkSession, root: str) -> DataFrame:
    return site_polygons(cleansed_events(spark, root), read_table(spark, root, "cell_sites"))
