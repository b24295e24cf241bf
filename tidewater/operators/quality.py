"""Data-quality operators: rule validation, batch metrics, table health and history integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scd import open_end


def validate_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], max_reason: int = 1000) -> DataFrame:
    """Add ``failure_reason`` (failed rule names in order, joined by ``|``) and ``is_valid``.

    A rule that evaluates to NULL fails.  Everything is one projection, so
    valid and rejected rows come from the same scan.
    """
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    reason = F.concat_ws("|", *failed)
    return (df.withColumn("failure_reason", F.when(reason != "", F.substring(reason, 1, max_reason)))
            .withColumn("is_valid", F.col("failure_reason").isNull()))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` from a frame carrying ``is_valid``; together they are the input."""
    return df.where(F.col("is_valid")), df.where(~F.col("is_valid"))


def dq_metrics(df: DataFrame, group: Sequence = (), threshold: float = 95.0) -> DataFrame:
    """Total, valid, invalid, score = 100 x valid / total (0 if empty) and ``below_threshold``."""
    g = df.groupBy(*group) if group else df.groupBy()
    out = g.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_valid")).alias("valid"))
    score = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("valid") * 100.0 / F.col("total"))
    return (out.withColumn("invalid", F.col("total") - F.col("valid"))
            .withColumn("dq_score", score)
            .withColumn("below_threshold", F.col("dq_score") < threshold))


def reconcile_totals(detail: DataFrame, detail_col: str, fact: DataFrame, fact_col: str,
                     fact_count_col: str, tolerance: float = 0.01) -> DataFrame:
    """One row comparing a detail total with a fact total (NULL as 0): difference and PASS/FAIL.

    Both sides are reduced to one row, tagged and combined with a union and
    a final aggregate, so no join is needed.
    """
    d = detail.agg(F.sum(F.col(detail_col).cast("decimal(38,10)")).alias("_dt"),
                   F.count(F.lit(1)).alias("_dr")).select(
        "_dt", "_dr", F.lit(None).cast("decimal(38,10)").alias("_ft"), F.lit(None).cast("long").alias("_fc"))
    f = fact.agg(F.sum(F.col(fact_col).cast("decimal(38,10)")).alias("_ft"),
                 F.sum(fact_count_col).cast("long").alias("_fc")).select(
        F.lit(None).cast("decimal(38,10)").alias("_dt"), F.lit(None).cast("long").alias("_dr"), "_ft", "_fc")
    both = d.unionByName(f).agg(F.max("_dt").alias("_dt"), F.max("_dr").alias("_dr"),
                                F.max("_ft").alias("_ft"), F.max("_fc").alias("_fc"))
    dt_, ft = F.coalesce("_dt", F.lit(0)), F.coalesce("_ft", F.lit(0))
    diff = F.abs(dt_ - ft)
    return both.select(
        dt_.cast("double").alias("detail_total"), ft.cast("double").alias("fact_total"),
        diff.cast("double").alias("difference"),
        F.coalesce("_dr", F.lit(0)).cast("long").alias("detail_rows"),
        F.coalesce("_fc", F.lit(0)).cast("long").alias("fact_count"),
        F.when(diff < tolerance, "PASS").otherwise("FAIL").alias("status"))


def scd2_integrity(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checks of a history table: version counts, several current rows, overlaps, closed-but-open.

    Overlapping pairs are counted exactly with a sweep over each key's
    interval ends and starts (ends first at equal times, as intervals are
    half-open), so no pairs are ever materialised.
    """
    h = history
    counts = h.agg(
        F.count(F.lit(1)).alias("total_versions"),
        F.count_if(F.col("crnt_flag")).alias("current_versions"),
        F.count_if(~F.col("crnt_flag")).alias("expired_versions"),
        F.count_if(~F.col("crnt_flag") & (F.col("eff_to") == open_end())).alias("expired_but_open"))
    multi = (h.where(F.col("crnt_flag")).groupBy(*keys).count().where(F.col("count") > 1)
             .agg(F.count(F.lit(1)).alias("multiple_current")))
    nonempty = h.where(F.col("eff_to") > F.col("eff_from"))
    sweep = nonempty.select(*keys, F.explode(F.array(
        F.struct(F.col("eff_from").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
        F.struct(F.col("eff_to").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")))).alias("e"))
    w = (Window.partitionBy(*keys).orderBy(F.col("e.t"), F.col("e.kind"))
         .rowsBetween(Window.unboundedPreceding, -1))
    active = F.coalesce(F.sum("e.delta").over(w), F.lit(0))
    overlaps = (sweep.withColumn("_active", active).where(F.col("e.kind") == 1)
                .agg(F.coalesce(F.sum("_active"), F.lit(0)).cast("long").alias("overlapping")))
    tagged = [
        counts.select(F.lit("total_versions").alias("check_name"), F.col("total_versions").alias("value")),
        counts.select(F.lit("current_versions").alias("check_name"), F.col("current_versions").alias("value")),
        counts.select(F.lit("expired_versions").alias("check_name"), F.col("expired_versions").alias("value")),
        multi.select(F.lit("multiple_current").alias("check_name"), F.col("multiple_current").alias("value")),
        overlaps.select(F.lit("overlapping").alias("check_name"), F.col("overlapping").alias("value")),
        counts.select(F.lit("expired_but_open").alias("check_name"), F.col("expired_but_open").alias("value")),
    ]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    always = F.col("check_name").isin("total_versions", "current_versions", "expired_versions")
    return out.select("check_name", F.col("value").cast("long").alias("value"),
                      (always | (F.col("value") == 0)).alias("passed"))


def table_health(df: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Row count, NULL keys, duplicate keys (NULL counted as one key) and latest time."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        (F.count(F.lit(1)) - F.countDistinct(key)
         - F.max(F.when(F.col(key).isNull(), 1).otherwise(0))).alias("duplicate_keys"),
        F.max(ts_col).alias("latest_ts"))
