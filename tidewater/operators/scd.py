"""Change data capture: current-state (SCD1) and history (SCD2) tables.

Two forms are offered.

*Whole-log* functions (``current_from_changes``, ``history_from_changes``)
take every change of a key space with a sequence and produce the table that
applying the changes one at a time would leave.  They run as one shuffle on
the key and a window over each key's changes, so a log of any length is one
job instead of a driver loop over batches.

*Batch merge* functions (``scd1_merge``, ``scd2_merge``, ``upsert``) apply one
batch to an existing table and return the new table; Parquet tables cannot be
updated in place, so the caller writes the result to a new location.

A change is an *upsert* or a *delete*.  After an upsert the key's open state
holds the change's values; after a delete it has none.  An upsert *writes*
when there is no open state or its hash differs from the open state's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def open_end() -> Column:
    """The ``eff_to`` of an open version: 9999-12-31 23:59:59 UTC."""
    return utc(OPEN_END)


def utc(moment: dt.datetime | dt.date) -> Column:
    """A timestamp literal that reads a naive date and time as UTC, whatever the machine's time zone."""
    if isinstance(moment, dt.datetime) and moment.tzinfo:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    text = moment.isoformat() if isinstance(moment, dt.datetime) else f"{moment.isoformat()}T00:00:00"
    return F.lit(f"{text}Z").cast("timestamp")


def _seq_window(keys: Sequence[str], seq: Sequence) -> Window:
    order = [F.col(c) if isinstance(c, str) else c for c in seq]
    return Window.partitionBy(*keys).orderBy(*order)


def _mark_writes(changes: DataFrame, keys, seq, hash_col: str, delete_col: str | None, values=None) -> DataFrame:
    w = _seq_window(keys, seq)
    is_delete = F.coalesce(F.col(delete_col), F.lit(False)) if delete_col else F.lit(False)
    df = changes.withColumn("_del", is_delete)
    state = F.struct(*values) if values else F.col(hash_col)    # a hash can't tell NULL from an empty text
    prev_hash = F.lag(state).over(w)
    prev_del = F.lag("_del").over(w)
    had_state = prev_del.isNotNull() & ~prev_del
    df = df.withColumn("_had_state", had_state).withColumn("_prev_hash", prev_hash)
    writes = ~F.col("_del") & (~F.col("_had_state") | ~F.col("_prev_hash").eqNullSafe(state))
    closes = F.col("_del") & F.col("_had_state")
    return df.withColumn("_write", writes).withColumn("_close", closes)


def current_from_changes(changes: DataFrame, keys: Sequence[str], seq: Sequence,
                         hash_col: str, delete_col: str | None = None,
                         values: Sequence[str] | None = None) -> DataFrame:
    """Current state after applying ``changes`` one at a time in ``seq`` order.

    Upserts replace the row only when ``values`` (or else the hash) differ, so a repeated value
    keeps the stored row (and its audit columns) untouched; deletes remove the
    key and are no-ops for absent keys.  Returns the writing change's columns.
    """
    marked = _mark_writes(changes, keys, seq, hash_col, delete_col, values)
    events = marked.where(F.col("_write") | F.col("_del"))
    rank = F.row_number().over(_seq_window(keys, [
        (F.col(c).desc_nulls_first() if isinstance(c, str) else c.desc()) for c in seq]))
    last = events.withColumn("_rn", rank).where(F.col("_rn") == 1).where(~F.col("_del"))
    return last.drop("_rn", "_del", "_had_state", "_prev_hash", "_write", "_close")


def history_from_changes(changes: DataFrame, keys: Sequence[str], seq: Sequence, ts_col: str,
                         hash_col: str, delete_col: str | None = None,
                         drop_zero_length: bool = True, values: Sequence[str] | None = None) -> DataFrame:
    """SCD2 history after applying ``changes`` one at a time in ``seq`` order.

    A writing upsert closes the open version (if any) at its ``ts_col`` and
    opens a new one; a delete closes the open version.  Output columns are the
    change's columns plus ``eff_from``, ``eff_to`` and ``crnt_flag``; versions
    closed at their own ``eff_from`` are dropped when ``drop_zero_length``.
    """
    marked = _mark_writes(changes, keys, seq, hash_col, delete_col, values)
    events = marked.where(F.col("_write") | F.col("_close"))
    w = _seq_window(keys, seq)
    eff_to = F.coalesce(F.lead(ts_col).over(w), open_end())
    versions = (events.withColumn("eff_to", eff_to)
                .where(F.col("_write"))
                .withColumn("eff_from", F.col(ts_col))
                .withColumn("crnt_flag", F.col("eff_to") == open_end()))
    if drop_zero_length:
        versions = versions.where(F.col("eff_to") != F.col("eff_from"))
    return versions.drop("_del", "_had_state", "_prev_hash", "_write", "_close")


def reduce_batches(df: DataFrame, keys: Sequence[str], batch_col: str, order: Sequence) -> DataFrame:
    """One row per key and batch: the first row in ``order`` (e.g. latest event)."""
    w = Window.partitionBy(*keys, batch_col).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# --- batch merges ------------------------------------------------------------

def changed_records(batch: DataFrame, current: DataFrame, keys: Sequence[str],
                    hash_col: str = "row_hash") -> DataFrame:
    """Batch rows whose key has no current row or whose hash differs from it."""
    cur = current.select(*keys, hash_col)
    return batch.join(cur, [*keys, hash_col], "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows of ``target`` whose key is in ``batch``; insert the rest."""
    keep = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return keep.unionByName(batch.select(*target.columns))


def scd1_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str],
               hash_col: str = "row_hash") -> DataFrame:
    """Insert new keys and replace rows whose hash differs; equal hashes keep the old row."""
    return upsert(target, changed_records(batch, target, keys, hash_col), keys)


def scd2_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str], as_of,
               hash_col: str = "row_hash", deletes: DataFrame | None = None) -> DataFrame:
    """Apply one batch (one row per key) to a history table at time ``as_of``.

    Changed current rows (and current rows of deleted keys) close at
    ``as_of``; new and changed keys open a version from ``as_of``.  Unchanged
    and absent keys are untouched.
    """
    as_of = utc(as_of) if not isinstance(as_of, Column) else as_of
    current = target.where(F.col("crnt_flag"))
    changed = changed_records(batch, current, keys, hash_col)
    closing = changed.select(*keys)
    if deletes is not None:
        closing = closing.unionByName(deletes.select(*keys))
    closing = closing.distinct().withColumn("_close", F.lit(True))
    t = target.join(closing, list(keys), "left")
    close_now = F.col("crnt_flag") & F.coalesce(F.col("_close"), F.lit(False))
    closed = (t.withColumn("eff_to", F.when(close_now, as_of).otherwise(F.col("eff_to")))
              .withColumn("crnt_flag", F.col("crnt_flag") & ~F.coalesce(F.col("_close"), F.lit(False)))
              .drop("_close"))
    opened = (changed.withColumn("eff_from", as_of).withColumn("eff_to", open_end())
              .withColumn("crnt_flag", F.lit(True)))
    return closed.unionByName(opened.select(*target.columns))


def as_of_join(facts: DataFrame, history: DataFrame, keys: Sequence[str], ts_col: str,
               how: str = "left") -> DataFrame:
    """Attach the history version valid at each fact's ``ts_col`` (eff_from <= ts < eff_to)."""
    h = history
    for k in keys:
        h = h.withColumnRenamed(k, f"_h_{k}")
    cond = [F.col(k) == F.col(f"_h_{k}") for k in keys]
    cond += [F.col("eff_from") <= F.col(ts_col), F.col(ts_col) < F.col("eff_to")]
    joined = facts.join(h, cond, how)
    return joined.drop(*[f"_h_{k}" for k in keys])


def state_as_of(history: DataFrame, t) -> DataFrame:
    """Versions valid at time ``t``: ``eff_from <= t < eff_to``."""
    t = F.lit(t).cast("timestamp") if not isinstance(t, Column) else t
    return history.where((F.col("eff_from") <= t) & (t < F.col("eff_to")))
