"""File datasets that are defined by rows of a config table.

Each active dataset names a folder, a file format, key and compared columns
and a change type.  Its landed files become change records, and these its
target table: all versions of each key (SCD2) or only the open ones (SCD1).
``streaming.datasets`` keeps these tables up to date as files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..operators.scd import history_from_changes, reduce_batches
from .files import operation_from, parse_records, split_lines

FORMATS = ("json", "csv")
RESULT = ("dataset_id string, target_table string, business_key string, record map<string,string>, "
          "eff_from timestamp, eff_to timestamp, crnt_flag boolean")


def _names(text: str | None) -> list[str]:
    return [name.strip() for name in (text or "").split(",") if name.strip()]


def _values(names: list[str]) -> Column:
    """The values of the named record fields as one array."""
    return F.array(*[F.col("record")[name] for name in names]).cast("array<string>")


def file_format(config: Row) -> str:
    """The format of a dataset's files, which is also their ending."""
    kind = (config.file_format or "json").strip().lower()
    if kind not in FORMATS:
        raise ValueError(f"unsupported file format {config.file_format}")
    return kind


def changes_of(records: DataFrame, config: Row) -> DataFrame:
    """Change records of one dataset: record, operation and key with file, line and file time; unknown operations are left out."""
    column = (config.operation_col or "").strip()
    operation = operation_from(F.col("record")[column]) if column else F.lit("INSERT")
    return (records.withColumn("operation", operation).where("operation is not null")
            .withColumn("key", _values(_names(config.business_key_cols)))
            .select("record", "operation", "key", "source_file", "line_no", "file_modified"))


def read_changes(files: DataFrame, config: Row) -> DataFrame:
    """:func:`changes_of` for landed files, without malformed lines."""
    kind = file_format(config)
    own = files.where(F.col("path").startswith(config.source_path) & F.col("path").endswith("." + kind))
    records = parse_records(split_lines(own.withColumn("dataset_id", F.lit(config.dataset_id))), F.lit(kind == "json"))
    return changes_of(records.where("not is_malformed"), config)


def change_type(config: Row) -> str:
    scd_type = (config.scd_type or "SCD1").strip().upper()
    if scd_type not in ("SCD1", "SCD2"):
        raise ValueError(f"unsupported change type {config.scd_type}")
    return scd_type


def last_changes(changes: DataFrame) -> DataFrame:
    """Changes with a full key, the last one for each key and file time."""
    keyed = changes.where(~F.exists("key", lambda k: k.isNull()))
    return reduce_batches(keyed, ["key"], "file_modified", [F.desc("source_file"), F.desc("line_no")])


def keyed_versions(changes: DataFrame, config: Row) -> DataFrame:
    """The target table of one dataset, with ``key``, the values that ``business_key`` joins.

    Files of the same time are one batch, in which the last record of a key
    counts.  A key is reopened when one of its compared fields differs, NULL
    and empty text included.
    """
    scd_type = change_type(config)
    last = last_changes(changes).withColumn("state", _values(_names(config.hash_cols))).withColumn(
        "deleted", F.col("operation") == "DELETE")
    history = history_from_changes(last, ["key"], ["file_modified"], "file_modified", "state", "deleted")
    return history.where("crnt_flag" if scd_type == "SCD1" else "true").select(
        F.lit(config.dataset_id).alias("dataset_id"), F.lit(config.target_table).alias("target_table"),
        F.array_join("key", "||").alias("business_key"), "record", "eff_from", "eff_to", "crnt_flag", "key")


def apply_changes(changes: DataFrame, config: Row) -> DataFrame:
    """The target table of one dataset from all its changes."""
    return keyed_versions(changes, config).drop("key")
