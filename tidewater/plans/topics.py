"""Topic change-data-capture: messages -> landing + dead letters -> routing hub -> SCD1/SCD2 targets.

Transactions (``txn.events``) are validated by seven rules, quarantined,
standardised, deduplicated and summarised into a daily fact and an account
dimension.  Change records of routed topics are applied to their targets.

JSON payloads are parsed once with ``try_parse_json`` into a VARIANT, whose
``schema_of_variant`` gives each field's JSON type, so "a JSON number, else
NULL" and "text only" rules are exact and stay inside the JVM.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_ts
from ..functions.text import clean_code, exact_sum, is_json_object, md5_join, round_half_up
from ..operators.dedup import dedup_latest
from ..operators.layout import TableStore
from ..operators.quality import dq_metrics, reconcile_totals, validate_rules
from ..operators.scd import as_of_join, current_from_changes, history_from_changes, state_as_of, utc
from ..sources.tables import read_table, sized_broadcast

TXN_TOPIC = "txn.events"
SEQUENCE = ["kafka_event_ts", "kafka_partition", "kafka_offset"]
LANDING_COLUMNS = ["msg_id", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_ts", "kafka_key",
                   "payload", "kafka_date"]
HUB_COLUMNS = ["msg_id", "kafka_topic", "target_table", "scd_type", "business_key_cols", "operation", "payload",
               "row_hash", "kafka_partition", "kafka_offset", "kafka_event_ts", "processed_flag"]
CHANGE_FIELDS = ["op_type", "changed_at"]  # what a payload says about the change, not about the entity
OPERATION_CODES = {"I": "INSERT", "U": "UPDATE", "D": "DELETE"}
OPERATIONS = ["INSERT", "UPDATE", "DELETE"]
VALID_CURRENCIES = ["USD", "CAD", "EUR", "GBP"]
VALID_STATUSES = ["PENDING", "COMPLETED", "FAILED", "REVERSED"]
TXN_TEXT_FIELDS = ["transaction_id", "account_id", "customer_id", "currency", "transaction_type", "merchant_id",
                   "status", "channel", "region"]
CLEANSED_TXN_COLUMNS = ["transaction_id", "account_id", "customer_id", "amount", "currency", "transaction_type",
                        "merchant_id", "status", "channel", "event_ts", "event_date", "region", "row_hash"]
#: The version of a transaction with the greatest values is the valid one.
VERSION_ORDER = ["event_ts", "kafka_ts", "kafka_partition", "kafka_offset"]
DEFAULT_AS_OF = dt.datetime(2024, 4, 1)


# --- JSON field access ----------------------------------------------------------------------

def json_type(v: Column, field: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID (null), OBJECT.., NULL (absent)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def json_text(v: Column, field: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    return F.when(json_type(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def json_number(v: Column, field: str) -> Column:
    """The field's value as a double when it is a JSON number, else NULL."""
    t = json_type(v, field)
    is_num = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(v, f"$.{field}", "double"))


def json_integer(v: Column, field: str) -> Column:
    """The field's value when it is an integral JSON number, else NULL."""
    return F.when(json_type(v, field) == "BIGINT", F.try_variant_get(v, f"$.{field}", "bigint"))


def is_scalar(t: Column) -> Column:
    """Whether a JSON type is that of a text, a number or a boolean."""
    return F.coalesce(~t.rlike("^(VOID|OBJECT|ARRAY)"), F.lit(False))


def json_key(v: Column, field: str) -> Column:
    """A key field as text (strings as is, numbers as written); NULL when absent or null."""
    return F.when(is_scalar(json_type(v, field)), F.try_variant_get(v, f"$.{field}", "string"))


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # text | number | integer | timestamp | record

    def extract(self, v: Column) -> Column:
        if self.kind == "text":
            return json_text(v, self.name)
        if self.kind == "number":
            return json_number(v, self.name)
        if self.kind == "integer":
            return json_integer(v, self.name).try_cast("int")
        if self.kind == "timestamp":
            return parse_iso_ts(json_text(v, self.name))
        if self.kind == "record":
            values = F.try_variant_get(v, "$", "map<string,string>")
            return F.to_json(F.map_filter(values, lambda k, _: ~k.isin(CHANGE_FIELDS)))
        raise ValueError(self.kind)


# --- landing ---------------------------------------------------------------------------------

def envelope(messages: DataFrame) -> DataFrame:
    """Decoded envelope with ``msg_id`` (topic:partition:offset), payload text and landing verdict.

    A message lands when its value is valid UTF-8 holding one JSON object and,
    on the transaction topic, a non-NULL ``transaction_id``.  Redelivered
    copies (same ``msg_id``) are identical rows and are kept once.
    """
    text = F.col("value").cast("string")
    # parsed once in a step of its own, as a column that conditions share is otherwise computed for each of them
    df = messages.dropDuplicates(["topic", "partition", "offset"]).withColumn("_v", F.try_parse_json(text))
    df = df.withColumn("_id_type", F.when(F.col("topic") == TXN_TOPIC, json_type(F.col("_v"), "transaction_id")))
    utf8 = F.coalesce(F.expr("is_valid_utf8(cast(value as string))"), F.lit(False))
    has_id = F.when(F.col("topic") == TXN_TOPIC, is_scalar(F.col("_id_type"))).otherwise(F.lit(True))
    lands = F.col("value").isNotNull() & utf8 & is_json_object(text) & has_id
    return df.select(
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("msg_id"),
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("kafka_key"),
        text.alias("payload"), F.to_date("timestamp").alias("kafka_date"),
        F.col("value").isNull().alias("value_is_null"),
        F.coalesce(lands, F.lit(False)).alias("_lands"))


def land(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(landed, dead_letters)`` of a batch of messages."""
    return split_landed(envelope(messages))


def split_landed(env: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(landed, dead_letters)`` by the verdict of :func:`envelope`."""
    landed = env.where(F.col("_lands")).select(*LANDING_COLUMNS)
    dead = dead_letter_rows(env.where(~F.col("_lands")), F.lit("json_parse_failed"))
    return landed, dead


def dead_letter_rows(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("msg_id", "kafka_topic", F.col("payload").alias("raw_payload"),
                     reason.alias("quarantine_reason"), F.current_timestamp().alias("quarantine_ts"),
                     "kafka_ts", "kafka_date", "value_is_null")


# --- hub -------------------------------------------------------------------------------------

def normalize_operation(raw_op: Column, present: Column) -> Column:
    """Upper-cased operation; I/U/D expanded; NULL or absent means INSERT; anything else is NULL."""
    op = clean_code(raw_op)
    op = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in OPERATION_CODES.items() for x in kv]), op), op)
    return F.when(~present, F.lit("INSERT")).when(op.isin(OPERATIONS), op)


def multiplex(landed: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(hub, dead_letters)``: landed rows of actively routed topics, tagged with route and operation."""
    active = routes.where(F.col("is_active")).select(
        F.col("kafka_topic"), "target_table", "scd_type", "business_key_cols")
    v = F.try_parse_json("payload")
    op_type = json_type(v, "op_type")
    present = op_type.isNotNull() & (op_type != "VOID")
    df = (landed.join(active, "kafka_topic", "left")
          .withColumn("operation", normalize_operation(json_text(v, "op_type"), present))
          .withColumn("value_is_null", F.lit(False)))
    routed = df.where(F.col("target_table").isNotNull())
    hub = (routed.where(F.col("operation").isNotNull())
           .withColumn("row_hash", F.md5("payload"))
           .withColumn("kafka_event_ts", F.col("kafka_ts"))
           .withColumn("processed_flag", F.lit(False))
           .select(*HUB_COLUMNS, "kafka_date"))
    dead = dead_letter_rows(
        df.where(F.col("target_table").isNull() | F.col("operation").isNull()),
        F.when(F.col("target_table").isNull(), "no_active_route").otherwise("unknown_operation"))
    return hub, dead


# --- targets ---------------------------------------------------------------------------------

@dataclass(frozen=True)
class TargetSpec:
    keys: tuple[str, ...]
    fields: tuple[Field, ...]
    output: tuple[str, ...]


TARGETS = {
    "orders_current": TargetSpec(
        ("order_id",),
        (Field("customer_id", "text"), Field("product_id", "text"), Field("quantity", "integer"),
         Field("amount", "number"), Field("status", "text"), Field("order_ts", "timestamp")),
        ("order_id", "customer_id", "product_id", "quantity", "amount", "status", "order_ts", "row_hash",
         "updated_at")),
    "products_current": TargetSpec(
        ("product_id",),
        (Field("name", "text"), Field("category", "text"), Field("price", "number")),
        ("product_id", "name", "category", "price", "updated_at")),
    "accounts_history": TargetSpec(
        ("account_id",),
        (Field("customer_id", "text"), Field("region", "text"), Field("account_type", "text"),
         Field("status", "text")),
        ("account_id", "customer_id", "region", "account_type", "status", "row_hash", "eff_from", "eff_to",
         "crnt_flag")),
    "payments_history": TargetSpec(
        ("payment_id",),
        (Field("account_id", "text"), Field("method", "text"), Field("status", "text"), Field("amount", "number")),
        ("payment_id", "account_id", "amount", "method", "status", "row_hash", "eff_from", "eff_to", "crnt_flag")),
}


def route_keys(business_key_cols: str) -> list[str]:
    return [k.strip() for k in business_key_cols.split(",") if k.strip()]


def decode_changes(hub_rows: DataFrame, keys: list[str], fields) -> DataFrame:
    """Typed change rows: keys, values, ``row_hash`` of the values, delete flag and sequence."""
    v = F.try_parse_json("payload")
    cols = [json_key(v, k).alias(k) for k in keys] + [f.extract(v).alias(f.name) for f in fields]
    df = hub_rows.select("msg_id", *SEQUENCE, "operation", *cols)
    names = [f.name for f in fields]
    return (df.withColumn("row_hash", md5_join(names, nulls="empty", schema=df.schema))
            .withColumn("_delete", F.col("operation") == "DELETE"))


def apply_scd1(hub_rows: DataFrame, keys: list[str], fields, output) -> DataFrame:
    """Current state from all changes in sequence order; ``updated_at`` = broker time of the last write."""
    changes = decode_changes(hub_rows, keys, fields)
    cur = current_from_changes(changes, keys, SEQUENCE, "row_hash", "_delete", [f.name for f in fields])
    return cur.withColumn("updated_at", F.col("kafka_event_ts")).select(*output)


def apply_scd2(hub_rows: DataFrame, keys: list[str], fields, output) -> DataFrame:
    """History from all changes in sequence order; ``as_of`` of each change is its broker time."""
    changes = decode_changes(hub_rows, keys, fields)
    hist = history_from_changes(changes, keys, SEQUENCE, "kafka_event_ts", "row_hash", "_delete",
                                values=[f.name for f in fields])
    return hist.select(*output)


def apply_target(hub_rows: DataFrame, target: str, scd_type: str, keys: list[str]) -> DataFrame:
    spec = TARGETS.get(target)
    if spec is None:  # a target without declared columns keeps the whole record as JSON text
        fields = (Field("record", "record"),)
        output = (*keys, "record", "row_hash", *(("updated_at",) if scd_type == "SCD1" else ("eff_from", "eff_to", "crnt_flag")))
    else:
        fields, output = spec.fields, spec.output
    if scd_type == "SCD1":
        return apply_scd1(hub_rows, keys, fields, output)
    return apply_scd2(hub_rows, keys, fields, output)


def target_rows(hub: DataFrame, target: str) -> DataFrame:
    return hub.where(F.col("target_table") == target)


def key_present(keys: list[str]) -> Column:
    v = F.try_parse_json("payload")
    cond = F.lit(True)
    for k in keys:
        cond = cond & json_key(v, k).isNotNull()
    return cond


# --- transactions ------------------------------------------------------------------------------

def parse_transactions(landed: DataFrame) -> DataFrame:
    """Typed transaction fields from landed ``txn.events`` payloads (values as sent)."""
    # parsed once in a step of its own, as each field would otherwise parse the whole payload again
    parsed, v = landed.where(F.col("kafka_topic") == TXN_TOPIC).withColumn("_v", F.try_parse_json("payload")), F.col("_v")
    cols = [json_text(v, f).alias(f) for f in TXN_TEXT_FIELDS]
    return parsed.select(
        "msg_id", "kafka_ts", "kafka_partition", "kafka_offset", "kafka_date", *cols,
        json_number(v, "amount").alias("amount"),
        parse_iso_ts(json_text(v, "event_ts")).alias("event_ts"))


def transaction_rules(as_of: dt.datetime):
    c = F.col
    return [
        ("transaction_id_not_null", c("transaction_id").isNotNull()),
        ("account_id_not_null", c("account_id").isNotNull()),
        ("amount_positive", c("amount") > 0),
        ("valid_currency", c("currency").isin(VALID_CURRENCIES)),
        ("valid_status", c("status").isin(VALID_STATUSES)),
        ("event_ts_not_null", c("event_ts").isNotNull()),
        ("event_ts_not_future", c("event_ts") <= utc(as_of)),
    ]


def validated_transactions(landed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return validate_rules(parse_transactions(landed), transaction_rules(as_of))


def transaction_versions(valid: DataFrame) -> DataFrame:
    """Every version of each transaction with trimmed upper-case codes, cents-rounded amount and event date."""
    return (valid.withColumn("currency", clean_code("currency")).withColumn("status", clean_code("status"))
            .withColumn("channel", clean_code("channel")).withColumn("transaction_type", clean_code("transaction_type"))
            .withColumn("amount", round_half_up("amount", 2))
            .withColumn("event_date", F.to_date("event_ts")))


def latest_transactions(valid: DataFrame) -> DataFrame:
    """As :func:`standardize_transactions`, with the columns that tell which of two versions is newer."""
    df = dedup_latest(transaction_versions(valid), ["transaction_id"], VERSION_ORDER)
    hashed = md5_join(["transaction_id", "account_id", "amount", "status", "event_ts"], schema=df.schema)
    return df.withColumn("row_hash", hashed).select(*CLEANSED_TXN_COLUMNS, *VERSION_ORDER[1:])


def standardize_transactions(valid: DataFrame) -> DataFrame:
    """Trimmed upper-case codes, cents-rounded amount, event date, one row per transaction id."""
    return latest_transactions(valid).select(*CLEANSED_TXN_COLUMNS)


def daily_fact(cleansed: DataFrame) -> DataFrame:
    keys = ["account_id", "event_date", "transaction_type", "currency", "status"]
    return cleansed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
        F.countDistinct("merchant_id").alias("unique_merchants"),
        F.max("event_ts").alias("latest_event_ts")).withColumn("load_ts", F.current_timestamp())


def daily_restatement(versions: DataFrame) -> DataFrame:
    """How the figures of each day, currency and status changed after the day closed at midnight.

    ``versions`` are those of :func:`transaction_versions`.  The first figures of
    a day rest on what the broker had by its end, the final ones on everything.
    A version counts in a day's first figures if it came in time and no newer
    version of its transaction did; so one window over each transaction's
    versions tells both, and its sort is the only one.
    """
    newest_first = Window.partitionBy("transaction_id").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    closes = F.date_add("event_date", 1).cast("timestamp")
    newer_came = F.coalesce(F.min("kafka_ts").over(newer) < closes, F.lit(False))
    marked = versions.select(
        "transaction_id", "event_date", "currency", "status", "amount",
        (F.row_number().over(newest_first) == 1).alias("final"), ((F.col("kafka_ts") < closes) & ~newer_came).alias("first"))
    group = ["event_date", "currency", "status"]
    each = marked.where("first or final").groupBy("transaction_id", *group).agg(
        *[F.max(F.when(F.col(side), F.col("amount"))).alias(side) for side in ("first", "final")])
    total = lambda side: F.coalesce(exact_sum(side), F.lit(0.0)).alias(f"{side}_total")
    return each.groupBy(*group).agg(
        F.count("first").alias("first_count"), total("first"), F.count("final").alias("final_count"), total("final"),
        F.count_if(F.col("first").isNull()).alias("late_count"), F.count_if(F.col("final").isNull()).alias("left_count"))


def account_days(cleansed: DataFrame) -> DataFrame:
    """What the last transaction of each account and day says about the account."""
    daily = dedup_latest(cleansed, ["account_id", "event_date"], ["event_ts", "transaction_id"])
    return daily.withColumn("row_hash", md5_join(["customer_id", "region", "channel"], nulls="empty")).select(
        "account_id", "event_date", "customer_id", "region", "channel", "event_ts", "row_hash")


def history_of_days(days: DataFrame) -> DataFrame:
    """SCD2 history from :func:`account_days`, one batch per event day."""
    hist = history_from_changes(days, ["account_id"], ["event_date"], "event_ts", "row_hash")
    return hist.select("account_id", "customer_id", "region", "channel", "row_hash", "eff_from", "eff_to",
                       "crnt_flag")


def account_dimension(cleansed: DataFrame) -> DataFrame:
    """SCD2 of customer, region and channel per account, one batch per event day."""
    return history_of_days(account_days(cleansed))


def extended_checks(landed: DataFrame, known_accounts: DataFrame) -> DataFrame:
    """Referential, range, pattern and uniqueness checks of landed transactions; failures only."""
    tx = parse_transactions(landed)
    ids = known_accounts.select(F.col("account_id").alias("_acct")).distinct().withColumn("_known", F.lit(True))
    per_id = (tx.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
              .agg(F.countDistinct("msg_id").alias("_msgs")))
    df = (tx.join(ids, tx["account_id"] == ids["_acct"], "left")
          .join(per_id, "transaction_id", "left"))
    c = F.col
    checks = [
        ("account_known", F.coalesce(c("_known"), F.lit(False))),
        ("amount_in_range", c("amount").between(0.01, 1_000_000)),
        ("id_pattern", c("transaction_id").rlike(r"^TXN[0-9]{14}$")),
        ("unique_id", c("_msgs") == 1),
    ]
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    out = df.withColumn("failed_checks", F.concat_ws("|", *failed))
    out = out.withColumn("fail_count", F.size(F.split("failed_checks", r"\|")).cast("int"))
    return out.where(c("failed_checks") != "").select("msg_id", "transaction_id", "failed_checks", "fail_count")


# --- jobs over a folder of tables --------------------------------------------------------------

def landed_and_dead(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return land(read_table(spark, root, "topic_messages"))


def hub_and_dead(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    landed, dead_landing = landed_and_dead(spark, root)
    hub, dead_hub = multiplex(landed, sized_broadcast(read_table(spark, root, "topic_routes")))
    return hub, dead_landing, dead_hub


def routes_config(spark: SparkSession, root: str) -> list:
    """Route rows (a small config table, collected to drive one job per target)."""
    return read_table(spark, root, "topic_routes").collect()


def target_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    hub, _, _ = hub_and_dead(spark, root)
    route = next(r for r in routes_config(spark, root) if r["target_table"] == target and r["is_active"])
    keys = route_keys(route["business_key_cols"])
    rows = target_rows(hub, target).where(key_present(keys))
    return apply_target(rows, target, route["scd_type"], keys)


def hub_routing(spark: SparkSession, root: str) -> DataFrame:
    """Apply the pending hub rows of each active SCD1 or SCD2 route, then mark them processed.

    The hub is stored by target, so each target reads its own rows only, and
    earlier marks are read back: a target without new rows is not touched.  One
    with new rows replays its log, which puts late messages in their place.  A
    target that fails keeps its rows pending and its error in ``hub_routing_runs``.
    """
    store = TableStore(spark, root)
    earlier = store.read("topic_hub_routed")
    hub, _, _ = hub_and_dead(spark, root)
    hub = hub.drop("processed_flag")
    if earlier is None:
        hub = hub.withColumn("processed_ts", F.lit(None).cast("timestamp"))
    else:
        hub = hub.join(earlier.where("processed_flag").select("msg_id", "processed_ts"), "msg_id", "left")
    hub = store.write("topic_hub_by_target", hub, ["target_table"])
    run_ts = utc(dt.datetime.now(dt.timezone.utc))
    keyless, applied, runs = F.lit(False), F.lit(False), []
    for route in routes_config(spark, root):
        if not route["is_active"] or route["scd_type"] not in ("SCD1", "SCD2"):
            continue
        target, keys = route["target_table"], route_keys(route["business_key_cols"])
        own, ready = F.col("target_table") == target, key_present(keys)
        keyless = keyless | (own & ~ready)
        rows = target_rows(hub, target).where(ready)
        if rows.where("processed_ts is null").isEmpty():
            runs.append((target, "UNCHANGED", None))
            continue
        try:
            store.write(target, apply_target(rows, target, route["scd_type"], keys))
            applied = applied | (own & ready)
            runs.append((target, "DONE", None))
        except (PySparkException, Py4JJavaError) as error:
            runs.append((target, "FAILED", str(error)))
    store.write("hub_routing_runs", spark.createDataFrame(runs, "target_table string, status string, error string"))
    bad = hub.where(keyless).withColumn("value_is_null", F.lit(False)).withColumn("kafka_ts", F.col("kafka_event_ts"))
    store.write("hub_dead_letters", dead_letter_rows(bad, F.lit("missing_key")))
    done = F.coalesce("processed_ts", F.when(applied, run_ts))
    return store.write("topic_hub_routed", hub.select(
        "msg_id", "target_table", "operation", done.isNotNull().alias("processed_flag"), done.alias("processed_ts")))


def orders_current_scd1(spark: SparkSession, root: str) -> DataFrame:
    return target_table(spark, root, "orders_current")


def products_current_scd1(spark: SparkSession, root: str) -> DataFrame:
    return target_table(spark, root, "products_current")


def accounts_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return TableStore(spark, root).write("accounts_history", target_table(spark, root, "accounts_history"))


def payments_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return target_table(spark, root, "payments_history")


def transaction_quarantine(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    landed, _ = landed_and_dead(spark, root)
    v = validated_transactions(landed, as_of)
    return v.where(~F.col("is_valid")).select("msg_id", "transaction_id", "account_id", "currency", "failure_reason")


def transaction_dq_daily(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    landed, _ = landed_and_dead(spark, root)
    m = dq_metrics(validated_transactions(landed, as_of), ["kafka_date"])
    return m.select("kafka_date", "total", "valid", "invalid", "dq_score", "below_threshold")


def cleansed_transactions(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    landed, _ = landed_and_dead(spark, root)
    v = validated_transactions(landed, as_of)
    return standardize_transactions(v.where(F.col("is_valid")))


def account_dim_from_events(spark: SparkSession, root: str) -> DataFrame:
    return account_dimension(cleansed_transactions(spark, root))


def reconcile_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    cleansed = cleansed_transactions(spark, root)
    return reconcile_totals(cleansed, "amount", daily_fact(cleansed), "total_amount", "transaction_count")


def daily_fact_restatement(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """First and final transaction figures of each day, with how many transactions came late or left."""
    landed, _ = landed_and_dead(spark, root)
    return daily_restatement(transaction_versions(validated_transactions(landed, as_of).where(F.col("is_valid"))))


def extended_dq_rules(spark: SparkSession, root: str) -> DataFrame:
    landed, _ = landed_and_dead(spark, root)
    return extended_checks(landed, target_table(spark, root, "accounts_history"))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    _, dead_landing, dead_hub = hub_and_dead(spark, root)
    dead = dead_landing.unionByName(dead_hub)
    return dead.groupBy("kafka_topic", "quarantine_reason", "kafka_date").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("value_is_null")).alias("null_values"))


def hub_backlog(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    hub, _, _ = hub_and_dead(spark, root)
    t = utc(as_of)
    pending = hub.where((F.col("kafka_event_ts") < t) & ~F.col("processed_flag"))
    out = pending.groupBy("target_table", "operation").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.min("kafka_event_ts").alias("oldest_ts"),
        F.max("kafka_event_ts").alias("latest_ts"))
    minutes = F.floor((F.unix_micros(t) - F.unix_micros("oldest_ts")) / 60_000_000).cast("long")
    return (out.withColumn("minutes_waiting", minutes)
            .orderBy(F.col("pending_rows").desc(), "target_table", "operation"))


def hub_throughput(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 3, 31, 12)) -> DataFrame:
    hub, _, _ = hub_and_dead(spark, root)
    t = utc(as_of)
    recent = hub.where((F.col("kafka_event_ts") >= t - F.expr("INTERVAL 24 HOURS")) & (F.col("kafka_event_ts") < t))
    return (recent.groupBy(F.date_trunc("hour", "kafka_event_ts").alias("hour"), "target_table")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("hour").desc(), "target_table"))


def recent_orders(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    cur = orders_current_scd1(spark, root)
    return (cur.where((F.col("status") != "CANCELLED") & F.col("status").isNotNull() & F.col("order_ts").isNotNull())
            .orderBy(F.col("order_ts").desc(), F.col("order_id").asc())
            .limit(n).select("order_id", "customer_id", "amount", "status", "order_ts"))


def routing_status(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "topic_routes")
            .select("kafka_topic", "target_table", "scd_type", "business_key_cols", "is_active")
            .orderBy("kafka_topic"))


def account_history_as_of(spark: SparkSession, root: str, t: dt.datetime = dt.datetime(2024, 2, 15)) -> DataFrame:
    hist = target_table(spark, root, "accounts_history")
    return state_as_of(hist, t).select("account_id", "customer_id", "region", "account_type", "status", "eff_from")


def account_current(spark: SparkSession, root: str) -> DataFrame:
    hist = target_table(spark, root, "accounts_history")
    return (hist.where(F.col("crnt_flag"))
            .select("account_id", "customer_id", "region", "account_type", "status", "eff_from")
            .orderBy("account_id"))


def transaction_region_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals by the region each account had when the transaction happened (interval join)."""
    tx = cleansed_transactions(spark, root).select("transaction_id", "account_id", "amount", "event_ts", "event_date")
    hist = target_table(spark, root, "accounts_history").select(
        "account_id", F.col("region").alias("_region"), "eff_from", "eff_to")
    joined = as_of_join(tx, hist, ["account_id"], "event_ts")
    return joined.groupBy("event_date", F.col("_region").alias("region")).agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum("amount").alias("total_amount"),
        F.countDistinct("account_id").alias("accounts"))
