"""Invoice documents: page text -> assembled documents -> labelled fields -> contract variance.

Pages of each file are joined in page order; documents with almost no text
layer are flagged for OCR.  Eight labelled fields are extracted with
case-insensitive regular expressions (Java syntax), normalised and compared
with the theoretical contract cost of the supplier's assets for the month.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_from
from ..functions.text import round_half_up, strip_ws
from ..operators.layout import TableStore
from ..sources.tables import read_config, read_table
from .costs import attribute_costs

OCR_MIN_CHARS = 100
_AMOUNT = r"\$?\s*([0-9][0-9,]*(?:\.[0-9]+)?)"
_DATE = r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4})"
_SEP = r"\s*[:\-]?\s*"
# field name -> pattern whose group 1 is the value (first case-insensitive match wins)
FIELD_PATTERNS = {
    "invoice_number": rf"(?i)(?:Invoice No|No\.|Number|#){_SEP}([A-Z0-9-]+)",
    "invoice_date": rf"(?i)Invoice Date{_SEP}{_DATE}",
    "due_date": rf"(?i)(?:Payment\s+)?Due Date{_SEP}{_DATE}",
    "supplier_name": rf"(?i)(?:From|Vendor){_SEP}([A-Za-z &,.]+)",
    "account_number": rf"(?i)Account\s*(?:No|Number|#)\.?{_SEP}([A-Z0-9-]+)",
    "subtotal": rf"(?i)Sub\s*Total{_SEP}{_AMOUNT}",
    "gst_amount": rf"(?i)GST{_SEP}{_AMOUNT}",
    "total_amount": rf"(?i)Total\s*(?:Amount|Due|Payable){_SEP}{_AMOUNT}",
}
BILLING_PERIOD = r"(?i)Billing Period\s*[:\-]?\s*([0-9]{1,2})/([0-9]{4})"
FILE_NAME = r"^sup([0-9]{3})_(.+?)_inv"
EXTRACTED_COLUMNS = ["source_file", "invoice_number", "invoice_date", "due_date", "supplier_name", "account_number",
                     "subtotal", "gst_amount", "total_amount", "page_count", "status", "error"]


def assemble_documents(pages: DataFrame) -> DataFrame:
    """One row per file: pages joined in order by newlines (repeats once), page count, OCR flag."""
    distinct_pages = pages.select("source_file", "page_num", "text").dropDuplicates(["source_file", "page_num"])
    docs = distinct_pages.groupBy("source_file").agg(
        F.array_sort(F.collect_list(F.struct("page_num", "text"))).alias("_pages"),
        F.countDistinct("page_num").cast("int").alias("page_count"))
    text = F.array_join(F.transform("_pages", lambda p: p["text"]), "\n")
    return (docs.withColumn("text", text).drop("_pages")
            .withColumn("needs_ocr", F.length(strip_ws("text")) < OCR_MIN_CHARS))


def extract_field(text, pattern: str):
    """Group 1 of the first match, trimmed; NULL when there is none."""
    value = strip_ws(F.regexp_extract(text, pattern, 1))
    return F.when(F.col("text").rlike(pattern) & (value != ""), value)


def clean_amount(c):
    """Amount text without ``,`` and ``$`` as a double; NULL if unparseable."""
    return F.regexp_replace(c, r"[,$]", "").try_cast("double")


def extract_invoice_fields(docs: DataFrame) -> DataFrame:
    """Fields of readable documents (SUCCESS) and NULLs for ones that need OCR (FAILED)."""
    t = F.col("text")
    raw = {name: extract_field(t, pat) for name, pat in FIELD_PATTERNS.items()}
    ok = ~F.col("needs_ocr")

    def keep(c):
        return F.when(ok, c)

    return docs.select(
        "source_file",
        keep(raw["invoice_number"]).alias("invoice_number"),
        keep(F.try_to_date(raw["invoice_date"], "M/d/yyyy")).alias("invoice_date"),
        keep(F.try_to_date(raw["due_date"], "M/d/yyyy")).alias("due_date"),
        keep(raw["supplier_name"]).alias("supplier_name"),
        keep(raw["account_number"]).alias("account_number"),
        keep(clean_amount(raw["subtotal"])).alias("subtotal"),
        keep(clean_amount(raw["gst_amount"])).alias("gst_amount"),
        keep(clean_amount(raw["total_amount"])).alias("total_amount"),
        "page_count",
        F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("needs_ocr")).alias("error"),
        keep(month_from(F.regexp_extract(t, BILLING_PERIOD, 2).try_cast("int"),
                        F.regexp_extract(t, BILLING_PERIOD, 1).try_cast("int"))).alias("billing_period"),
        F.current_timestamp().alias("extracted_at"))


def file_config(extracted: DataFrame) -> DataFrame:
    """Supplier id and invoice type from the file name (``supNNN_<type>_inv...``); other files dropped."""
    base = F.regexp_extract("source_file", r"([^/]+)$", 1)
    matched = base.rlike(FILE_NAME)
    return (extracted.where(matched)
            .withColumn("supplier_id", F.concat(F.lit("SUP-"), F.regexp_extract(base, FILE_NAME, 1)))
            .withColumn("invoice_type", F.upper(F.regexp_extract(base, FILE_NAME, 2))))


def _groups(spark: SparkSession, pattern: str | None) -> int:
    """The number of groups of a regular expression; -1 if there is none or it can't be read."""
    if not pattern:
        return -1
    try:
        return spark._jvm.java.util.regex.Pattern.compile(pattern).matcher("").groupCount()
    except IllegalArgumentException:
        return -1


def route_documents(docs: DataFrame, configs: list[Row]) -> DataFrame:
    """Add ``config_id``: the smallest id among the configs whose pattern is found in the file's name, else NULL."""
    name = F.regexp_extract("source_file", r"([^/]*)$", 1)
    usable = [c for c in sorted(configs, key=lambda c: c.dataset_id) if _groups(docs.sparkSession, c.filename_pattern) >= 0]
    found = [F.when(name.rlike(f"(?i){c.filename_pattern}"), F.lit(c.dataset_id)) for c in usable]
    return docs.withColumn("config_id", F.coalesce(*found, F.lit(None).cast("string")))


def extract_by_config(routed: DataFrame, configs: list[Row]) -> DataFrame:
    """The configured fields of each routed document, and the common ones among them typed.

    A pattern that can't be read, or has no group, finds nothing.
    """
    spark = routed.sparkSession
    rows = [(c.dataset_id, c.supplier_id, c.invoice_type or "UNKNOWN",
             {k: f"(?i){p}" if _groups(spark, p) > 0 else None for k, p in (c.patterns or {}).items()}) for c in configs]
    table = spark.createDataFrame(
        rows, "config_id string, supplier_id string, invoice_type string, patterns map<string,string>")
    text = F.col("text")
    values = F.transform_values("patterns", lambda _, p: F.when(
        F.regexp(text, p), strip_ws(F.call_function("regexp_extract", text, p, F.lit(1)))))
    df = routed.join(F.broadcast(table), "config_id").withColumn("fields", values)     # one row for each config
    field = F.col("fields")
    month = r"^(\d{2})/(\d{4})$"
    period = F.when(field["billing_period"].rlike(month), field["billing_period"])
    return df.select(
        "source_file", "config_id", "supplier_id", "invoice_type", "fields",
        field["invoice_number"].alias("invoice_number"),
        F.try_to_date(field["invoice_date"], "MM/dd/yyyy").alias("invoice_date"),
        month_from(F.regexp_extract(period, month, 2).cast("int"), F.regexp_extract(period, month, 1).cast("int")).alias(
            "billing_period"),
        clean_amount(field["total_amount"]).alias("total_amount"))


def variance_pct(actual: Column, theoretical: Column) -> Column:
    """How far an invoiced cost lies above the theoretical one, as a fraction of it."""
    return F.when(theoretical != 0, F.try_divide(actual - theoretical, theoretical))


def contract_variance(invoices: DataFrame, assets: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Each invoice against each contract asset of its supplier and month (the fan-out is intended)."""
    a = assets.select("supplier_id", "billing_period", "asset_id", "asset_type", "region",
                      F.col("theoretical_monthly_cost").alias("theoretical_cost"))
    joined = invoices.join(a, ["supplier_id", "billing_period"])
    pct = variance_pct(F.col("actual_invoiced_cost"), F.col("theoretical_cost"))
    action = (F.when(F.col("variance_pct") > tolerance, "RECALCULATE")
              .when(F.col("variance_pct") < -tolerance, "UNDERBILLED").otherwise("WITHIN_TOLERANCE"))
    return (joined.withColumn("actual_invoiced_cost", F.col("total_amount"))
            .withColumn("variance_pct", pct).withColumn("contract_action", action)
            .select("supplier_id", "invoice_type", "source_file", "invoice_number", "billing_period", "asset_id",
                    "asset_type", "region", "theoretical_cost", "actual_invoiced_cost", "variance_pct",
                    "contract_action"))


def recalculations(invoices: DataFrame, assets: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """(supplier_id, invoice_type, billing_period, recalculate_count): how many lines of an invoice and an asset exceed the tolerance.

    An asset's lines exceed it from a certain amount on, so each invoice counts
    the assets whose amount lies below its own, in one sorted pass over the month.
    """
    month, theo = ["supplier_id", "billing_period"], F.col("theoretical_monthly_cost")
    near = F.abs(theo) * (1 + tolerance)
    # the comparison is one of rounded numbers, so the doubles next to the limit are tried (steps are finer than they are)
    doubles = F.transform(F.sequence(F.lit(-8), F.lit(8)), lambda k: near + near * k * 2.0 ** -53)
    limit = F.when(F.isnan(variance_pct(F.lit(0.0), theo)), F.lit(float("-inf"))).otherwise(
        F.array_min(F.filter(doubles, lambda x: variance_pct(x, F.abs(theo)) > tolerance)))
    limits = assets.where(theo != 0).select(
        *month, F.lit(None).cast("string").alias("invoice_type"), (theo > 0).alias("owed"), limit.alias("amount"), F.lit(1).alias("n"))
    # against a negative cost, both sides change their sign
    amount = F.col("total_amount")
    sides = F.array(F.struct(F.lit(True).alias("owed"), amount.alias("amount")), F.struct(F.lit(False).alias("owed"), (-amount).alias("amount")))
    amounts = invoices.where(amount.isNotNull()).select(*month, "invoice_type", F.inline(sides)).withColumn("n", F.lit(0))
    below = F.sum("n").over(Window.partitionBy(*month, "owed").orderBy("amount"))
    return (limits.unionByName(amounts).withColumn("below", below).where("invoice_type is not null")
            .groupBy("supplier_id", "invoice_type", "billing_period").agg(F.sum("below").alias("recalculate_count")))


def contract_summary(invoices: DataFrame, assets: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """What the lines of :func:`contract_variance` add up to for each supplier, invoice type and month.

    There is a line for each invoice with each asset of the month, so their number
    grows with the product of both.  The mean variance of an asset's lines is that
    of the mean invoice; hence only one invoice of each type meets the assets.
    """
    key = ["supplier_id", "invoice_type", "billing_period"]
    types = invoices.groupBy(*key).agg(
        F.count("*").alias("invoices"), F.sum("total_amount").alias("invoiced"), F.avg("total_amount").alias("total_amount"))
    mean = types.select(*key, "total_amount", *[F.lit(None).cast("string").alias(c) for c in ("source_file", "invoice_number")])
    lines = contract_variance(mean, assets, tolerance).groupBy(*key).agg(
        F.count("*").alias("assets"), F.sum("theoretical_cost").alias("theoretical"), F.avg("variance_pct").alias("variance"))
    return (lines.join(types, key).join(recalculations(invoices, assets, tolerance), key, "left").select(
        *key, (F.col("invoices") * F.col("assets")).alias("contract_lines"),
        (F.col("theoretical") * F.col("invoices")).alias("total_theoretical"),
        (F.col("invoiced") * F.col("assets")).alias("total_actual"),
        round_half_up(F.col("variance") * 100, 2).alias("avg_variance_pct"),
        F.coalesce("recalculate_count", F.lit(0)).cast("bigint").alias("recalculate_count"))
        .orderBy(F.col("avg_variance_pct").desc_nulls_last()))


def reconcile_invoices_costs(invoices: DataFrame, attributed: DataFrame) -> DataFrame:
    """Invoiced totals against recorded cost per supplier and billing month (full outer join)."""
    inv = (invoices.where(F.col("supplier_id").isNotNull() & F.col("billing_period").isNotNull())
           .groupBy("supplier_id", F.col("billing_period").alias("billing_month"))
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("invoiced_total")))
    cost = (attributed.where(F.col("supplier_id").isNotNull() & F.col("billing_month").isNotNull())
            .groupBy("supplier_id", "billing_month")
            .agg(F.count(F.lit(1)).alias("cost_rows"), F.sum("cost_amount").alias("cost_total")))
    both = inv.join(cost, ["supplier_id", "billing_month"], "full")
    it, ct = F.coalesce("invoiced_total", F.lit(0.0)), F.coalesce("cost_total", F.lit(0.0))
    return both.select("supplier_id", "billing_month",
                       F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"), it.alias("invoiced_total"),
                       F.coalesce("cost_rows", F.lit(0)).cast("long").alias("cost_rows"), ct.alias("cost_total"),
                       (it - ct).alias("difference"))


# --- jobs over a folder of tables -------------------------------------------------------------

def extracted(spark: SparkSession, root: str) -> DataFrame:
    return extract_invoice_fields(assemble_documents(read_table(spark, root, "invoice_pages")))


def invoice_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Write successes and failures to separate tables; return both, one row per document."""
    store = TableStore(spark, root)
    out = store.write("invoices_extracted_all", extracted(spark, root))
    store.write("invoices_extracted", out.where(F.col("status") == "SUCCESS"))
    store.write("invoices_failed", out.where(F.col("status") == "FAILED"))
    return out.select(*EXTRACTED_COLUMNS)


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return file_config(extracted(spark, root).where(F.col("status") == "SUCCESS"))


def contract_analysis(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    invoices = store.write("invoices_normalised", _invoices(spark, root), ["supplier_id", "invoice_type"])
    analysis = contract_variance(invoices, read_table(spark, root, "contract_assets"))
    return store.write("contract_cost_analysis", analysis)


def contract_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return contract_summary(_invoices(spark, root), read_table(spark, root, "contract_assets"))


def invoice_vs_cost_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    attributed = attribute_costs(read_table(spark, root, "asset_costs"), read_table(spark, root, "supplier_rates"))
    return reconcile_invoices_costs(_invoices(spark, root), attributed)


def invoice_config_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Extract each invoice by the config that its file name selects.

    New files are appended to the shared table ``invoicing``, files that no
    config matches are listed in ``invoices_unmatched``.
    """
    store = TableStore(spark, root)
    configs = read_config(spark, root, "dataset_configs").where("lower(file_format) = 'pdf'").select(
        "dataset_id", "supplier_id", "invoice_type", "filename_pattern",
        F.from_json("field_patterns_json", "map<string,string>").alias("patterns")).collect()
    routed = route_documents(assemble_documents(read_table(spark, root, "invoice_pages")), configs)
    store.write("invoices_unmatched", routed.where("config_id is null").select("source_file", "page_count"))
    out = store.write("invoices_by_config", extract_by_config(routed.where("config_id is not null"), configs))
    earlier = store.read_log("invoicing")
    store.append("invoicing", out if earlier is None else out.join(earlier, "source_file", "left_anti"))
    return out
