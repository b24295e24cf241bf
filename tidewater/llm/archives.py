"""WARC archives of pages: written as text files, read back along the chain of their records.

A record begins with the words ``WARC/1.`` and its header says how long it is,
so each record tells where the next one begins.  The same words may also stand
in a payload.  Reading therefore works in two steps:

* The files are cut at every place that holds the words, which Spark can do for
  all parts of a file at once.  Each place with a header yields a candidate: its
  offset and that of the record that should follow.
* Only what can be reached from the start of the file is a record.  Candidates
  that follow each other without a gap form one run, and pointers between runs
  are doubled until none is left.  A file without such words in its payloads is
  a single run and needs no round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.saved import saved
from tidewater.sources.tables import sized_broadcast

MAGIC = "WARC/1."
BLANK_LINE = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digests of repeated payloads are broadcast up to this number.
MAX_BROADCAST = 200_000


def _bytes(text: Column) -> Column:
    return F.octet_length(text).cast("bigint")


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of the payload) and ``refers_to`` to pages (id, url, payload).

    Of several equal payloads of ``least`` bytes or more, the one with the
    largest id is stored and the others refer to that id; ``refers_to`` is NULL
    for all that are stored.  Where no row of a group has an id, all are stored.
    """
    pages = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    repeated = saved(pages.where(_bytes(F.col("payload")) >= least).groupBy("digest").agg(
        F.count("*").alias("n"), F.max("id").alias("stored")).where("n > 1 and stored is not null").drop("n"))
    found = pages.join(sized_broadcast(repeated, MAX_BROADCAST), "digest", "left")
    other = ~F.col("id").eqNullSafe(F.col("stored"))
    return found.withColumn("refers_to", F.when(other, F.col("stored"))).drop("stored")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (id, url, payload, digest, refers_to) as WARC files below ``path``, one for each partition.

    Every page becomes an HTTP response, or a revisit without payload if it
    refers to another page.  A missing URL is left out, and line breaks in one
    become blanks.
    """
    revisit = F.col("refers_to").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    _bytes(F.col("payload")).cast("string"), F.lit(BLANK_LINE))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name("id"),
        "WARC-Date": now,
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Refers-To": F.when(revisit, name("refers_to")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": _bytes(F.col("block")).cast("string"),
    }
    lines = [F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()]     # NULL leaves a line out
    blocks = pages.withColumn("block", F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    blocks.select(F.concat(F.concat_ws("\r\n", F.lit(f"{MAGIC}1"), *lines), F.lit(BLANK_LINE), F.col("block"))).write.option(
        "lineSep", BLANK_LINE).text(path)


def field(head: Column, name: str) -> Column:
    """The value of a header field, NULL if the field is absent or empty."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def _cut(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, row, value): what stands between two places with the magic words, by part of the file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")


def _parsed(cut: DataFrame, of_payload: Callable[[Column], Column]) -> DataFrame:
    """Replace ``value`` by its length, its headers, the length they declare, and what is wanted of the payload."""
    head = F.substring_index("value", BLANK_LINE, 1)
    cut = cut.withColumn("length", _bytes(F.col("value"))).withColumn("head", head)
    cut = cut.withColumn("head", F.when((_bytes(F.col("head")) < F.col("length")) & F.col("head").rlike(r"^\d\r\n"), F.col("head")))
    cut = cut.withColumn("before", _bytes(F.col("head")) + 4).withColumn(
        "declared", field(F.col("head"), "Content-Length").try_cast("bigint"))
    whole = F.col("before") + F.col("declared") <= F.col("length")
    block = F.substring(F.col("value").cast("binary"), (F.col("before") + 1).cast("int"), F.col("declared").cast("int"))
    cut = cut.withColumn("block_bytes", F.when(whole, block))
    is_http = F.lower(field(F.col("head"), "Content-Type")).startswith("application/http")
    cut = cut.withColumn("http", F.when(is_http, F.substring_index(F.col("block_bytes").cast("string"), BLANK_LINE, 1)))
    body = F.when(F.col("http").isNull(), F.col("block_bytes")).otherwise(
        F.substring(F.col("block_bytes"), (_bytes(F.col("http")) + 5).cast("int"), F.lit(2**31 - 1)))
    return (cut.withColumn("payload", F.when(whole, of_payload(body)))
            .withColumn("size", F.col("before") + F.col("declared"))
            .drop("value", "block_bytes", "before", "declared"))


def _in_file(*order: str):
    return Window.partitionBy("file").orderBy(*order)


def _located(cut: DataFrame) -> DataFrame:
    """Replace ``block`` and ``row`` by ``at``, the offset of the magic words in the file."""
    step = F.col("length") + len(MAGIC)
    return cut.withColumn("at", F.sum(step).over(_in_file("block", "row")) - step - len(MAGIC)).drop("block", "row")


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, run, entry): the runs that the start of the file leads to, and where they are entered."""
    landing = candidates.where("size is not null").select("file", F.col("at").alias("entry"), F.col("run").alias("to_run"))
    leaps = saved(candidates.where("not linked").select("file", "run", F.col("next").alias("entry"))
                  .join(landing, ["file", "entry"]).select("file", "run", "to_run", "entry"))
    reached = candidates.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    while not leaps.isEmpty():
        further = reached.drop("entry").join(leaps, ["file", "run"]).select("file", F.col("to_run").alias("run"), "entry")
        reached = saved(reached.unionByName(further))
        second = leaps.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("last"), "entry")
        leaps = saved(leaps.drop("entry").join(second, ["file", "to_run"]).select(
            "file", "run", F.col("last").alias("to_run"), "entry"))       # twice as far as before
    return reached


def _joined(spark: SparkSession, path: str, broken: DataFrame, of_payload: Callable[[Column], Column]) -> DataFrame:
    """Records whose payload holds the magic words, put together from their parts; reads their files again."""
    cut = _cut(spark, path).join(broken.select("file").distinct(), "file", "left_semi")
    parts = _located(cut.withColumn("length", _bytes(F.col("value"))))
    parts = parts.join(broken.select("file", "at", "next", F.col("at").alias("first")), ["file", "at"], "left")
    begun = lambda c: F.last(c, ignorenulls=True).over(_in_file("at"))
    parts = parts.select("file", "at", "value", begun("first").alias("first"), begun("next").alias("until")).where("at < until")
    pieces = F.array_sort(F.collect_list(F.struct("at", "value")))["value"]
    return _parsed(parts.groupBy("file", F.col("first").alias("at")).agg(F.array_join(pieces, MAGIC).alias("value")), of_payload)


def read_archives(spark: SparkSession, path: str, of_payload: Callable[[Column], Column] = lambda payload: payload) -> DataFrame:
    """(file, at, head, http, payload) for every record of the WARC files below ``path``.

    ``head`` and ``http`` hold header lines for :func:`field`.  ``of_payload``
    says what is wanted of the payload, a binary column; a digest or a length
    is moved between tasks in place of whole payloads.  A record that its file
    cuts off has a NULL payload.  What follows a record with a wrong length
    can't be reached and isn't returned.  Files may be compressed with gzip.
    """
    found = _located(_parsed(_cut(spark, path), of_payload)).where("at >= 0")
    found = found.withColumn("next", F.col("at") + len(MAGIC) + F.col("size") + len(BLANK_LINE))
    order = _in_file("at")
    found = found.withColumn("linked", F.coalesce(F.col("next") == F.lead("at").over(order), F.lit(False)))
    begins = ~F.lag("linked", 1, False).over(order)
    found = found.withColumn("begins", F.when(begins, F.col("at")))
    found = saved(found.withColumn("run", F.last("begins", ignorenulls=True).over(order)).drop("begins"))
    records = found.join(_reached(found), ["file", "run"]).where("at >= entry and size is not null")
    broken = saved(records.where("length < size").select("file", "at", "next"))
    columns = ["file", "at", "head", "http", "payload"]
    whole = records.where("length >= size").select(columns)
    return whole if broken.isEmpty() else whole.unionByName(_joined(spark, path, broken, of_payload).select(columns))
