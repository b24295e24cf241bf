"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (archives, centroids, importance, language, licenses, mixing, phrase_index, pseudonyms, quality,
                           sharding, token_counts, url_filter)
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.saved import saved
from tidewater.session import run_path
from tidewater.sources.tables import read_table

#: Session setting that holds the secret of the pseudonyms; the default serves trials only.
KEY_SETTING, TRIAL_KEY = "spark.tidewater.pseudonyms.key", "trial key, set your own"

#: Hosts with paths that are always allowed or blocked.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))

#: Session setting that names a Parquet table (host, path) of further blocked URLs.
BLOCKED_SETTING = "spark.tidewater.urls.blocked"

SHARDS = 24


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, names, notices and texts in every document, with the share of a notice or text that is there."""
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES | licenses.whole_texts(), names=licenses.NAMES)
    docs = read_table(spark, folder, "documents").select("doc_id", licenses.license_spans(F.col("text"), scanner).alias("found"))
    phrases, spans = F.col("found.phrases"), F.col("found.spans")
    names = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    return docs.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"), F.array_max(phrases["first"]).alias("last_word"),
        names(phrases["label"]).alias("base_labels"), names(phrases["label"], spans["label"]).alias("labels"),
        F.greatest(F.when(F.size(phrases) > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
                   F.coalesce(F.array_max(spans["covered"]), F.lit(0.0))).alias("score"),
        spans.alias("spans"))


def count_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under the 32k vocabulary in ``TOKENIZER_DIR``, or the given model file."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_counts.Vocabulary.from_sentencepiece(path)
    return read_table(spark, folder, "documents").select(
        "doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page: by the rules first, then by the lists of blocked URLs, else allow."""
    rows = [(h, p, v, 0) for h, p, v in URL_RULES] + [(h, "", "block", 1) for h in url_filter.SPAM_HOSTS]
    entries = F.explode(F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"),
                                           F.lit(r).alias("rank")) for h, p, v, r in rows])).alias("e")
    listed = spark.range(1).select(entries).select("e.*")
    more = spark.conf.get(BLOCKED_SETTING, None)
    if more:
        path = url_filter.canonical_path(F.col("path"))
        listed = listed.unionByName(spark.read.parquet(more).where("host is not null").select(
            url_filter.canonical_host(F.lower("host")).alias("host"), F.when(path != "/", path).otherwise("").alias("path"),
            F.lit("block").alias("verdict"), F.lit(1).alias("rank")))
    judged = url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), listed)
    rule = F.when(F.col("listed.rank") == 0, F.concat("listed.host", "listed.path"))
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce("listed.verdict", F.lit("allow")).alias("verdict"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sizes = saved(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                              mixing.chance(F.col("doc_id"), F.col("text")).alias("hash")))
    return mixing.mix(sizes, mixing.plan_mix(sizes, mixing.turning_weights(sizes))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def decontaminate(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a ten-word run of a benchmark item."""
    wanted = phrase_index.phrases(read_table(spark, folder, "benchmark"))
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = phrase_index.find_phrases(docs, wanted)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def pseudonymise(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        logging.getLogger(__name__).warning("%s is not set: anyone can turn these pseudonyms back", KEY_SETTING)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", pseudonyms.pseudonymised(F.col("text"), key).alias("new"))
    return docs.select("doc_id", "new.text", "new.n_replaced", "new.kinds")


def quality_verdicts(spark: SparkSession, folder: str, sample_rows: int = 1000) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = quality.prose_rules(F.col("text"), F.col("words"), F.col("measures"))
    order = quality.order_rules(saved(quality.measure(docs.limit(sample_rows))), rules)
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (m["n_repeat_words"] * 100 > m["n_words"] * 20)
    judged = quality.measure(docs).withColumn("base_failed", failed)
    reason = F.when(F.col("base_failed"), F.lit("base")).otherwise(quality.cascade(rules, order))
    return judged.withColumn("reason", reason).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"), "base_failed",
        F.col("reason").isNull().alias("kept"))


def _held_out(doc_id: str) -> Column:
    """A fixed quarter of all ids, kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language.train_on(docs.where(~_held_out("doc_id")), "doc_id", "text", "lang")
    found = docs.select("doc_id", _held_out("doc_id").alias("held_out"), language.identify(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.language").alias("lang_pred"),
                        F.col("l.confidence").alias("score"), F.col("l.rejected").alias("rejected"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there; shards have nearly equal sizes in bytes."""
    data = F.col("text").cast("binary")
    docs = saved(read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"), F.md5(data).alias("digest")))
    sharded = sharding.shard_of(docs, F.col("size"), F.col("digest"), F.col("doc_id"), SHARDS)
    placed = sharding.with_slots(sharded, "shard", F.struct("doc_id", "text_crc32"), ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one that stays."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and tell what each record holds.

    Long payloads are stored once; ``refers_to`` names the page that has them.
    """
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    path = run_path(spark, "archives")
    archives.write_archives(archives.with_revisits(pages), path)
    found = archives.read_archives(spark, path, lambda payload: F.struct(
        F.octet_length(payload).cast("bigint").alias("bytes"), F.sha1(payload).alias("digest")))
    named = lambda header: F.regexp_extract(archives.field(F.col("head"), header), r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    kind = archives.field(F.col("head"), "WARC-Type")
    revisit = kind == "revisit"      # such a record has the digest and the length of the payload in its headers only
    return found.select(
        named("WARC-Record-ID").alias("page_id"),
        F.when(revisit, archives.field(F.col("http"), "Content-Length").cast("bigint")).otherwise(F.col("payload.bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(archives.field(F.col("head"), "WARC-Payload-Digest"), ":", -1)).otherwise(
            F.col("payload.digest")).alias("payload_digest"),
        kind.alias("record_type"), named("WARC-Refers-To").alias("refers_to"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the longer documents, those whose words resemble the benchmark's most often."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = importance.resample(docs, read_table(spark, folder, "benchmark").select("text"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid, and how tight the clusters are."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return centroids.clustered(vectors).withColumnRenamed("id", "vec_id")
