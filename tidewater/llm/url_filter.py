"""Allow and block lists for URLs: a blocked Bloom filter before an exact join.

A list entry is a host with a path.  It covers the host, its subdomains and
every path that starts with its own; an empty path covers all, also URLs
without a path.  Each URL therefore asks for the entries
of all its host endings and of its path cut to the lengths that occur in the
list.  A Bloom filter passes the few questions that may have an answer, and a
hash join with the list settles them.

Entries of rank 0 are rules for URLs as they are written.  All others name
canonical URLs: user names, ports, escapes and detours in a path hide nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has a 64-bit block for every four entries, of which a key sets four bits; 2**18 blocks at most.
MOST_BLOCKS = 1 << 18

#: Hosts of made-up link farms, advertisers, casinos and adult sites, blocked unless a rule says otherwise.
SPAM_HOSTS = ("ads-track.example.com", "ads-track.example.net", "ads-track.example.org",
              "adult-x.example.com", "adult-x.example.net", "adult-x.example.org",
              "casino-win.example.com", "casino-win.example.net", "casino-win.example.org",
              "cheap-pills.example.com", "cheap-pills.example.net", "cheap-pills.example.org",
              "free-bets.example.com", "free-bets.example.net", "free-bets.example.org",
              "spam-farm.example.com", "spam-farm.example.net", "spam-farm.example.org")


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case."""
    rest = F.when(F.locate("://", url) > 0, F.substring_index(_after_scheme(url), "/", 1))
    return F.coalesce(_lower(F.substring_index(F.substring_index(rest, "?", 1), "#", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    rest = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    at = F.locate("/", rest)
    return F.coalesce(F.when((F.locate("://", url) > 0) & (at > 0), F.substring(rest, at, F.length(rest))), F.lit(""))


def canonical_host(host: Column) -> Column:
    """A lower-case host without user name, port and outer dots."""
    return F.btrim(F.regexp_replace(F.substring_index(host, "@", -1), F.lit(r":\d*$"), F.lit("")), F.lit("."))


def canonical_path(path: Column) -> Column:
    """The path with its escapes resolved once, and without empty, ``.`` and ``..`` steps; an empty one is ``/``."""
    whole = F.regexp_replace(F.replace(path, F.lit("+"), F.lit("%2B")), F.lit("%(?![0-9A-Fa-f]{2})"), F.lit("%25"))
    plain = F.when(F.locate("%", path) > 0, F.coalesce(F.try_url_decode(whole), path)).otherwise(path)
    steps = F.aggregate(
        F.split(plain, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step.isin("", "."), done).otherwise(F.concat(done, F.array(step))))
    direct = F.concat(F.lit("/"), F.array_join(steps, "/"),
                      F.when(F.regexp_like(plain, F.lit(r"/\.{0,2}$")) & (F.size(steps) > 0), F.lit("/")).otherwise(""))
    return F.when(F.regexp_like(plain, F.lit(r"//|/\.{1,2}(/|$)")), direct).when(plain == "", F.lit("/")).otherwise(plain)


def _after_scheme(url: Column) -> Column:
    return F.substring(url, F.locate("://", url) + 3, F.length(url))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _bits(key: Column) -> Column:
    """The four bits, at most, that a key's hash sets in its block."""
    out = None
    for k in range(4):
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"),
                              F.shiftrightunsigned(key, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
        out = bit if out is None else out.bitwiseOR(bit)
    return out


def _block(key: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(key, 24).bitwiseAND(F.lit(blocks - 1))


def _filter_words(keys: DataFrame, blocks: int) -> Column:
    """The filter as one constant array of ``blocks`` 64-bit words, bounded by ``MOST_BLOCKS``."""
    words = dict(keys.groupBy(_block(F.col("key"), blocks).alias("b")).agg(F.bit_or(_bits(F.col("key")))).collect())
    return F.split(F.lit(",".join(str(words.get(b, 0)) for b in range(blocks))), ",").cast("array<bigint>")


def judge_urls(pages: DataFrame, entries: DataFrame, url_column: str = "url") -> DataFrame:
    """Add host, path, entry, verdict and its kind for the longest list entry that covers each URL.

    ``entries`` has (host, path, verdict, rank); a path is empty or starts with a slash.
    Entries of rank 0 are compared with the host and path as written, those of
    other ranks, which should be canonical, with the canonical ones.
    Among the entries that cover a URL the one with the smallest rank wins, then
    the longest, then the one with the longest host.  Adds the struct ``listed``
    (host, path, verdict, rank), NULL if no entry covers the URL.  A URL that is
    NULL or has no ``://`` has an empty host and path and is not covered.
    Repeated rows stay.
    """
    entries = entries.select("host", "path", "verdict", "rank").withColumn("key", F.xxhash64("host", "path"))
    count = entries.count()
    lengths = [r[0] for r in entries.select(F.length("path")).distinct().collect()]   # as many as path lengths exist
    blocks = min(MOST_BLOCKS, 1 << max(0, (count // 4)).bit_length())
    pages = pages.withColumn("host", host_of(F.col(url_column))).withColumn("path", path_of(F.col(url_column)))
    form = lambda host, path, rules, lists: F.struct(host.alias("host"), path.alias("path"), F.lit(rules).alias("rules"),
                                                     F.lit(lists).alias("lists"))
    host, path, plain_host, plain_path = F.col("host"), F.col("path"), F.col("plain.host"), F.col("plain.path")
    forms = F.when((host == plain_host) & (path == plain_path), F.array(form(host, path, True, True))).otherwise(
        F.array(form(host, path, True, False), form(plain_host, plain_path, False, True)))
    asked = pages.select("host", "path").where("host != ''").distinct().withColumn(
        "plain", F.struct(canonical_host(host).alias("host"), canonical_path(path).alias("path")))
    labels = F.split("f.host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length("f.path") >= n, F.substring("f.path", 1, n)) for n in sorted(lengths)])
    asked = (asked.select("host", "path", F.explode(forms).alias("f"))
             .select("host", "path", "f.rules", "f.lists", F.explode(endings).alias("h"), starts.alias("starts"))
             .select("host", "path", "rules", "lists", "h", F.explode("starts").alias("p")).where("p is not null")
             .withColumn("key", F.xxhash64("h", "p")))
    word = F.get(_filter_words(entries, blocks), _block(F.col("key"), blocks).cast("int"))
    possible = asked.where(word.bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    listed = entries.select(F.col("host").alias("h"), F.col("path").alias("p"), "verdict", "rank")
    size = F.length("h") + F.length("p")
    fits = F.when(F.col("rank") == 0, F.col("rules")).otherwise(F.col("lists"))
    found = possible.join(listed, ["h", "p"]).where(fits).groupBy("host", "path").agg(
        F.min(F.struct("rank", (-size).alias("size"), (-F.length("h")).alias("host_size"), "h", "p", "verdict")).alias("w"))
    found = found.select("host", "path", F.struct(F.col("w.h").alias("host"), F.col("w.p").alias("path"),
                                                  F.col("w.verdict").alias("verdict"),
                                                  F.col("w.rank").alias("rank")).alias("listed"))
    return pages.join(found, ["host", "path"], "left")
