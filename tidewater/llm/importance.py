"""Drawing documents that resemble a target collection, by importance resampling.

Texts are bags of hashed word runs.  A bucket of hashes that is more frequent
in the target than in the corpus has a positive gain; a document's weight is the
mean gain of its runs.  Weights with Gumbel noise added and sorted draw without
replacement, in proportion to the weights' exponentials.

Words are found on UTF-8 bytes: one table of 256 bytes lower-cases A-Z and blanks
what separates words, and a longer run's CRC-32 continues that of the run
without its last word.
"""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.saved import saved

#: Digits, a-z and all bytes of characters beyond ASCII stay, A-Z become a-z, the rest separates words.
PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: Long texts are split into words by so many bytes at a time.
PIECE = 1 << 20


def run_hashes(text: bytes, width: int):
    """Yield (number of words, CRC-32 of each run of 1 to ``width`` words), piece by piece."""
    text, at, before = text.translate(PLAIN), 0, []
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        words, old = before + text[at:end].split(), len(before)
        later = [b" " + w for w in words]
        hashes = list(map(crc32, words))
        found = hashes[old:]
        for more in range(1, width):
            hashes = list(map(crc32, later[more:], hashes))
            found += hashes[max(0, old - more):]        # runs that end in the earlier piece are counted already
        yield len(words) - old, found
        at, before = end, words[1 - width:] if width > 1 else []


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> Counter:
    """How many runs of all ``texts`` (one column) fall in each bucket."""

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in run_hashes(text.as_py() or b"", width):
                    counts.update([h % buckets for h in found])
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(counts.keys(), pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    counts = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
    return Counter(dict(counts.groupBy("bucket").agg(F.sum("n")).collect()))


def bucket_gains(corpus: Counter, target: Counter, buckets: int) -> np.ndarray:
    """1,000 times the logarithm of how much more frequent each bucket is in the target, with one run added to each."""
    of, to = float(corpus.total() + buckets), float(target.total() + buckets)
    ratios = ((target[b] + 1) * of / ((corpus[b] + 1) * to) for b in range(buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighed(text: Column, gains: np.ndarray, width: int) -> Column:
    """(n_words, n_features, weight) of a text; the weight is the mean gain of its runs, rounded down, 0 without any."""

    @F.arrow_udf("struct<n_words:bigint, n_features:bigint, weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = runs = total = 0
            for n, found in run_hashes(text.as_py() or b"", width):
                words, runs = words + n, runs + len(found)
                total += int(gains[np.array(found, np.int64) % len(gains)].sum())
            rows.append((words, runs, total // runs if runs else 0))
        columns = zip(*rows) if rows else [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def noise(key: Column, seed: int) -> Column:
    """1,000 times a Gumbel-distributed number that follows from the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def drawn(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` to (id, n_words, score, ...): 1, 2, 3 ... by falling score for the drawn share, else NULL.

    Scores are whole numbers from a range of some ten thousand, so their counts
    fit in the driver and say how many rows stand before each score.  Rows are
    sorted only among those of one score.
    """
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    counts = sorted(scored.where(able).groupBy("score").count().collect(), reverse=True)
    wanted, taken, before = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if taken < wanted:
            before.append((score, taken))
            taken += n
    if not before:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    near = able & (F.col("score") >= before[-1][0])
    first = scored.sparkSession.createDataFrame(before, "score bigint, _before bigint")
    own = Window.partitionBy("score").orderBy("id", "n_features", "n_words")
    top = scored.where(near).withColumn("_row", F.row_number().over(own)).join(F.broadcast(first), "score")
    top = top.withColumn("rank", F.col("_before") + F.col("_row")).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~F.coalesce(near, F.lit(False))).withColumn("rank", F.lit(None).cast("bigint"))
    return rest.unionByName(top.select(rest.columns))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             width: int = 2, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``least_words`` words or more, those like the target most often.

    ``docs`` has (id, text), ``target`` one column of texts.  Returns one row
    for each document: id, n_words, n_features (runs of 1 to ``width`` words),
    weight, score and rank (NULL if not drawn).  A NULL or blank text has no
    words and weight 0.  A document without an id has no score and is never
    drawn; an empty target makes all gains favour what is rare in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs.select("text"), width, buckets), bucket_counts(target, width, buckets), buckets)
    found = docs.select("id", weighed(F.col("text"), gains, width).alias("w")).select("id", "w.*")
    return drawn(saved(found.withColumn("score", F.col("weight") + noise(F.col("id"), seed))), percent, least_words)
