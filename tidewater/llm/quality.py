"""Quality rules for texts as a short-circuit cascade of column expressions.

A document is kept if it passes all rules, so the order of the rules changes
the work but not the result.  Each rule's cost and the share of documents that
it rejects are measured on a sample, and the rule that rejects most for its
cost runs first.  A later rule is evaluated only for what is left.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent short words of English, French, German and Spanish; prose has some of them.
COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "le", "la", "de", "et", "que", "un", "les",
                "der", "die", "und", "das", "ist", "nicht", "ein", "el", "los", "y", "en", "por", "con", "una")


def words_of(text: Column) -> Column:
    """All words of a text, which white space parts; none for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>"))


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.regexp_like(x, F.lit(WORD)))
    return F.coalesce(F.size(lines) - F.size(F.array_distinct(lines)), F.lit(0)).cast("bigint")


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words stand in a run of ``width`` words that occurs twice or more in the text.

    Most texts have no such run, which shows by a set of hashes.  For the rest,
    each run's hash is packed with its place into one number, in just as many
    bits as the places need, so that sorting plain numbers brings equal runs
    together; 52 bits of the hash remain in a text of a thousand words.
    """
    n = F.size(words)

    def covered(runs: Column) -> Column:
        bits = F.length(F.bin(F.size(runs)))
        packed = F.sort_array(F.transform(runs, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(
            i.cast("bigint"))))

        def count(ordered: Column) -> Column:
            high = lambda x: F.call_function("shiftrightunsigned", x, bits)
            twins = F.filter(ordered, lambda x, i: F.coalesce(high(x) == high(F.get(ordered, i - 1)), F.lit(False))
                             | F.coalesce(high(x) == high(F.get(ordered, i + 1)), F.lit(False)))
            places = F.sort_array(F.transform(twins, lambda x: x - F.call_function("shiftleft", high(x), bits)))
            start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
            return F.aggregate(places, start, lambda a, at: F.struct(
                (at + width).alias("end"), (a["n"] + at + width - F.greatest(at, a["end"])).alias("n")), lambda a: a["n"])

        return _once(packed, count)

    def runs_of(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return _once(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r))
                     .otherwise(F.lit(0).cast("bigint")))

    return F.when(n < width, F.lit(0).cast("bigint")).otherwise(
        _once(F.transform(words, lambda w: F.xxhash64(w)), runs_of))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the struct ``measures`` with the counts that rules compare, and ``words``.

    n_words, word_chars (characters in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines, n_repeat_words and n_lines.  All are 0 for NULL.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.withColumn("words", words_of(text))
    words = F.col("words")
    return docs.withColumn("measures", F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(F.split(text, "\n", -1)).cast("bigint").alias("n_lines")))


def prose_rules(text: Column, words: Column, measures: Column) -> dict[str, Column]:
    """Rules that reject what is hardly prose; each is true for a text to reject."""
    n = measures["n_words"]
    letters = F.size(F.filter(words, lambda w: F.regexp_like(w, F.lit(r"\p{L}"))))
    shouted = F.size(F.filter(words, lambda w: (F.length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w)))
    common = F.arrays_overlap(F.transform(words, F.lower), F.array(*map(F.lit, COMMON_WORDS)))
    return {
        "many symbols": measures["n_symbols"] * 10 > n,
        "repeated lines": measures["n_dup_lines"] * 10 > measures["n_lines"] * 3,
        "odd word length": ~(measures["word_chars"]).between(n * 2, n * 14),
        "few letters": letters * 10 < n * 7,
        "shouting": shouted * 2 > n,
        "no common word": (n >= 50) & ~common,
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejected documents for each second, measured on ``sample``, which should be stored.

    Times vary between runs, and so may the order; what the rules reject doesn't.
    """
    def seconds(condition: Column) -> tuple[float, int]:
        start = time.perf_counter()
        found = sample.where(condition).count()
        return time.perf_counter() - start, found

    seconds(F.lit(True))
    idle = seconds(F.lit(True))[0]
    gain = {}
    for name, rule in rules.items():
        cost, found = seconds(rule)
        gain[name] = found / max(cost - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """The name of the first rule, in ``order``, that rejects a document; NULL if all pass."""
    out = None
    for name in order:
        rejects = F.coalesce(rules[name], F.lit(False))
        out = F.when(rejects, F.lit(name)) if out is None else out.when(rejects, F.lit(name))
    return out
