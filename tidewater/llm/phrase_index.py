"""A positional inverted index over documents, and phrase search in it.

The index is split by documents: a row holds a block of whole documents with,
for each term, the sorted positions where it stands.  So a search needs no
shuffle, and no term is too frequent for one task.  Only terms that the test
texts contain are stored, as no other list could be asked for.

A phrase is found by starting from its rarest term's list and intersecting it
with the others, each shifted by the term's offset in the phrase.

The test texts stand in the memory of each task, so a large suite is searched
in parts of a fixed size, and the places found are united for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import arrays
from tidewater.llm.saved import saved

#: Bytes of text in a block of the index; the arrays that build a block take some 50 times as much memory.
BLOCK_BYTES = 1 << 20
#: Characters of test texts that are searched at once.
PART_CHARS = 4_000_000


class Phrases:
    """Windows of the test texts: term numbers, lengths and the texts they come from."""

    def __init__(self, ids: list, texts: pa.Array, width: int):
        terms, lengths, owners = [np.zeros((0, width), np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        for row, _, data, offsets in arrays.slices(texts):
            words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC)
            hashes = np.concatenate([words.hashes(), np.zeros(width, np.uint64)])
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                n = min(width, b - a)
                if n:
                    at = np.arange(a, b - n + 1)
                    terms.append(hashes[at[:, None] + np.arange(width)])
                    lengths.append(np.full(len(at), n))
                    owners.append(np.full(len(at), row + i))
        self.ids, self.width = ids, width
        self.lengths, self.owners = np.concatenate(lengths), np.concatenate(owners)
        self.used = np.arange(width) < self.lengths[:, None]
        raw = np.concatenate(terms)
        self.vocabulary = np.unique(raw[self.used])
        self.terms = np.where(self.used, np.searchsorted(self.vocabulary, raw), 0)


def phrases(tests: DataFrame, id_column: str = "item_id", text_column: str = "text", width: int = 10,
            part_chars: int = PART_CHARS) -> Iterator[Phrases]:
    """Read the test texts in parts: all runs of ``width`` words, or the whole text if it has fewer.

    A part has about ``part_chars`` characters, or a single longer text.  There
    is always at least one part; texts that are NULL are left out.
    """
    rows = tests.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    parts = max(1, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars))
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toPandas()
        yield Phrases([None if x is None or x != x else x for x in own["id"]], pa.array(own["text"], pa.string()), width)


def find_phrases(docs: DataFrame, tests: Iterable[Phrases], missing: int = 0, slop: int = 0) -> DataFrame:
    """Index ``docs`` (id, text) and search all parts of the test texts; the columns are those of :func:`search`.

    Documents are indexed for one part after the other.  Repeated rows stay;
    several documents may share an id, also NULL.
    """
    tests = iter(tests)
    first, second = next(tests), next(tests, None)
    if second is None:
        return search(saved(build_index(docs, first)), first, missing, slop)
    key = F.xxhash64("id", "text").alias("key")
    keyed = docs.select(key.alias("id"), "text")
    hits = sizes = None
    for part in chain([first, second], tests):
        found = saved(search(build_index(keyed, part), part, missing, slop).distinct())
        sizes = found.select(F.col("id").alias("key"), "n_words") if sizes is None else sizes
        own = found.where("n_hit > 0").select(F.col("id").alias("key"), "places", "items")
        hits = own if hits is None else saved(hits.unionByName(own).groupBy("key").agg(
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("places", "items")]))
    none = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    return docs.select("id", key).join(sizes, "key").join(hits, "key", "left").select(
        "id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_hit"), none("items", "string"),
        none("places", "int"))


def build_index(docs: DataFrame, wanted: Phrases) -> DataFrame:
    """One row for each block of ``docs`` (id, text): ids, word counts, and positions by term."""
    vocabulary = wanted.vocabulary

    def run(batches):
        for batch in batches:
            for row, end, data, offsets in arrays.slices(batch["text"], BLOCK_BYTES):
                words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC)
                hashes = words.hashes()
                if len(vocabulary):
                    term = np.searchsorted(vocabulary, hashes)
                    term[term == len(vocabulary)] = 0
                    position = np.flatnonzero(vocabulary[term] == hashes)
                    term = term[position]
                else:
                    term = position = np.zeros(0, np.int64)
                order = np.argsort(term, kind="stable")
                lists = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, end - row], pa.int32()), batch["id"].slice(row, end - row)),
                     pa.array([words.first.astype(np.uint32).tobytes()], pa.binary()),
                     pa.array([lists.astype(np.uint32).tobytes()], pa.binary()),
                     pa.array([position[order].astype(np.uint32).tobytes()], pa.binary())],
                    ["ids", "first", "lists", "positions"])

    return docs.mapInArrow(run, "ids array<bigint>, first binary, lists binary, positions binary")


def _occurrences(wanted: Phrases, lists: np.ndarray, positions: np.ndarray, missing: int, slop: int):
    """(phrase, start) wherever at most ``missing`` terms are not within ``slop`` of their place."""
    span = int(positions.max(initial=0)) + 2 * wanted.width + slop + 2
    keys = np.repeat(np.arange(len(lists) - 1), np.diff(lists)) * span + positions
    counts = np.where(wanted.used, np.diff(lists)[wanted.terms] if len(lists) > 1 else 0, np.iinfo(np.int64).max)
    alive = np.flatnonzero((counts == 0).sum(axis=1) <= np.minimum(missing, wanted.lengths - 1))
    rarest = np.argsort(counts[alive], axis=1, kind="stable")
    found = []
    for anchor in range(missing + 1):      # one of the missing + 1 rarest terms is in its place
        ok = anchor < wanted.lengths[alive]
        phrase, order = alive[ok], rarest[ok]
        offset = order[:, anchor]
        term = wanted.terms[phrase, offset]
        n = np.diff(lists)[term] if len(lists) > 1 else np.zeros(len(term), int)
        own = np.repeat(np.arange(len(phrase)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lists[:-1][term], n)
        start = positions[at] - offset[own]
        misses = np.zeros(len(own), int)
        for k in range(wanted.width):
            use = k < wanted.lengths[phrase[own]]
            place = order[own, k]
            want = wanted.terms[phrase[own], place] * span + np.maximum(start + place, 0)
            near = np.minimum(np.searchsorted(keys, want - slop), max(0, len(keys) - 1))
            hit = np.abs(keys[near] - want) <= slop if len(keys) else np.zeros(len(want), bool)
            misses += use & ~hit
            keep = misses <= missing
            own, start, misses = own[keep], start[keep], misses[keep]
        found.append(np.stack([phrase[own], start]))
    found = np.concatenate(found, axis=1)
    return np.unique(found, axis=1) if missing else found


def search(index: DataFrame, wanted: Phrases, missing: int = 0, slop: int = 0) -> DataFrame:
    """(id, n_words, n_hit, items, places) for each document of the index.

    ``n_hit`` counts the words inside any occurrence of a phrase, ``places`` are
    these words' numbers, and ``items`` the sorted distinct ids of the test
    texts that the phrases come from.  With
    ``missing`` and ``slop`` at 0 a phrase must occur word for word; otherwise
    up to ``missing`` words may be gone and the rest may be ``slop`` places off.
    """

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                first, lists, positions = (np.frombuffer(batch[c][row].as_py(), np.uint32).astype(np.int64)
                                           for c in ("first", "lists", "positions"))
                phrase, start = _occurrences(wanted, lists, positions, missing, slop)
                end = start + wanted.lengths[phrase]
                doc = np.searchsorted(first, np.maximum(start, 0), "right") - 1
                whole = (start >= 0) & (end <= first[np.minimum(doc + 1, len(first) - 1)])
                phrase, start, end, doc = phrase[whole], start[whole], end[whole], doc[whole]
                cover = np.zeros(first[-1] + 1, np.int64)
                np.add.at(cover, start, 1)
                np.add.at(cover, end, -1)
                hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
                of = np.searchsorted(hit, first)
                own = hit - np.repeat(first[:-1], np.diff(of))
                items = [[] for _ in range(len(first) - 1)]
                for d, owner in np.unique(np.stack([doc, wanted.owners[phrase]]), axis=1).T.tolist():
                    if wanted.ids[owner] is not None:
                        items[d].append(wanted.ids[owner])
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][row].values, pa.array(np.diff(first)), pa.array(np.diff(of)),
                     pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
                     pa.ListArray.from_arrays(pa.array(of, pa.int32()), pa.array(own, pa.int32()))],
                    ["id", "n_words", "n_hit", "items", "places"])

    return index.mapInArrow(run, "id bigint, n_words bigint, n_hit bigint, items array<string>, places array<int>")
