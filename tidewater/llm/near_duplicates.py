"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles.  One hash orders all shingles, and
a document retains its ``K`` smallest values.  Inverted lists of the retained
values bring together documents that may be alike, the sketch of a pair's
union estimates its similarity, and the whole sets decide.

Three things keep the lists from growing into all pairs:

* Equal sets are one entry, so copies cost nothing.
* Linked documents share a number of their ``K`` retained values that follows
  from the threshold (see :func:`shared_at_least`), hence they also meet in a
  list if each document skips one fewer of its most frequent values.
* Components are wanted, not all links.  The members of a list are first compared
  with a central one, and after that only those of different components.

Members of a list are told apart by 512 bits for each set, in which every
differing shingle turns one bit over.  Sets that differ in more bits than a link
allows in shingles are never paired.

Lists of thousands come from templates with very many variants.  There each
member is compared with one member, the pivot, and any link between the others
must show in what its two documents have more, or less, than the pivot.  So the
differences become the next, shorter lists (:func:`_around_pivots`).
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import arrays
from tidewater.llm.components import components
from tidewater.llm.saved import saved

K = 32
#: Chance that a pair right at the threshold is missed, about one in 10**8.
MISSED = 1.1e-8
#: Comparing two members by their bits takes some 50 nanoseconds, so lists of up to this length are joined with themselves.
LONG_LIST = 3000
#: From this length on, a list's members are compared with a central one first.
CENTRED_LIST = 20
#: Lists of differences are joined up to this number of pairs for each of their entries.
PAIRS_FOR_EACH = 16
#: Bits for each set, and how many shingles are told apart by them; of larger sets a quarter, a sixteenth ... is taken.
BITS, SAMPLE = 512, 1024


def shared_values(percent: int, k: int = K) -> int:
    """How many of the ``k`` smallest values of a union are shared if its similarity is ``percent`` percent.

    Fewer are shared with a chance of ``MISSED`` at most: 14 of 32 at 85 percent, 11 at 80.
    """
    chance, fewer = percent / 100, 0.0
    for n in range(k + 1):
        fewer += comb(k, n) * chance ** n * (1 - chance) ** (k - n)
        if fewer > MISSED:
            return max(1, n)
    return k


def shared_at_least(size: int, percent: int, k: int = K) -> int:
    """How many retained values a document of ``size`` shingles has in common with any that it is linked to.

    Up to ``k`` shingles nearly all of both sets is retained, so the share that
    the threshold asks for is certain; beyond, it holds but for a chance of
    ``MISSED`` at the threshold and less above it.
    """
    return max(1, min(shared_values(percent, k), -(-percent * min(size, k) // 100)))


def shingle_sets(ids: pa.Array, texts: pa.Array, width: int):
    """Yield (id, sorted distinct 63-bit shingle hashes) for each row."""
    for row, end, data, offsets in arrays.slices(texts):
        words = arrays.find_words(data, offsets, arrays.NOT_SPACE)
        values, first = arrays.window_hashes(words, words.hashes(), width)
        values = (values >> np.uint64(1)).astype(np.int64)
        for i in range(end - row):
            found = np.sort(values[first[i]:first[i + 1]])
            if len(found) > 1:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
            yield ids[row + i], found


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def sample_level(size: float) -> int:
    """How often a set of ``size`` shingles is quartered for its bits."""
    level = 0
    while size > SAMPLE:
        size, level = size / 4, level + 1
    return level


def parity_bits(values: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of the sampled shingles falls on it.

    ``values`` are sorted hashes, so a sample is a prefix.  A set near the limit of
    its sample gets bits for the next one as well, as a larger partner uses that.
    """
    own, found = sample_level(len(values)), []
    for level in range(own, sample_level(2 * len(values)) + 1):
        part = values[:np.searchsorted(values, 1 << (63 - 2 * level))] if level else values
        found.append(np.packbits(np.bincount(part % BITS, minlength=BITS) % 2 == 1).view(np.int64))
    return np.concatenate(found)


def sketches(docs: DataFrame, width: int = 5, k: int = K) -> DataFrame:
    """(id, size, digest, sketch, bits) for each row of ``docs`` (id, text)."""

    def run(batches):
        for batch in batches:
            sizes, digests, kept, bits = [], [], [], []
            for _, values in shingle_sets(batch["id"], batch["text"], width):
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                kept.append(values[:k])
                bits.append(parity_bits(values))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(kept), _lists(bits)],
                ["id", "size", "digest", "sketch", "bits"])

    return docs.mapInArrow(run, "id bigint, size bigint, digest binary, sketch array<bigint>, bits array<bigint>")


def full_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """(id, members): the whole shingle set of each row of ``docs`` (id, text)."""

    def run(batches):
        for batch in batches:
            ids, sets, held = [], [], 0
            for i, values in shingle_sets(batch["id"], batch["text"], width):
                ids.append(i.as_py())
                sets.append(values)
                held += len(values)
                if held > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _lists(sets)], ["id", "members"])
                    ids, sets, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _lists(sets)], ["id", "members"])

    return docs.mapInArrow(run, "id bigint, members array<bigint>")


def _inverted_lists(entries: DataFrame, percent: int) -> DataFrame:
    """(key, id, size, weight): the lists of retained values in which linked entries are sure to meet."""
    need = F.greatest(F.lit(1), F.least(
        F.lit(shared_values(percent)), F.ceil(F.least("size", F.lit(K)) * percent / 100))).cast("int")
    postings = entries.select("id", "size", F.explode("sketch").alias("key"))
    frequent = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    return (postings.join(frequent, "key")
            .withColumn("rank", F.row_number().over(own.orderBy("n", "key")))
            .withColumn("common", F.count("*").over(own))
            .withColumn("weight", F.sum("n").over(own))
            .where(F.col("rank") <= F.col("common") - need + 1)
            .select("key", "id", "size", "weight"))


def _distinct_lists(lists: DataFrame) -> DataFrame:
    """One key for all lists that hold the same members; a changed word alters several shingles at once.

    ``lists`` has one row for each key with ``same``, a hash of its members.
    """
    others = [c for c in lists.columns if c not in ("key", "same")]
    return lists.groupBy("same", *others).agg(F.min("key").alias("key")).drop("same")


def _members(*columns: str) -> Column:
    """A hash of a list's members, whatever their order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("same")


def _differing(left: str, right: str) -> Column:
    """In how many bits two entries (level, bits) differ, on the sample that suits the larger one."""
    level, words = F.greatest(f"{left}.level", f"{right}.level"), BITS // 64
    word = lambda side, i: F.get(f"{side}.bits", (level - F.col(f"{side}.level")) * words + i)
    return sum((F.bit_count(word(left, i).bitwiseXOR(word(right, i))) for i in range(words)), F.lit(0))


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether two entries (size, level, bits) can be linked, as far as their sizes and bits tell.

    Two whole sets differ in at least as many shingles as bits.  For samples the
    bound lies so far above the expected number that it fails about once in 10**8.
    """
    of = lambda name: (F.col(f"{left}.{name}"), F.col(f"{right}.{name}"))
    level = F.greatest(*of("level"))
    sampled = sum(of("size")) * ((100 - percent) / (100 + percent)) * F.pow(F.lit(0.25), level)
    differing = _differing(left, right)
    return (F.least(*of("size")) * 100 >= F.greatest(*of("size")) * percent) & F.when(
        level == 0, differing * (100 + percent) <= sum(of("size")) * (100 - percent)).otherwise(
        differing <= sampled + 6.5 * F.sqrt(sampled) + 6)


def _with_components(table: DataFrame, links: DataFrame, **nodes: str) -> DataFrame:
    """For each ``name=node``, add the component of the node column as ``name``; without links that is the node itself."""
    known = components(links)
    for name, node in nodes.items():
        own = known.select(F.col("node").alias(node), F.col("component").alias("_c"))
        table = table.join(own, node, "left").withColumn(name, F.coalesce("_c", node)).drop("_c")
    return table


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each entry, the pair (a, b) with the fewest differing bits; ties to the smaller partner."""
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other"), "gap"),
                                          F.struct(F.col("b").alias("id"), F.col("a").alias("other"), "gap"))).alias("e")).select("e.*")
    best = ends.groupBy("id").agg(F.min(F.struct("gap", "other")).alias("m"))
    return best.select(F.least("id", "m.other").alias("a"), F.greatest("id", "m.other").alias("b")).distinct()


def _pairs(left: DataFrame, right: DataFrame, percent: int, ordered: bool) -> DataFrame:
    """Pairs (a, b), a < b, of entries that share a list and whose sizes allow a link.

    ``ordered`` says that both sides hold the same entries, so that one order is
    enough.  ``apart``, if there, counts the differences from a common pivot: two
    documents differ at least by the difference of these.  Such pairs keep the pivot.
    """
    with_pivot = "apart" in left.columns
    left, right = left.alias("l"), right.alias("r")
    fits = F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * percent
    if with_pivot:
        fits = fits & (F.col("l.pivot") == F.col("r.pivot")) & (F.abs(F.col("l.apart") - F.col("r.apart")) * (100 + percent)
                       <= (F.col("l.size") + F.col("r.size")) * (100 - percent))
    order = F.col("l.id") < F.col("r.id") if ordered else F.col("l.id") != F.col("r.id")
    return left.join(right, (F.col("l.key") == F.col("r.key")) & order & fits).select(
        F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"), *(["l.pivot"] if with_pivot else []))


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both ends of each pair as x and y."""
    return (pairs.join(table.select(F.col("id").alias("a"), F.col(column).alias("x")), "a")
            .join(table.select(F.col("id").alias("b"), F.col(column).alias("y")), "b"))


def _likely(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose similarity, estimated from the sketch of their union, can reach the threshold."""
    union = F.slice(F.array_sort(F.array_union("x", "y")), 1, K)
    # the upper half of a value is enough for an estimate, keeps the order and halves what is moved
    upper = entries.select("id", F.transform("sketch", lambda v: F.shiftright(v, 32).cast("int")).alias("upper"))
    found = _with_both(pairs, upper, "upper").select(
        *pairs.columns, F.size(F.array_intersect(F.array_intersect("x", "y"), union)).alias("shared"),
        F.size(union).alias("of"))
    whole = F.ceil(F.col("of") * percent / 100)
    return found.where(F.col("shared") >= F.when(F.col("of") < K, whole).otherwise(F.lit(shared_values(percent)))).select(pairs.columns)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose whole sets reach the threshold."""
    both = F.size(F.array_intersect("x", "y"))
    return _with_both(pairs, sets, "members").where(
        both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b")


def _linked_near_pivot(pairs: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """As :func:`_linked`, for pairs (a, b, pivot) whose differences from the pivot are known.

    What only one of two sets differs in from the pivot is what they differ in
    from each other, so the short lists of differences decide as the sets would.
    """
    def end(name: str, values: str) -> DataFrame:
        return compared.select("pivot", F.col("id").alias(name), F.col("members").alias("size_" + name),
                               F.col("differences").alias(values))

    both = pairs.join(end("a", "x"), ["pivot", "a"]).join(end("b", "y"), ["pivot", "b"])
    apart = F.size("x") + F.size("y") - 2 * F.size(F.array_intersect("x", "y"))
    total = F.col("size_a") + F.col("size_b")
    return both.where((total - apart) * 100 >= (total + apart) * percent).select("a", "b")


def _around_pivots(lists: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links to the pivots of ``lists``, the lists in which the other links must show, and all differences.

    A member with A shingles more and R fewer than the pivot differs from it in
    A + R places.  If x is linked to y but not to the pivot, they have over
    (percent A + 100 R) / (100 + percent) of the differences of y in common.  So y can leave out that many of its most
    frequent differences and still meet x, which leaves the rare ones.  This
    holds for both if neither is linked to the pivot; otherwise x shows all,
    unless it is too far from the pivot to be linked to what is near it.
    """
    pivots = lists.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("top")).select(
        "key", F.col("top.id").alias("pivot"))
    members = lists.join(pivots, "key").where("id != pivot").select("pivot", "id", "size", "weight").distinct()
    more, fewer = F.col("more"), F.col("fewer")
    extra, missing = F.array_except("x", "p"), F.array_except("p", "x")
    compared = saved(
        members.join(sets.select("id", F.col("members").alias("x")), "id")
        .join(sets.select(F.col("id").alias("pivot"), F.col("members").alias("p")), "pivot")
        .select("pivot", "id", "size", "weight", F.size("p").alias("of"),
                F.size("x").alias("members"), F.size(extra).alias("more"), F.size(missing).alias("fewer"),
                F.concat(extra, F.transform(missing, lambda v: -v - 1)).alias("differences"))
        .withColumn("linked", (F.col("of") - fewer) * 100 >= (F.col("of") + more) * percent)
        .withColumn("rare", more + fewer - F.floor((more * percent + fewer * 100) / (100 + percent))))
    links = compared.where("linked").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    # y has at most size * 100 / percent shingles, and differs from the pivot as little as a link allows
    reach = (more + fewer) * (100 + percent) <= (100 - percent) * (F.col("size") * (1 + 200 / percent) + F.col("of"))
    flags = compared.select("pivot", "id", "size", "weight", "linked", "rare", (more + fewer).alias("apart"),
                            (~F.col("linked") & reach).alias("reach"))
    shown = compared.select("pivot", "id", F.explode("differences").alias("v"))
    shown = shown.select(F.xxhash64("pivot", "v").alias("key"), "pivot", "id")
    often = shown.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("pivot", "id")
    alone = F.col("apart") - F.count("*").over(own)     # differences that no other member shows come first
    ranked = (shown.join(often, "key").join(flags, ["pivot", "id"])
              .withColumn("first", F.row_number().over(own.orderBy("n", "key")) + alone <= F.col("rare"))
              .where("first or reach"))
    near, far, first = F.count_if("linked"), F.count_if("reach"), F.count_if(~F.col("linked") & F.col("first"))
    use = ranked.groupBy("key").agg(
        (near > 0).alias("near"), (near * far + first * (first - 1) / 2).alias("pairs"),
        F.count("*").alias("length"), _members("pivot", "id", "first")).where("pairs > 0")
    rest = ranked.select("key", "pivot", "id", "size", "weight", "linked", "first", "apart", "reach").join(
        _distinct_lists(use), "key").where("near or first")
    return links, rest.withColumn("long", F.col("pairs") > F.col("length") * PAIRS_FOR_EACH), compared


def near_duplicate_links(docs: DataFrame, sketched: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Links (a, b) that connect all near duplicates among the distinct shingle sets.

    ``docs`` has (id, text), ``sketched`` comes from :func:`sketches`.  Every
    returned pair reaches the threshold on its whole sets.  Pairs that other
    links connect already may be absent, so the links give the right components
    but are not all links.
    """
    entries = saved(sketched.where("size > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "sketch", "bits")]))
    lists = saved(_inverted_lists(entries, percent))
    lengths = lists.groupBy("key").agg(F.count("*").alias("length"), _members("id")).where("length > 1")
    lists = saved(lists.join(_distinct_lists(lengths), "key"))
    sets = saved(full_sets(docs.join(lists.select("id").distinct(), "id", "left_semi"), width).dropDuplicates(["id"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return saved(_linked(_likely(pairs.select("a", "b"), entries, percent), sets, percent))

    level = F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / SAMPLE) / 2)).cast("int")
    own = Window.partitionBy("id").orderBy("length", "key").rowsBetween(Window.unboundedPreceding, -1)
    short = lists.where(F.col("length") <= LONG_LIST).withColumn("earlier", F.collect_list("key").over(own)).join(
        entries.select("id", "bits"), "id").withColumn("level", level)
    pair = [F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"), _differing("l", "r").alias("gap")]
    same_list = F.col("l.key") == F.col("r.key")

    centres = short.where(F.col("length") > CENTRED_LIST).groupBy("key").agg(
        F.max(F.struct("weight", "id", "size", "level", "bits")).alias("top")).select("key", "top.*")
    links = confirmed(_nearest(centres.alias("l").join(
        short.alias("r"), same_list & (F.col("l.id") != F.col("r.id")) & _alike("l", "r", percent)).select(*pair)))
    # lists have a bounded length here, so they are dealt once for both sides; a pair is taken from the first list it shares
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))      # few bytes, but much to compare
    short = saved(_with_components(short, links, component="id")).repartition(tasks, "key")
    pairs = saved(short.alias("l").join(short.alias("r"), same_list & (F.col("l.id") < F.col("r.id")) & (
        F.col("l.component") != F.col("r.component")) & _alike("l", "r", percent) & ~F.arrays_overlap(
        "l.earlier", "r.earlier")).select(*pair))
    links = links.unionByName(confirmed(_nearest(pairs)))
    links = links.unionByName(confirmed(_with_components(pairs, links, of_a="a", of_b="b").where("of_a != of_b")))

    long_lists = saved(lists.where(F.col("length") > LONG_LIST).drop("length"))
    while not long_lists.isEmpty():
        placed = _with_components(long_lists, links, component="id")
        mixed = placed.groupBy("key").agg(F.min("component").alias("m"), F.max("component").alias("n")).where("m != n")
        found, rest, compared = _around_pivots(long_lists.join(mixed, "key", "left_semi"), sets, percent)
        rest = saved(rest)
        now = rest.where("not long")
        first = now.where("first and not linked")
        near = _pairs(first, first, percent, True).unionByName(_pairs(now.where("linked"), now.where("reach"), percent, False))
        near = near.groupBy("a", "b").agg(F.min("pivot").alias("pivot"))
        links = saved(links.unionByName(found).unionByName(_linked_near_pivot(_likely(near, entries, percent), compared, percent)))
        # a list of differences lacks its pivot, so lists get shorter each time
        long_lists = saved(rest.where("long").select("key", "id", "size", "weight"))
    return links


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 85, width: int = 5) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked if their sets of distinct ``width``-word shingles
    overlap by at least ``percent`` percent of the union (words end at white
    space, A-Z count as a-z; a text with fewer words is one shingle).  Returns
    one row for each input row: id, n_shingles, component_id (the smallest id
    that can be reached over links) and kept (true where it is the row's own).

    A NULL or blank text has no shingles and no links.  A row without an id is
    linked with nothing and kept, its component is NULL.  Rows that repeat an
    id with another text are linked as one document.  Other columns of ``docs``
    are not read.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sketched = saved(sketches(docs, width))
    links = near_duplicate_links(docs, sketched, percent, width)
    same = sketched.where("size > 0 and id is not null")
    first = same.groupBy("digest").agg(F.min("id").alias("first"))
    copies = same.join(first, "digest").where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    group = components(links.unionByName(copies))
    return (sketched.join(group, sketched["id"] == group["node"], "left")
            .select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
