"""Archives, importance resampling and centroids against plain-Python versions; all rows are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from tidewater.llm import archives, importance, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: A page about archives: a whole record inside a payload, and one whose end coincides with the page's.
EMBEDDED = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello"


def pages():
    long = "<p>é</p>" * 200
    bodies = [None, "", "short", "short", long, long, long, long[:-1], EMBEDDED + "\r\n\r\n", "x" + EMBEDDED, EMBEDDED,
              f"a{EMBEDDED}\r\n\r\n{EMBEDDED}\r\n\r\nb" * 9, "WARC/1.", "WARC/1.1\r\n\r\n", "\r\n\r\n", "y" * 3_000_000,
              "WARC/1.0\r\nContent-Length: 99999999\r\n\r\n" + "z" * 2000]
    rng = random.Random(2)
    bodies += ["".join(rng.choices("ab \r\n", k=rng.randrange(3000))) + rng.choice(["", EMBEDDED]) for _ in range(80)]
    urls = [None, "http://a.example/ü?x=1", "http://b.example/\r\nContent-Length: 7", ""]
    return [(i, urls[i % 4], b) for i, b in enumerate(bodies)]


def expected_pages(rows):
    by_payload = defaultdict(list)
    for i, _, body in rows:
        by_payload[body or ""].append(i)
    for i, _, body in rows:
        data = (body or "").encode()
        stored = max(by_payload[body or ""]) if len(data) >= 1000 else i
        yield i, len(data), hashlib.sha1(data).hexdigest(), "response" if stored == i else "revisit", None if stored == i else stored


@pytest.mark.parametrize("part_of_file", ["128m", "50k"])
def test_archives_return_every_page(spark, folder, part_of_file):
    rows = pages()
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(3)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    root = folder(pages=table.withColumn("head", table["url"]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_of_file)
    try:
        found = Counter(tuple(r) for r in queries.archive_pages(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == Counter(expected_pages(rows))


def test_payloads_come_back_whole(spark, tmp_path):
    rows = [(i, u, b) for i, u, b in pages() if i not in (4, 5)]
    archives.write_archives(archives.with_revisits(spark.createDataFrame(rows, "id bigint, url string, payload string")), f"{tmp_path}/a")
    found = archives.read_archives(spark, f"{tmp_path}/a")
    got = {r["id"]: bytes(r["payload"]).decode() for r in found.select(
        archives.field(found["head"], "WARC-Record-ID").alias("id"), "payload").collect()}
    assert got == {f"<urn:page:{i}>": b or "" for i, _, b in rows}


def test_a_record_that_its_file_cuts_off(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    (tmp_path / "a.warc").write_bytes((record.format(3, "abc") + record.format(100, "cut")).encode())
    found = archives.read_archives(spark, str(tmp_path / "a.warc")).orderBy("at").collect()
    assert [None if r["payload"] is None else bytes(r["payload"]) for r in found] == [b"abc", None]


def test_missing_and_repeated_page_ids(spark, folder):
    body = "w" * 1000
    rows = [(None, "u", body), (3, "u", body), (3, "u", body), (1, None, body), (None, "u", "q" * 1000), (None, "u", "q" * 1000)]
    found = queries.archive_pages(spark, folder(pages=spark.createDataFrame(rows, "page_id bigint, url string, html string")))
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in found.collect()) == Counter(
        {(None, "revisit", 3): 1, (3, "response", None): 2, (1, "revisit", 3): 1, (None, "response", None): 2})


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_resampling(spark, docs, folder):
    rng = random.Random(4)
    words = [f"{rng.choice(['Ka', 'lö', 'MI', 'ß', '7'])}{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words[:40 + 20 * (i % 8)], k=rng.choice([5, 19, 20, 30, 200]))) for i in range(200)]
    texts += [None, "", "-- \x00 \n", "one", texts[0], "Long," * 4000]
    wanted = [" ".join(rng.choices(words[:60], k=50)) for _ in range(20)] + [None, ""]
    corpus, target = (Counter(crc32(f.encode()) % 10000 for t in ts for f in runs(t)[1]) for ts in (texts, wanted))
    s, t = corpus.total(), target.total()
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))
    scored = []
    for i, text in enumerate(texts):
        found, features = runs(text)
        weight = sum(gain(crc32(f.encode()) % 10000) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(found) >= 20))
    able = sorted((-r[3], r[0]) for r in scored if r[4])
    rank = {i: k + 1 for k, (_, i) in enumerate(able[:25 * len(able) // 100])}
    root = folder(documents=docs([(i, t, None, None) for i, t in enumerate(texts)]).selectExpr("*", "1 rank"),
                  benchmark=spark.createDataFrame(enumerate(wanted), "item_id bigint, text string"))
    found = queries.resample_documents(spark, root).collect()
    assert {tuple(r) for r in found} == {(*r[:4], rank.get(r[0])) for r in scored} and len(found) == len(texts)




@pytest.mark.parametrize("width", [1, 2, 4])
def test_runs_across_pieces_of_a_text(monkeypatch, width):
    text = "One two, three four five six seven eight nine ten"
    whole = Counter(h for _, found in importance.run_hashes(text.encode(), width) for h in found)
    monkeypatch.setattr(importance, "PIECE", 6)
    pieces = list(importance.run_hashes(text.encode(), width))
    assert len(pieces) > 4 and sum(n for n, _ in pieces) == 10
    assert Counter(h for _, found in pieces for h in found) == whole


def test_clusters(spark, folder):
    rng = random.Random(6)
    vectors = [[rng.choice([-1, 1]) * (i % 5) + rng.gauss(0, 0.3) for _ in range(64)] for i in range(150)]
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [float("-inf")] * 64]
    vectors += [vectors[0], vectors[0], [0.0] * 64]
    rows = list(enumerate(vectors + odd))
    kept = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(vectors)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:16]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        groups = defaultdict(list)
        for v in kept.values():
            groups[near(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if groups[k] else c for k, c in enumerate(centroids)]
    placed = {i: near(v) for i, v in kept.items()}
    inertia = Counter()
    for d, k in placed.values():
        inertia[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    root = folder(embeddings=spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 cluster"))
    found = queries.cluster_embeddings(spark, root).collect()
    assert {tuple(r) for r in found} == {(i, k, d, inertia[k], inertia.total(), digest[k]) for i, (d, k) in placed.items()}
    assert len(found) == len(kept)


def test_few_vectors_and_very_large_ones(spark):
    from tidewater.llm.centroids import clustered
    rows = [(None, [1.0, 2.0]), (5, [1e30, -1e30]), (5, [0.0, 0.0])]
    found = clustered(spark.createDataFrame(rows, "id bigint, vector array<float>"), size=2).collect()
    near = 32 ** 2 + 64 ** 2        # the vectors (64, 128) and (0, 0) share a centroid between them
    assert sorted((r["id"] or 0, r["distance"]) for r in found) == [(0, near), (5, 0), (5, near)]
    without = clustered(spark.createDataFrame(rows[:1], "id bigint, vector array<float>"), size=2).collect()
    assert [(r["id"], r["cluster"], r["distance"]) for r in without] == [(None, 0, 0)]


@pytest.mark.parametrize("job", ["archive_pages", "resample_documents", "cluster_embeddings"])
def test_empty_tables(spark, docs, folder, job):
    none = lambda kind: spark.createDataFrame([], kind)
    root = folder(documents=docs([]), benchmark=none("item_id string, text string"),
                  pages=none("page_id bigint, url string, html string"), embeddings=none("vec_id bigint, embedding array<float>"))
    assert getattr(queries, job)(spark, root).collect() == []
