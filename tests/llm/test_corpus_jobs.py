"""The corpus jobs against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tidewater.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "ta", "ö", "zé"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [prose(rng, rng.choice([3, 12, 60, 150])) for _ in range(40)]
    out = [(i, t, "aa" if i % 2 else "bb", f"s{i % 4}") for i, t in enumerate(base)]
    for i in range(40, 70):           # variants with a few words changed
        words = base[i % 5 + 2].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "other"
        out.append((i, " ".join(words), None, "s0"))
    odd = [None, "", " \n\t ", "x", "Of\u00a0one", "a b\na b\na b", "the MIT License, the Apache license. " * 3,
           "GENERAL public\nlicense", "long" * 5000, "a b c d e " * 400, base[0], base[0]]
    out += [(100 + i, t, None, None if i % 2 else "s9") for i, t in enumerate(odd)]
    return out + [(None, "no id here", None, "s1"), (100, None, None, None)]


def result(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_near_duplicates(spark, docs, folder, rows):
    rows = [r for r in rows if r[0] is not None]
    sets = {}
    for i, text, *_ in rows:
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    found = queries.near_duplicate_groups(spark, folder(documents=docs(rows)))
    assert result(found, "doc_id", "n_shingles", "component_id", "kept") == Counter(
        (i, len(sets[i]), group[i], group[i] == i) for i, *_ in rows)


def test_many_variants_go_through_pivots(spark, docs, monkeypatch):
    from tidewater.llm import near_duplicates as module
    rng = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for i in range(90):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(120)] = f"v{rng.randrange(400)}"
        texts.append(words)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    group = list(range(90))
    for _ in range(90):
        before = list(group)
        for a in range(90):
            for b in range(90):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if before == group:
            break
    monkeypatch.setattr(module, "LONG_LIST", 4)
    monkeypatch.setattr(module, "PAIRS_FOR_EACH", 2)
    found = module.near_duplicates(docs([(i, " ".join(t), None, None) for i, t in enumerate(texts)]))
    assert {r["id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_shared_values_follow_the_threshold():
    from tidewater.llm.near_duplicates import shared_values
    assert [shared_values(p) for p in (100, 85, 80)] == [32, 14, 11]


def test_decontamination(spark, docs, folder, rows):
    tests = [(0, " ".join(rows[3][1].split()[:14])), (1, "Public License"), (2, None), (10, "!!"), (3, rows[2][1])]
    windows = {}
    for i, text in tests:
        words = PLAIN.findall(lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(i))
    want = Counter()
    for i, text, *_ in rows:
        words, hit, items = PLAIN.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= owners
        want[i, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()] += 1
    where = folder(documents=docs(rows), benchmark=spark.createDataFrame(tests, "item_id bigint, text string"))
    assert result(queries.decontaminate(spark, where), "doc_id", "n_words", "n_hit", "n_items", "items_sha256") == want


def test_a_large_benchmark_is_searched_in_parts(spark):
    from tidewater.llm.phrase_index import find_phrases, phrases
    rng = random.Random(8)
    items = [(f"i{i}", prose(rng, 14)) for i in range(12)] + [("short", "rare words"), (None, prose(rng, 12)), ("none", None)]
    texts = [f"{items[i][1]} x {items[i + 1][1]} {prose(rng, 5)}" for i in range(11)] + ["see rare words", "", None, items[13][1]]
    docs = spark.createDataFrame([(i // 2 if i % 5 else None, t) for i, t in enumerate(texts + texts[:3])], "id bigint, text string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    whole, parts = ([tuple(r) for r in find_phrases(docs, phrases(tests, part_chars=n)).collect()] for n in (10**6, 300))
    assert sorted(whole, key=repr) == sorted(parts, key=repr) and sum(r[2] > 0 for r in whole) > 10


def test_phrases_with_missing_words(spark):
    from tidewater.llm import phrase_index as index
    wanted = index.phrases(spark.createDataFrame([("a", "one two three four five six")], "item_id string, text string"), width=6)
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "x one two other four five six"),
                                  (3, "one two six"), (4, "one two three four and five six")], "id bigint, text string")
    near = index.find_phrases(docs, wanted, missing=1, slop=1)
    assert {r["id"] for r in near.where("size(items) > 0").collect()} == {1, 2, 4}


def test_quality(spark, docs, folder, rows):
    want = Counter()
    for i, text, *_ in rows:
        words = SPACED.findall(text or "")
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        hit = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        want[i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(hit)] += 1
    found = queries.quality_verdicts(spark, folder(documents=docs(rows)))
    assert result(found, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == want


def test_licenses(spark, docs, folder, rows):
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    want = Counter()
    for i, text, *_ in rows:
        words = PLAIN.findall(lower(text))
        at = [(k, name) for name, p in phrases.items() for k in range(len(words))
              if words[k:k + len(p.split())] == p.split()]
        want[i, len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None,
             ",".join(sorted({n for _, n in at}))] += 1
    found = queries.license_scan(spark, folder(documents=docs(rows)))
    assert result(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_licence_names_and_later_clauses(spark, docs, folder):
    texts = ["Licensed under CC BY-NC 4.0.", "The software is provided \"as is\", without warranty of any kind, express or "
             "implied, including but not limited to the warranties of merchantability", "cc all, by noon", "as is, of any kind"]
    found = queries.license_scan(spark, folder(documents=docs([(i, t, None, None) for i, t in enumerate(texts)])))
    got = {r["doc_id"]: (r["n_base"], r["labels"], r["score"]) for r in found.collect()}
    assert got[0] == (0, "name-cc-by-nc", 1.0) and got[2] == got[3] == (0, "", 0.0)
    assert "text-mit" in got[1][1].split(",") and got[1][2] > 0


def test_mix_comes_near_its_targets(spark, docs, folder, rows):
    found = queries.mix_sources(spark, folder(documents=docs([r for r in rows if r[0] not in (108, 109)]))).toPandas()
    assert (found["taken"] <= 3 * found["size"]).all()
    by_source = found.groupby(["source_size", "target"], as_index=False)["taken"].sum()
    assert abs(found.drop_duplicates("source_size")["target"].sum() - found["size"].sum()) < 1e-6 * found["size"].sum()
    assert (abs(by_source["taken"] - by_source["target"]) <= 80).all()


def test_shards_are_even_and_gapless(spark, docs, folder, rows):
    found = queries.shard_documents(spark, folder(documents=docs(rows))).toPandas()
    assert len(found) == len(rows)
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_shards_are_even_when_one_text_dominates(spark, docs, folder):
    from collections import defaultdict
    made = [{"doc_id": i, "text": "one text that most rows repeat " * 3} for i in range(2000)]
    made += [{"doc_id": 2000 + i, "text": f"text {i} " * 5} for i in range(300)]
    sizes = defaultdict(int)
    for r in queries.shard_documents(spark, folder(documents=docs(made))).collect():
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 24 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_best_fit():
    from tidewater.llm.sharding import pack
    rng = random.Random(1)
    sizes = {i: rng.randint(1, 60) for i in range(300)}
    room, want = [], {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0]))):
        fits = [r for r in room if r >= size]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - size)
        else:
            room.append(100 - size)
    placed = pack(sizes, 100)
    used = Counter()
    for key, shard in placed.items():
        used[shard] += sizes[key]
    assert sorted(100 - u for u in used.values()) == sorted(room)


def test_urls(spark, folder):
    urls = [None, "", "no scheme", "http://ORG/", "https://a.example.org/es/1?x=/fr/", "x://example.org/en/12#a",
            "http://b.com/fr/", "http://b.com/de", "http://com/de/x", "http://myorg/es/", "a://h?q://x", "http://org"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = queries.url_verdicts(spark, folder(pages=pages)).collect()
    rules = [None, None, None, "org/", "example.org/es/", "example.org/en/1", "com/fr/", None, "com/de/", None, None, None]
    assert {r["page_id"]: r["rule"] for r in found} == dict(enumerate(rules * 2))


def test_blocked_hosts_without_a_path(spark, folder):
    urls = ["http://spam-farm.example.com", "http://www.spam-farm.example.com?x=1", "http://spam-farm.example.com/a", "http://com"]
    where = folder(pages=spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"))
    found = queries.url_verdicts(spark, where).orderBy("page_id").collect()
    assert [(r["verdict"], r["rule"]) for r in found] == [("block", None)] * 3 + [("allow", None)]


def test_blocked_urls_can_grow(spark, folder, tmp_path):
    urls = ["http://m.casino-win.example.com/a", "http://adult-x.example.net/", "http://new.test/x/1", "http://new.test/y"]
    where = folder(pages=spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"))
    verdicts = lambda: [r["verdict"] for r in queries.url_verdicts(spark, where).orderBy("page_id").collect()]
    assert verdicts() == ["block", "block", "allow", "allow"]
    spark.createDataFrame([("New.test", "/x/"), (None, "/")], "host string, path string").write.parquet(f"{tmp_path}/blocked")
    spark.conf.set(queries.BLOCKED_SETTING, f"{tmp_path}/blocked")
    try:
        assert verdicts() == ["block", "block", "block", "allow"]
    finally:
        spark.conf.unset(queries.BLOCKED_SETTING)


def test_canonical_urls_are_blocked(spark, folder, tmp_path):
    hidden = ["http://spam-farm.example.com:80/", "http://spam-farm.example.com./a", "http://me:pw@spam-farm.example.com/",
              "http://new.test/%78/1", "http://new.test/a/../x/1", "http://new.test//x/./1", "http://new.test/%zz/../%78/"]
    clean = ["http://spam-farm.example.community/", "http://new.test/x", "http://new.test/x/../y", "http://spam-farm.example.com@ok.test/"]
    where = folder(pages=spark.createDataFrame(list(enumerate(hidden + clean)), "page_id bigint, url string"))
    spark.createDataFrame([("NEW.test:443", "/./x/")], "host string, path string").write.parquet(f"{tmp_path}/blocked")
    spark.conf.set(queries.BLOCKED_SETTING, f"{tmp_path}/blocked")
    try:
        found = queries.url_verdicts(spark, where).orderBy("page_id").collect()
    finally:
        spark.conf.unset(queries.BLOCKED_SETTING)
    assert [r["verdict"] for r in found] == ["block"] * len(hidden) + ["allow"] * len(clean)
    assert found[0]["host"] == "spam-farm.example.com:80" and found[4]["path"] == "/a/../x/1"     # as written


def test_token_counts_of_long_words(monkeypatch):
    from tidewater.llm import token_counts
    rng = random.Random(3)
    vocabulary = token_counts.Vocabulary.from_pieces({"".join(rng.choices("ab", k=k)).encode(): -rng.random() * 9
                                                      for k in (1, 2, 3, 5) for _ in range(6)})
    stem = "".join(rng.choices("abc", k=300)).encode()
    words = [stem, stem[:200], stem[:150] + b"ba" * 90, b"a" * 64, b"a" * 65, b"c" * 70, b"ab"]
    plain = token_counts._counts_by_level(words, vocabulary).tolist()
    monkeypatch.setattr(token_counts, "PLACES", 7)
    assert token_counts.word_counts(words, vocabulary).tolist() == plain
    assert token_counts.word_counts([], vocabulary).tolist() == []


def test_token_counts_equal_a_plain_search(spark):
    from tidewater.llm.token_counts import Vocabulary, word_counts
    rng = random.Random(2)
    pieces = {"".join(rng.choices("abcé", k=rng.randint(1, 4))).encode(): -rng.random() * 9 for _ in range(60)}
    words = sorted({"".join(rng.choices("abcdé", k=rng.randint(1, 14))).encode() for _ in range(200)})
    vocabulary = Vocabulary.from_pieces(pieces)

    def cut(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[end - 1][0] + vocabulary.byte_score, -best[end - 1][1] - 1)]
            options += [(best[k][0] + pieces[word[k:end]], -best[k][1] - 1) for k in range(end) if word[k:end] in pieces]
            score, n = max(options)
            best.append((score, -n))
        return best[-1][1]

    assert word_counts(words, vocabulary).tolist() == [cut(w) for w in words]


def test_pseudonyms_keep_format_and_turn_back():
    from tidewater.llm.pseudonyms import luhn_digit, pseudonym, replace_all
    key = b"k" * 32
    # values made up for the test
    values = {"card": "4539 1488 0343 6467", "date": "2021-02-28", "ip": "10.0.200.7", "email": "jo.doe7@mail.example.com",
              "phone": "+1 (017) 555-7713", "iban": "DE89370400440532013000", "secret": "ab" * 20}
    for kind, value in values.items():
        new = pseudonym(kind, value, key)
        assert new != value and pseudonym(kind, new, key, back=True) == value
        assert replace_all(f"see {value}, ok", lambda k, v: f"<{k}>")[0] == f"see <{kind}>, ok"
    digits = pseudonym("card", values["card"], key).replace(" ", "")
    assert luhn_digit(digits[:-1]) == digits[-1]
    assert pseudonym("card", "4539 1488 0343 6468", key) is None and pseudonym("ip", "300.1.1.1", key) is None


def test_pseudonyms_link_values_in_any_writing():
    from tidewater.llm.pseudonyms import pseudonym
    key = b"k" * 32
    # numbers and addresses made up for the test
    for writings in (["+1 017 555 7713", "+1 (017) 555-7713", "+10175557713"], ["+44 020 555 7713", "+440205557713"]):
        new = [pseudonym("phone", w, key) for w in writings]
        assert len({"".join(c for c in n if c.isdigit()) for n in new}) == 1 and new[0] != writings[0]
        assert [pseudonym("phone", n, key, back=True) for n in new] == writings
    new = [pseudonym("email", w, key) for w in ("Jo.Doe@Doe.example.com", "jo.doe@doe.example.com")]
    assert new[0].lower() == new[1] and "doe" not in new[1] and new[1].endswith(".com")
    assert pseudonym("email", new[0], key, back=True) == "Jo.Doe@Doe.example.com"


def test_pseudonyms_beside_short_neighbours():
    from tidewater.llm.pseudonyms import pseudonym, replace_all
    key = b"k" * 32
    # numbers and dates made up for the test
    card, iban = "4539 1488 0343 6467", "BE68539007547034"
    for text, value, kind in [(f"{card} 123", card, "card"), (f"{card} 12/27", card, "card"), (f"no 12 {card}", card, "card"),
                              (f"4111 {card}", card, "card"), ("4539148803436467 12", "4539148803436467", "card"),
                              (f"{iban} EUR", iban, "iban"), ("BE68 5390 0754 7034 EUR", "BE68 5390 0754 7034", "iban"),
                              ("on 12/31/1999.", "12/31/1999", "date")]:
        new, counts = replace_all(text, lambda k, v: pseudonym(k, v, key))
        assert counts == {kind: 1} and new == text.replace(value, pseudonym(kind, value, key)) != text
        assert replace_all(new, lambda k, v: pseudonym(k, v, key, back=True))[0] == text
    assert pseudonym("date", "13/31/1999", key) is None


def test_language_on_held_out_rows(spark, docs, folder):
    rng = random.Random(9)
    words = {"xx": ["shu", "wen", "tok", "lira"], "yy": ["bra", "gont", "épi", "zuf"]}
    made = [(i, " ".join("".join(rng.choices(words[k], k=2)) for _ in range(20)), k, "s")
            for i in range(120) for k in [rng.choice(["xx", "yy"])]]
    found = queries.identify_languages(spark, folder(documents=docs(made + [(900, None, None, "s"), (901, "12 !", None, "s")])))
    got = {r["doc_id"]: r for r in found.collect()}
    held = [(got[i]["lang_pred"], lang) for i, _, lang, _ in made if got[i]["held_out"]]
    assert held and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"


@pytest.mark.parametrize("job", ["near_duplicate_groups", "shard_documents", "mix_sources", "quality_verdicts",
                                 "license_scan", "identify_languages", "pseudonymise", "decontaminate"])
def test_empty_tables(spark, docs, folder, job):
    where = folder(documents=docs([]), benchmark=spark.createDataFrame([], "item_id bigint, text string"))
    assert getattr(queries, job)(spark, where).count() == 0
