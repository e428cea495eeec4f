"""Corpus operators against brute force on small invented rows, odd ones included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from keelson.llm import (decontaminate, language, mixture, neighbours, quality, repeats, shards, simhash,
                         tokens, urls)

DOCS = "doc_id long, text string, lang string, source string, size string, row string"


def _docs(spark, texts, langs=("en",), sources=("a", "b", None)):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], sources[i % len(sources)], "x", "y")
                                  for i, t in enumerate(texts)], DOCS)


def _words(seed, n, vocabulary=400):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def texts():
    base = [_words(i, 60) for i in range(12)]
    odd = [None, "", " \t\n", "!?", "Ünï çødé 漢字 text", "one", "a " * 3000]
    return base + [base[0], base[0], base[1] + " tail", base[2].replace("w1", "w2"), base[3][40:] + base[4]] + odd


def test_fingerprints_and_groups(spark, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(expected):
            for j, b in enumerate(expected):
                if (a ^ b).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    got = sorted(tuple(r) for r in simhash.near_duplicate_groups(_docs(spark, texts)).collect())
    assert got == [(i, f"{h:016x}", root[i]) for i, h in enumerate(expected)]
    kept = simhash.drop_near_duplicates(_docs(spark, texts))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root))
    assert simhash.near_duplicate_groups(_docs(spark, texts).limit(0)).count() == 0


def test_one_doc_id_in_several_groups(spark):
    a, b, c = (_words(i, 60) for i in range(3))
    rows = [(1, a), (1, b), (2, a), (3, b), (3, b), (0, c), (3, c), (4, None), (4, None), (None, a)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in kept) == Counter([(1, a), (1, b), (0, c), (4, None), (None, a)])


@pytest.mark.parametrize("part_rows", [7, 4096])
def test_close_pairs_connect_what_is_close(spark, part_rows):
    random = np.random.default_rng(5)
    values = {int(x) for x in random.integers(-2**63, 2**63 - 1, 60)}
    for x in list(values)[:20]:
        values |= {int(np.int64(x) ^ np.int64(1 << int(b))) for b in random.integers(0, 62, 5)}
    values = sorted(values)
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2, part_rows).collect()

    def groups(pairs):
        root = {v: v for v in values}
        for _ in range(12):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    mask = (1 << 64) - 1
    assert groups(links) == groups([(a, b) for a in values for b in values if ((a ^ b) & mask).bit_count() <= 2])


def test_repeated_passages(spark, texts):
    length = 40
    bodies = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    expected = []
    for body in bodies:
        gone = {j for i in range(len(body) - length + 1) if count[body[i:i + length]] > 1 for j in range(i, i + length)}
        expected.append(bytes(c for j, c in enumerate(body) if j not in gone))
    for crowd in (2, 50_000):  # with a low limit, crowded anchors take the other way
        got = {r["doc_id"]: r for r in repeats.cut_repeats(_docs(spark, texts), length, crowd).collect()}
        assert [bytes(got[i]["kept"]) for i in range(len(texts))] == expected
        assert [got[i]["n_bytes"] for i in range(len(texts))] == [len(b) for b in bodies]
    assert repeats.cut_repeats(_docs(spark, texts).limit(0), length).count() == 0


def test_benchmark_passages(spark, texts):
    items = [(1, _words(0, 60)[30:160]), (2, "one"), (3, None), (4, "never there at all"), (None, "text"), (1, "漢字")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {(i, tuple(w[k:k + 10])) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))}
    for limit in (1, 1 << 20):  # in many passes, and in one
        for row in decontaminate.mark_benchmark_passages(_docs(spark, texts), benchmark, 10, limit).collect():
            own, found, hit = words(row["text"]), set(), set()
            for item, window in windows:
                for k in range(len(own)):
                    if tuple(own[k:k + len(window)]) == window:
                        found.add(item)
                        hit |= set(range(k, k + len(window)))
            spans = row["passages"]["spans"]
            assert {x for s in spans for x in range(s["start"], s["end"])} == hit
            assert set(row["passages"]["items"]) == {str(i) for i in found - {None}}
            assert row["passages"]["n_words"] == len(own)
        if limit == 1:
            continue
        assert decontaminate.drop_contaminated(_docs(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_a_large_benchmark_leaves_one_search_in_the_plan(spark, texts):
    benchmark = spark.createDataFrame([(i, _words(i, 60)) for i in range(4)], "item_id long, text string")
    marked = decontaminate.mark_benchmark_passages(_docs(spark, texts), benchmark, 10, 300)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {i for r in marked.collect() for i in r["passages"]["items"]} == {"0", "1", "2", "3"}


def test_nearest_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(300, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300 + i, x[5].tolist()) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [1.0] * 5 + [None]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 7, shard_rows=50, sample=90)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got.collect()}
    points = np.array([v for _, v in rows])
    for q in range(0, 330, 20):
        scores = (points * points[q]).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:7]
        assert [found[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def _nearest(rows, query, k):
    """Ids of the k rows of largest inner product with another id than the query's."""
    scores = sorted((-float(np.dot(v, query[1])), i) for i, v in rows if i != query[0])
    return [i for _, i in scores[:k]]


def test_neighbours_with_repeated_ids(spark):
    random = np.random.default_rng(4)
    rows = [(i, random.normal(size=3).round(2).tolist()) for i in range(40)]
    rows += [(0, [9.0, 9.0, 9.0]), (0, [9.0, 9.0, 8.0])] + [(20, rows[20][1])] * 3 + [(50 + i, rows[20][1]) for i in range(9)] + [(7, [5.0, 5.0, 5.0])] * 4
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [rows[0], rows[20], rows[5]]
    for k in (3, 5, 60):
        got = neighbours.nearest_neighbours(vectors, spark.createDataFrame(asked, vectors.schema), k, shard_rows=15, sample=20).collect()
        for query in asked:
            own = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == query[0])
            assert [i for _, i in own] == _nearest(rows, query, k)


def test_shards_are_skipped_and_recall_stays_high(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(12, 16)) * 4
    rows = [(i, (centres[i % 12] + random.normal(size=16)).tolist()) for i in range(2400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 40 = 0")
    exact = {q: set(_nearest(rows, rows[q], 10)) for q in range(0, 2400, 40)}
    for factor, least in ((1.0, 1.0), (1.5, 0.9)):
        got = neighbours.nearest_neighbours(vectors, asked, 10, factor, shard_rows=100, sample=400).collect()
        assert sum(r["vec_id"] in exact[r["query_id"]] for r in got) >= least * 10 * len(exact)
    points = np.array([v for _, v in rows])
    pivots = neighbours.Pivots(np.arange(400), points[:400], 24, float(np.sqrt((points ** 2).sum(axis=1).max())))
    nearest, far = pivots.place(points)
    radius = np.array([far[nearest == p].max(initial=-np.inf) for p in range(24)])
    reached = [len(near) for _, near in pivots.reach(np.arange(0, 2400, 40), points[::40], 10, radius)]
    assert np.mean(reached) < 8  # of 24


def test_repeated_queries_are_answered_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 10)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([rows[0], rows[0], (2, [1.0, 0.0]), (2, [-1.0, 0.0])], vectors.schema)
    got = sorted(tuple(r)[:3] for r in neighbours.nearest_neighbours(vectors, asked, 3, shard_rows=4).collect())
    assert got == [(1, 1, 9), (1, 2, 8), (1, 3, 7), (2, 1, 1), (2, 1, 9), (2, 2, 3), (2, 2, 8), (2, 3, 4), (2, 3, 7)]


def test_shards_are_whole_and_even(spark, texts):
    many = texts + [_words(i, 30) for i in range(400)] + ["copied text"] * 150
    rows = shards.shard_documents(_docs(spark, many), 5, rows_per_task=60).collect()
    assert len(rows) == len(many)
    for shard in range(5):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    sizes = Counter()
    for r in rows:
        body = None if many[r["doc_id"]] is None else many[r["doc_id"]].encode()
        assert r["size"] == len(body or b"") + 16 and r["text_crc32"] == (None if body is None else zlib.crc32(body))
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert shards.shard_documents(_docs(spark, texts).limit(0), 5).count() == 0


def test_mixture_meets_targets(spark):
    texts = [_words(i, 5 + i % 40) for i in range(900)] + [None, "", _words(1, 4000)]
    docs = _docs(spark, texts, sources=("a", "a", "a", "b", "c", None))
    rows = mixture.mix_sources(docs, (1, 2, 3), rows_per_task=100).collect()
    again = {tuple(r) for r in mixture.mix_sources(docs.repartition(7), (1, 2, 3), rows_per_task=100).collect()}
    assert again == {tuple(r) for r in rows} and len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    own = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in own.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for s, t in own.values()) and all(0 <= r["copies"] <= 3 for r in rows)
    for source, (_, target) in own.items():
        taken = sum(r["size"] * r["copies"] for r in rows if r["source"] == source)
        assert abs(taken - target) < 0.01 * total
    assert mixture.take_mixture(docs, (1, 2, 3)).count() == sum(r["copies"] for r in mixture.mix_sources(docs, (1, 2, 3)).collect())
    assert mixture.mix_sources(docs.limit(0), (1, 2)).count() == 0


def test_token_counts(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for pieces in (tokens.read_vocabulary(path), [b" a", b" ab", b"bc", b"abcd", b" abcde", b"c", b"d", b" w1", b"1", b"w"]):
        known = set(pieces)

        def greedy(word):
            rest, n = b" " + word, 0
            while rest:
                fit = next((k for k in range(min(len(rest), 60), 0, -1) if rest[:k] in known), 0)
                if not fit:
                    return 1
                rest, n = rest[fit:], n + 1
            return n

        rows = tokens.count_tokens(_docs(spark, texts + ["abcd abcdx abc abbc"]), pieces).collect()
        assert [r["n_tokens"] for r in rows] == [sum(map(greedy, (r["text"] or "").encode().split())) for r in rows]


def test_url_verdicts(spark):
    rules = [urls.site_rule("com/", True), urls.site_rule("example.com/en/", False), urls.site_rule("www.example.com/en/", True)]
    cases = {"http://WWW.Example.com/en/1?x": ("www.example.com/en/", "allow"), "https://a.example.com/en/": ("example.com/en/", "block"),
             "http://x.com": (None, "allow"), "http://notexample.com/en/": ("com/", "allow"), "http://x.org/en/": (None, "allow"),
             "http://casino.x.org/": (None, "block"), "example.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, verdict string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules, urls.junk_rules()).collect()}
    assert got == cases


@pytest.mark.parametrize("pattern, tokens", [
    (r"^[^/]*\bcasinos?\b", set()), (r"^[^/]*\bcasino\b", {"casino"}), (r"/wp-login\.php$", {"wp", "login", "php"}), (r"a|/b/", set()),
    (r"/x(?:/y/)?/z/", {"z"}), (r"/ab+/", set()), (r"/ab{2}c/", set()), (r"/[abc]d/e[/]", set()), (r"/Ab\d/CD/", {"cd"}), (r"(?x) /a b/", set()),
    (r"/en[/]fr/.*/de/", {"de"}), (r"\.org/", set()), ("", set()), (r"/é/ü1/", {"1"})])
def test_literal_tokens(pattern, tokens):
    assert urls.literal_tokens(pattern) - {"org"} == tokens


def test_thousands_of_rules_equal_running_each_on_every_address(spark):
    random = np.random.default_rng(8)
    word = lambda: "".join(random.choice(list("abc1"), random.integers(1, 4)))
    forms = [lambda: rf"^[^/]*\b{word()}\b", lambda: rf"/{word()}/{word()}", lambda: rf"\.{word()}/.*{word()}$", lambda: rf"/{word()}(?:/|$)",
             lambda: rf"{word()}{word()}{word()}", lambda: rf"/{word()}[0-9]?\.html", lambda: rf"/{word()}/|-{word()}-"]
    others = [urls.Rule(f"{i} {p}", bool(i % 3 == 0), p) for i in range(3000) for p in [forms[i % len(forms)]()]]
    sites = [urls.site_rule(f"{word()}.{word()}/{word()}{'/' * (i % 2)}", bool(i % 2)) for i in range(500)] + [urls.site_rule(word(), False)]
    address = lambda: f"http{'s' * int(random.integers(2))}://{word()}.{word()}-{word()}.{word()}{random.choice(['', '/'])}"
    rows = [address() + random.choice(["", f"{word()}/{word().upper()}/{word()}.html", f"/{word()}/?q=/{word()}/"]) for _ in range(150)] + [None, "", "a/b"]
    pages = spark.createDataFrame([(u, "mine", "page") for u in rows], "url string, HOST string, page string")
    for row in urls.judge_urls(pages, sites, others).collect():
        after = (row["url"] or "").split("://", 1)[1:] or [""]
        host, path = re.match(r"([^/?#]*)([^?#]*)", after[0]).groups()
        assert (row["host"], row["path"], row["page"]) == (host.lower(), path, "page")
        fits = lambda rules: max(((len(r.name), r.name, r.allow) for r in rules if (host or path) and re.search(r.pattern, host.lower() + path, re.A)), default=None)
        site, other = fits(sites), fits(others)
        assert row["rule"] == (site and site[1])
        assert row["verdict"] == ("allow" if (site or other or (0, 0, True))[2] else "block")


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where("doc_id % 5 > 0"))
    rows = language.identify_languages(docs.where("doc_id % 5 = 0"), profiles).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.9 * len(rows)
    odd = language.identify_languages(_docs(spark, [None, "", "123 !?"]), profiles).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert language.learn_profiles(docs.limit(0)) == {}


def test_columns_of_any_name_come_back(spark):
    """Columns that are called like what the operators compute on the way keep their values."""
    names = ["each", "_row", "row", "_id", "_nth", "nth", "_copy", "hash", "_text", "_known", "known", "_found", "found", "name", "host", "doc"]
    rows = [(i, _words(i, 40 + i), "en", "a", *(f"{n} {i}" for n in names)) for i in range(40)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in ("doc_id", "text", "lang", "source", *names)).replace("doc_id string", "doc_id long"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(i, _words(100 + i, 30)) for i in range(3)], "item_id long, text string")
    marked = decontaminate.mark_benchmark_passages(docs, benchmark, 10, 50).drop("passages")
    results = [quality.drop_low_quality(docs, labels, 0.0), simhash.drop_near_duplicates(docs), marked,
               decontaminate.drop_contaminated(docs, benchmark),
               language.identify_languages(docs, {"en": language.profile(*language.ngrams("w1"))}).drop("lang_pred", "score")]
    for result in results:
        assert result.columns == docs.columns
        assert sorted(tuple(r) for r in result.collect()) == rows
    taken = [tuple(r) for r in mixture.take_mixture(docs, (1,)).collect()]
    assert taken and set(taken) <= set(rows)


def test_junk_in_ordinary_words(spark):
    random = np.random.default_rng(2)
    good = [" ".join(f"w{x}" for x in random.integers(0, 300, 60)) for _ in range(200)]
    bad = [" ".join(f"w{x}" for x in random.integers(150, 450, 60)) for _ in range(100)]
    docs = _docs(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(300) if i % 2], "doc_id long, quality int")
    rows = quality.judge_quality(docs, labels).where("doc_id % 2 = 0").collect()
    assert sum((r["good"] >= 0.5) == (r["doc_id"] < 200) for r in rows) >= 0.97 * len(rows)


def test_site_rates_equal_a_plain_calculation(spark):
    random = np.random.default_rng(3)
    marks = random.random(400) < np.repeat([0.05, 0.3, 0.6, 0.5], [200, 100, 96, 4])  # junk of four hosts
    texts = [" ".join(("junk " if bad else "fine ") + w for w in _words(i, 12).split()) for i, bad in enumerate(marks)]
    rows = [(i, t, "abcd"[int(np.searchsorted([200, 300, 396], i, "right"))], "xy"[i % 2]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(not marks[i])) for i in range(0, 400, 3)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, labels, "host", "path").collect()}
    base = np.mean([not marks[i] for i in range(0, 400, 3)])
    odds = lambda p: np.log(p / (1 - p))
    chance = {i: 1 / (1 + np.exp(-(got[i]["evidence"] + odds(base)))) for i in got}
    whole = np.mean([*chance.values()])

    def strength(sites):
        n = np.array([len(s) for s in sites], float)
        spread = (n * (np.array([np.mean([chance[i] for i in s]) for s in sites]) - whole) ** 2).sum()
        between = (spread - (len(n) - 1) * whole * (1 - whole)) / (n.sum() - (n ** 2).sum() / n.sum())
        return np.clip(whole * (1 - whole) / between - 1 if between > 0 else 1000, 1, 1000)

    hosts, paths = {}, {}
    for i, _, host, path in rows:
        hosts.setdefault(host, []).append(i)
        paths.setdefault((host, path), []).append(i)
    by_host, by_path = strength([*hosts.values()]), strength([*paths.values()])
    for i, _, host, path in rows:
        others = [chance[j] for j in hosts[host] if j != i]
        host_rate = (sum(others) + by_host * whole) / (len(others) + by_host)
        others = [chance[j] for j in paths[host, path] if j != i]
        path_rate = (sum(others) + by_path * host_rate) / (len(others) + by_path)
        good = 1 / (1 + np.exp(-(got[i]["evidence"] + odds(path_rate))))
        assert [got[i][c] for c in ("host_rate", "path_rate", "good")] == pytest.approx([host_rate, path_rate, good])


def test_quality_of_held_out_documents(spark):
    good = [_words(i, 50) for i in range(150)]
    bad = [" ".join(f"{w}###" for w in _words(i, 50).split()) for i in range(50)]
    docs = _docs(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200) if i % 2] + [(0, None), (None, 1)], "doc_id long, quality int")
    rows = quality.judge_quality(docs, labels).collect()
    assert len(rows) == 202 and all((r["good"] >= 0.5) == (r["doc_id"] < 150) for r in rows if r["doc_id"] < 200)
    assert quality.drop_low_quality(docs, labels).where("doc_id < 200").count() == 150
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == 202
