"""Learning queries checked against plain Python and numpy computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keelson.operators import corpus, learning
from keelson.plans import corpus_tables


@pytest.fixture(scope="module")
def corpus_sets(spark, sf0001):
    qrels = corpus_tables._qrels(spark, sf0001)
    vectors = corpus_tables._vectors(spark, sf0001)
    cats = defaultdict(set)
    for r in corpus.parse_topic_assignments(qrels).collect():
        cats[r["doc_id"]].add(r["category"])
    weights = defaultdict(dict)
    for r in corpus.weighted_term_tokens(vectors).collect():
        d = weights[r["doc_id"]]
        d[r["term_id"]] = max(d.get(r["term_id"], float("-inf")), r["weight"])
    return cats, weights


def test_naive_bayes_matches_counts(spark, sf0001, corpus_sets):
    cats, weights = corpus_sets
    train = [d for d in weights if d in cats]
    n = len(train)
    vocab = {t for d in train for t in weights[d]}
    n_cat = defaultdict(int)
    both = defaultdict(int)
    for d in train:
        for c in cats[d]:
            n_cat[c] += 1
            for t in weights[d]:
                both[(c, t)] += 1
    k = defaultdict(int)
    for (c, _), v in both.items():
        k[c] += v
    got = corpus_tables.naive_bayes_category_model(spark, sf0001).collect()
    assert len(got) == len(both)
    for r in got:
        key = (r["category"], r["term_id"])
        assert r["n_docs_both"] == both[key] and r["n_docs_category"] == n_cat[r["category"]]
        assert r["log_prior"] == pytest.approx(math.log(n_cat[r["category"]] / n))
        assert r["log_likelihood"] == pytest.approx(math.log((both[key] + 1) / (k[r["category"]] + len(vocab))))


def test_centroid_prediction_matches_numpy(spark, sf0001, corpus_sets):
    cats, weights = corpus_sets
    train = [d for d in weights if d in cats]
    members = defaultdict(list)
    for d in train:
        for c in cats[d]:
            members[c].append(d)
    centroids = {}
    for c, docs in members.items():
        acc = defaultdict(float)
        for d in docs:
            for t, w in weights[d].items():
                acc[t] += w
        centroids[c] = {t: v / len(docs) for t, v in acc.items()}
    norms = {c: math.sqrt(sum(v * v for v in cv.values())) for c, cv in centroids.items()}
    live = sorted(c for c in centroids if norms[c] > 0)
    expected = {}
    for d, wv in weights.items():
        dn = math.sqrt(sum(w * w for w in wv.values()))
        if dn == 0:
            continue
        scores = [(sum(w * centroids[c].get(t, 0.0) for t, w in wv.items()) / (dn * norms[c]), c) for c in live]
        best = max(s for s, _ in scores)
        expected[d] = (min(c for s, c in scores if s == best), best)
    got = {r["doc_id"]: (r["category"], r["score"]) for r in
           corpus_tables.centroid_category_prediction(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    mismatched = [d for d in got if got[d][0] != expected[d][0]]
    # Floating-point sums in another order may flip exact ties only.
    assert len(mismatched) <= 0.01 * len(got)
    assert all(got[d][1] == pytest.approx(expected[d][1], abs=1e-9) for d in got)
    quality = corpus_tables.centroid_prediction_quality(spark, sf0001).collect()
    assert sum(r["n_predicted"] for r in quality) == len(train)


def test_classifier_beats_majority_baseline(spark, sf001):
    rows = corpus_tables.category_classifier_training(spark, sf001).collect()
    correct = sum(r["n_correct"] for r in rows)
    predicted = sum(r["n_predicted"] for r in rows)
    assigned = sum(r["n_assigned"] for r in rows)
    f1 = 2 * correct / (predicted + assigned)
    # Baseline: predict every held-out document into the most common category.
    from keelson.operators.learning import held_out, training_sets
    _, tdt = training_sets(corpus_tables._qrels(spark, sf001), corpus_tables._vectors(spark, sf001))
    held_out_docs = tdt.select("doc_id").distinct().filter(held_out("doc_id")).count()
    top = max(rows, key=lambda r: r["n_assigned"])
    baseline = 2 * top["n_assigned"] / (held_out_docs + assigned)
    assert f1 > baseline
    assert all(r["threshold"] > 0 for r in rows)


def test_kmeans_matches_numpy(spark, sf0001):
    from pyspark.sql import functions as F

    from keelson.operators.learning import document_kmeans_clusters
    vectors = corpus_tables._vectors(spark, sf0001)
    k, iterations = 4, 5
    got = {r["doc_id"]: r["cluster"] for r in document_kmeans_clusters(spark, vectors, k, iterations).collect()}
    w = corpus.doc_term_weights(vectors).collect()
    docs = sorted({r["doc_id"] for r in w})
    terms = sorted({r["term_id"] for r in w})
    di, ti = {d: i for i, d in enumerate(docs)}, {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(docs), len(terms)))
    for r in w:
        x[di[r["doc_id"]], ti[r["term_id"]]] = r["w"]
    norms = np.linalg.norm(x, axis=1)
    keep = norms > 0
    x = x[keep] / norms[keep, None]
    kept = [d for d, ok in zip(docs, keep) if ok]
    hashes = spark.createDataFrame([(d,) for d in kept], "doc_id string").select(
        "doc_id", F.xxhash64("doc_id", F.lit(42)).alias("h")).collect()
    seeds = [r["doc_id"] for r in sorted(hashes, key=lambda r: (r["h"], r["doc_id"]))[:k]]
    centroids = x[[kept.index(s) for s in seeds]]
    for _ in range(iterations):
        sims = x @ centroids.T
        assign = np.argmax(sims, axis=1)
        assign[sims.max(axis=1) <= 0] = 0
        new = np.zeros_like(centroids)
        for c in range(k):
            s = x[assign == c].sum(axis=0)
            n = np.linalg.norm(s)
            new[c] = s / n if n > 0 else 0
        centroids = new
    expected = dict(zip(kept, assign.tolist()))
    assert got.keys() == expected.keys()
    agree = sum(got[d] == expected[d] for d in got)
    assert agree >= 0.99 * len(got)


def test_dot_products_match_plain_sums_in_any_portions(monkeypatch):
    rng = np.random.default_rng(1)
    docs = [{f"t{t}": float(rng.random()) for t in rng.choice(30, rng.integers(0, 9), replace=False)} for _ in range(40)]
    profiles = {f"t{t}": {f"c{c}": float(rng.random()) for c in rng.choice(7, 3, replace=False)} for t in range(20)}
    expected = defaultdict(float)
    for d, terms in enumerate(docs):
        for t, x in terms.items():
            for c, p in profiles.get(t, {}).items():
                expected[d, c] += x * p
    of_docs = pa.table({"terms": pa.array([list(d) for d in docs], pa.list_(pa.string())),
                        "x": pa.array([list(d.values()) for d in docs], pa.list_(pa.float64()))})
    of_terms = pa.table({"term_id": list(profiles), "keys": [list(p) for p in profiles.values()], "p": [list(p.values()) for p in profiles.values()]})
    for terms, at_once in ((1 << 15, 32), (5, 2), (1, 1)):
        monkeypatch.setattr(learning, "TERMS_AT_ONCE", terms)
        monkeypatch.setattr(learning, "PROFILES_AT_ONCE", at_once)
        doc, key, score = learning._dot_products(of_docs, of_terms)
        got = dict(zip(zip(doc.tolist(), key.to_pylist()), score.tolist()))
        assert len(got) == len(doc) and got == pytest.approx(dict(expected))


SCORING = ["centroid_category_prediction", "centroid_prediction_quality", "category_classifier_training"]


@pytest.mark.parametrize("name", SCORING)
def test_products_of_terms_and_categories_are_summed_within_tiles(spark, sf0001, name):
    plan = getattr(corpus_tables, name)(spark, sf0001)._jdf.queryExecution().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "explode(profiles" not in plan


def test_documents_without_a_known_term_join_the_first_cluster():
    docs = pa.table({"doc_id": ["a", "b", "c"], "terms": [["t", "u"], ["v"], ["u"]], "x": [[0.6, 0.8], [1.0], [1.0]]})
    centroids = pa.table({"term_id": ["t", "u"], "keys": pa.array([[2, 1], [1, 2]], pa.list_(pa.int32())), "p": [[1.0, 0.1], [0.5, 0.5]]})
    assert learning._assigned(docs, centroids).to_pydict() == {
        "doc_id": ["a", "b", "c"], "cluster": [2, 0, 1], "similarity": pytest.approx([1.0, 0.0, 0.5])}
    sums = {(r["cluster"], r["term_id"]): r["s"] for r in learning._member_sums(docs, centroids).to_pylist()}
    assert sums == {(2, "t"): 0.6, (2, "u"): 0.8, (0, "v"): 1.0, (1, "u"): 1.0}
    assert learning._assigned(docs, centroids.slice(0, 0))["cluster"].to_pylist() == [0, 0, 0]


def test_of_each_document_only_the_best_score_leaves_its_tile():
    doc, key, score = np.array([0, 0, 0, 2, 2]), np.array([3, 2, 1, 5, 4]), np.array([0.5, 0.5, 0.1, 0.2, 0.9])
    assert learning._best(doc, key, score).tolist() == [1, 4]


def test_scores_are_counted_by_bucket_and_given_category(spark):
    dc = spark.createDataFrame([("a", "X"), ("a", "Y"), ("b", "Y"), ("no vector", "X")], "doc_id string, category string")
    w = spark.createDataFrame([("a", "t", 3.0), ("a", "u", 4.0), ("b", "t", 2.0), ("c", "u", 1.0), ("d", "u", 0.0)], "doc_id string, term_id string, w double")
    profiles = spark.createDataFrame([("X", "t", 1.0), ("Y", "u", 1.0)], "category string, term_id string, p double")
    counts = learning._score_counts(learning._unit_documents(w), profiles, dc, 10)
    assert "doc_id" not in counts.columns
    assert {tuple(r) for r in counts.select("category", "bucket", "tp", "n").collect()} == {
        ("X", 6, 1, 1), ("X", 10, 0, 1), ("Y", 8, 1, 1), ("Y", 10, 0, 1)}


def test_tokens_of_documents_with_one_plain_line_are_not_grouped(spark):
    lines = ["a t:0.5 u:0.25", "b t:0.5 t:0.75 u", "c t:0.1", " c\tt:0.2 v:x", "alone"]
    vectors = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no int, line string")
    weights = corpus.doc_term_weights(vectors)
    assert {tuple(r) for r in weights.collect()} == {
        ("a", "t", 0.5), ("a", "u", 0.25), ("b", "t", 0.75), ("b", "u", 0.0), ("c", "t", 0.2), ("c", "v", 0.0)}
    plan = weights._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Aggregate") == 1
