"""Category models learned from the corpus, written as grouped aggregates and joins.

Training documents are those with at least one vector token and at least one
category. Each query parses the corpus once: the distinct (document,
category) pairs and the per-(document, term) weights are materialised with a
reliable checkpoint, and every branch of the model reads those instead of
re-tokenizing the lines. Models are tables of per-(category, term)
statistics, so fitting is a handful of aggregations with map-side combine.
For scoring, documents are dealt out whole in tiles, and each tile gets the part
of the model that belongs to its terms, so the products of terms and categories,
far more than the input has rows, never leave a task. Nothing is collected to the driver except
single scalars.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.corpus import doc_categories, doc_term_weights
from keelson.plans.storage import checkpointed

#: Terms of documents in a tile, terms multiplied at once, and profiles that are compared at once.
TILE_TERMS, TERMS_AT_ONCE, PROFILES_AT_ONCE = 1 << 22, 1 << 15, 32


class ParsedCorpus(NamedTuple):
    """A corpus parsed once: distinct (doc_id, category) and (doc_id, term_id, w)."""

    dc: DataFrame
    w: DataFrame


def parse_once(qrels: DataFrame, vectors: DataFrame) -> ParsedCorpus:
    """Parses both line tables and materialises the pairs and weights once."""
    spark = qrels.sparkSession
    return ParsedCorpus(checkpointed(spark, doc_categories(qrels)),
                        checkpointed(spark, doc_term_weights(vectors)))


def _training(p: ParsedCorpus) -> tuple[DataFrame, DataFrame]:
    with_vector = p.w.select("doc_id").distinct()
    with_category = p.dc.select("doc_id").distinct()
    return (p.dc.join(with_vector, "doc_id", "left_semi"),
            p.w.select("doc_id", "term_id").join(with_category, "doc_id", "left_semi"))


def training_sets(qrels: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc, category) and (doc, term) pairs restricted to training documents."""
    return _training(parse_once(qrels, vectors))


def naive_bayes_category_model(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Bernoulli-style naive Bayes statistics per (category, term) seen together.

    log_prior = ln(n_docs_category / N) and log_likelihood =
    ln((n_docs_both + 1) / (K_C + V)), where N is the number of training
    documents, V their distinct terms and K_C the sum of n_docs_both over the
    category's terms.
    """
    tdc, tdt = training_sets(qrels, vectors)
    n_docs = tdc.select("doc_id").distinct().agg(F.count("*")).scalar()
    vocabulary = tdt.select("term_id").distinct().agg(F.count("*")).scalar()
    per_category = tdc.groupBy("category").agg(F.count("*").alias("n_docs_category"))
    both = tdc.join(tdt, "doc_id").groupBy("category", "term_id").agg(F.count("*").alias("n_docs_both"))
    k = both.groupBy("category").agg(F.sum("n_docs_both").alias("k_c"))
    return (both.join(per_category, "category").join(k, "category")
            .select("category", "term_id", "n_docs_category", "n_docs_both",
                    F.ln(F.col("n_docs_category") / n_docs).alias("log_prior"),
                    F.ln((F.col("n_docs_both") + 1) / (F.col("k_c") + vocabulary)).alias("log_likelihood")))


def category_centroids(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """(category, term_id, c): mean of w(d, T) over the category's training documents."""
    return _centroids(parse_once(qrels, vectors))


def _centroids(p: ParsedCorpus) -> DataFrame:
    tdc, _ = _training(p)
    sizes = tdc.groupBy("category").agg(F.count("*").alias("n"))
    sums = tdc.join(p.w, "doc_id").groupBy("category", "term_id").agg(F.sum("w").alias("s"))
    return sums.join(sizes, "category").select("category", "term_id", (F.col("s") / F.col("n")).alias("c"))


def _unit_profiles(weights: DataFrame, key: str, value: str) -> DataFrame:
    """(key, term_id, p): each key's vector scaled to unit length; all-zero vectors dropped."""
    norms = (weights.groupBy(key).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))
             .filter(F.col("_norm") > 0))
    return weights.join(norms, key).select(key, "term_id", (F.col(value) / F.col("_norm")).alias("p"))


def centroid_category_prediction(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """The most cosine-similar category centroid for every document with a non-zero vector.

    Documents and centroids are scaled to unit length first, so a score is a
    plain sum of products over shared terms. Ties go to the smallest
    category; a document sharing no weighted term with any centroid scores 0
    everywhere and gets the smallest category.
    """
    return _centroid_predictions(parse_once(qrels, vectors))


def _centroid_predictions(p: ParsedCorpus) -> DataFrame:
    profiles = _unit_profiles(_centroids(p), "category", "c")
    docs = _unit_documents(p.w)
    scored = _cosines(docs, profiles, _numbered(p.dc), _best)
    # Categories with a non-zero centroid: those of training documents with a positive weight.
    tdc, _ = _training(p)
    weighted = p.w.filter(F.col("w") > 0).select("doc_id").distinct()
    smallest = tdc.join(weighted, "doc_id", "left_semi").agg(F.min("category")).scalar()
    fallback = docs.whole.select("doc_id", smallest.alias("category"), F.lit(0.0).alias("score"))
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), F.asc("category"))
    return (scored.unionByName(fallback).filter(F.col("category").isNotNull())
            .withColumn("r", F.row_number().over(best)).filter("r = 1")
            .select("doc_id", "category", "score"))


def centroid_prediction_quality(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per category: training documents assigned, predicted, both; precision and recall."""
    parsed = parse_once(qrels, vectors)
    tdc, tdt = _training(parsed)
    training = tdt.select("doc_id").distinct()
    predicted = _centroid_predictions(parsed).join(training, "doc_id", "left_semi")
    n_assigned = tdc.groupBy("category").agg(F.count("*").alias("n_assigned"))
    n_predicted = predicted.groupBy("category").agg(F.count("*").alias("n_predicted"))
    n_correct = (predicted.join(tdc, ["doc_id", "category"]).groupBy("category")
                 .agg(F.count("*").alias("n_correct")))
    out = n_assigned.join(n_predicted, "category", "full_outer").join(n_correct, "category", "left")
    a = F.coalesce("n_assigned", F.lit(0))
    p = F.coalesce("n_predicted", F.lit(0))
    c = F.coalesce("n_correct", F.lit(0))
    return out.select("category", a.alias("n_assigned"), p.alias("n_predicted"), c.alias("n_correct"),
                      F.when(p > 0, c / p).alias("precision"), F.when(a > 0, c / a).alias("recall"))


# ------------------------------------------------- multi-label classifier

def held_out(doc_id, folds: int = 5, fold: int = 0):
    """True for documents in the held-out fold, chosen by a hash of the doc id."""
    return F.pmod(F.xxhash64(doc_id), F.lit(folds)) == fold


class Documents(NamedTuple):
    """Stored unit vectors: ``whole`` (tile, doc_id, terms, x) in ``tiles`` tiles, and the distinct ``terms`` (tile, term_id) of each tile."""

    whole: DataFrame
    terms: DataFrame
    tiles: int


def _tile(tiles: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(tiles)).alias("tile")


def _unit_documents(w: DataFrame) -> Documents:
    """Documents scaled to unit length, one row each, in tiles that a task can hold; all-zero vectors are dropped."""
    spark = w.sparkSession
    # As many files as a shuffle has partitions, so that what reads them later runs on all cores.
    lists = (w.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
             .groupBy("doc_id").agg(F.collect_list(F.struct("term_id", "w")).alias("all"), F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
             .filter("norm > 0"))
    stored = checkpointed(spark, lists.select("doc_id", F.col("all.term_id").alias("terms"),
                                              F.transform("all", lambda t: t["w"] / F.col("norm")).alias("x")))
    size = stored.agg(F.sum(F.size("terms"))).first()[0] or 0
    tiles = max(spark.sparkContext.defaultParallelism, -(-size // TILE_TERMS))
    whole = stored.select(_tile(tiles), "doc_id", "terms", "x")
    return Documents(whole, checkpointed(spark, whole.select("tile", F.explode("terms").alias("term_id")).distinct()), tiles)


def _numbered(dc: DataFrame) -> DataFrame:
    """(category, no): the categories of ``dc`` numbered in their order, so that profiles name them in few bytes."""
    order = Window.orderBy("category")
    return checkpointed(dc.sparkSession, dc.select("category").distinct().withColumn("no", F.row_number().over(order).cast("int")))


def _with_profiles(docs: Documents, profiles: DataFrame, key: str):
    """Each tile of documents together with the profiles (key, term_id, p) of its own terms, one row per term."""
    packed = (profiles.groupBy("term_id").agg(F.collect_list(F.struct(key, "p")).alias("all"))
              .select("term_id", F.col(f"all.{key}").alias("keys"), F.col("all.p").alias("p")))
    packed = checkpointed(profiles.sparkSession, packed)
    needed = docs.terms.join(packed, "term_id").select("tile", "term_id", "keys", "p")
    return docs.whole.groupBy("tile").cogroup(needed.groupBy("tile"))


def _all(doc: np.ndarray, key: np.ndarray, score: np.ndarray) -> slice:
    return slice(None)


def _best(doc: np.ndarray, key: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Where the best score of each document is; of equal ones, that of the smallest key."""
    order = np.lexsort((key, -score, doc))
    return order[np.flatnonzero(np.diff(doc[order], prepend=-1))]


def _cosines(docs: Documents, profiles: DataFrame, numbers: DataFrame, kept: Callable = _all) -> DataFrame:
    """(doc_id, category, score): dot products of unit documents with unit profiles (category, term_id, p) sharing a term.

    ``numbers`` has the number of each category. Only the scores that are ``kept`` leave their tile.
    """
    def score(of_docs: pa.Table, of_terms: pa.Table) -> pa.Table:
        doc, found, scores = _dot_products(of_docs, of_terms)
        found = found.to_numpy(zero_copy_only=False)
        at = kept(doc, found, scores)
        return pa.table([of_docs["doc_id"].take(pa.array(doc[at])), pa.array(found[at], pa.int32()), pa.array(scores[at])], ["doc_id", "no", "score"])

    scored = _with_profiles(docs, profiles.join(F.broadcast(numbers), "category"), "no").applyInArrow(score, "doc_id string, no int, score double")
    return scored.join(F.broadcast(numbers), "no").select("doc_id", "category", "score")


def _score_counts(docs: Documents, profiles: DataFrame, dc: DataFrame, buckets: int) -> DataFrame:
    """(category, bucket, tp, n): the scores in each bucket above 0, and how many belong to a category that ``dc`` gives the document.

    Categories go to the tiles of their documents, so that scores are counted where they arise.
    """
    numbers = _numbered(dc)

    def count(of_docs: pa.Table, of_terms: pa.Table) -> pa.Table:
        given = pc.is_valid(of_docs["no"])
        whole, given = of_docs.filter(pc.invert(given)), of_docs.filter(given)
        doc, key, score = _dot_products(whole, of_terms)
        bucket = np.minimum(np.floor(score * buckets), buckets).astype(np.int64)
        doc, key, bucket = (c[bucket > 0] for c in (doc, key.to_numpy(zero_copy_only=False).astype(np.int64), bucket))
        owner = pc.index_in(given["doc_id"], value_set=whole["doc_id"].combine_chunks())
        right = (owner.to_numpy().astype(float), given["no"].to_numpy())
        known = ~np.isnan(right[0])
        width = 1 + max(key.max(initial=0), right[1].max(initial=0))
        hit = np.isin(doc * width + key, right[0][known].astype(np.int64) * width + right[1][known])
        cells, at, n = np.unique(key * (buckets + 1) + bucket, return_inverse=True, return_counts=True)
        no, bucket = np.divmod(cells, buckets + 1)
        tp = np.bincount(at, hit, len(cells)).astype(np.int64)
        return pa.table([pa.array(no.astype(np.int32)), pa.array(bucket), pa.array(tp), pa.array(n.astype(np.int64))], ["no", "bucket", "tp", "n"])

    given = dc.join(F.broadcast(numbers), "category").select(_tile(docs.tiles), "doc_id", "no")
    labelled = docs._replace(whole=docs.whole.unionByName(given, allowMissingColumns=True))
    counts = (_with_profiles(labelled, profiles.join(F.broadcast(numbers), "category"), "no")
              .applyInArrow(count, "no int, bucket bigint, tp bigint, n bigint"))
    return (counts.groupBy("no", "bucket").agg(F.sum("tp").alias("tp"), F.sum("n").alias("n"))
            .join(F.broadcast(numbers), "no").drop("no"))


def _dot_products(docs: pa.Table, profiles: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The row of a document (terms, x), key and score, for all that share a term; ``profiles`` has term_id, keys and p."""
    terms, x = (docs[c].combine_chunks() for c in ("terms", "x"))
    known, keys, p = (profiles[c].combine_chunks() for c in ("term_id", "keys", "p"))
    place = pc.index_in(terms.flatten(), value_set=known)
    found = pc.is_valid(place).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))[found]
    place, x = place.drop_null().to_numpy(), x.flatten().to_numpy()[found]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    cuts = [*np.flatnonzero(np.diff(starts // TERMS_AT_ONCE, prepend=-1)), len(starts)]
    row = np.repeat(np.arange(len(known), dtype=np.int32), pc.list_value_length(keys).to_numpy(zero_copy_only=False))
    named, p = keys.flatten().dictionary_encode(), p.flatten().to_numpy()
    column = named.indices.to_numpy()
    out = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for low in range(0, len(named.dictionary), PROFILES_AT_ONCE):
        mine = (column >= low) & (column < low + PROFILES_AT_ONCE)
        table = np.zeros((len(known), min(PROFILES_AT_ONCE, len(named.dictionary) - low)))
        has = np.zeros(table.shape, bool)
        table[row[mine], column[mine] - low], has[row[mine], column[mine] - low] = p[mine], True
        for first, last in zip(cuts, cuts[1:]):
            begin, end = starts[first], starts[last] if last < len(starts) else len(place)
            at = starts[first:last] - begin
            sums = np.add.reduceat(table[place[begin:end]] * x[begin:end, None], at)
            doc, key = np.nonzero(np.logical_or.reduceat(has[place[begin:end]], at))
            out.append((owner[starts[first:last]][doc], key + low, sums[doc, key]))
    doc, key, score = (np.concatenate(c) for c in zip(*out))
    return doc, named.dictionary.take(pa.array(key)), score


def fit_rocchio(qrels: DataFrame, vectors: DataFrame, train_docs: DataFrame,
                buckets: int = 100) -> tuple[DataFrame, DataFrame]:
    """Per-category unit centroid profiles and F1-tuned score thresholds (see ``_fit_rocchio``)."""
    return _fit_rocchio(parse_once(qrels, vectors), train_docs, buckets)


def _fit_rocchio(parsed: ParsedCorpus, train_docs: DataFrame,
                 buckets: int = 100) -> tuple[DataFrame, DataFrame]:
    """Per-category unit centroid profiles and F1-tuned score thresholds.

    Returns (profiles: category, term_id, p) and (thresholds: category,
    threshold). Each category's threshold is the score cut, on a grid of
    ``buckets`` steps, that maximises F1 over the training documents. The
    search is an aggregate of (category, score bucket) counts plus a running
    sum over at most ``buckets + 1`` rows per category, so no document list
    is ever sorted.
    """
    dc = parsed.dc.join(train_docs, "doc_id", "left_semi")
    docs = _unit_documents(parsed.w.join(train_docs, "doc_id", "left_semi"))
    sums = dc.join(docs.whole, "doc_id").select("category", F.inline(F.arrays_zip("terms", "x")).alias("term_id", "x")).groupBy("category", "term_id").agg(F.sum("x").alias("s"))
    norm = sums.groupBy("category").agg(F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("n")).filter("n > 0")
    spark = parsed.w.sparkSession
    profiles = checkpointed(spark, sums.join(norm, "category").select("category", "term_id", (F.col("s") / F.col("n")).alias("p")))

    per_bucket = _score_counts(docs, profiles, dc, buckets)
    positives = dc.groupBy("category").agg(F.count("*").alias("n_pos"))
    down = Window.partitionBy("category").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, 0)
    curve = (per_bucket
             .withColumn("tp_at", F.sum("tp").over(down)).withColumn("n_at", F.sum("n").over(down))
             .join(positives, "category")
             .withColumn("f1", 2 * F.col("tp_at") / (F.col("n_at") + F.col("n_pos"))))
    best = Window.partitionBy("category").orderBy(F.desc("f1"), F.desc("bucket"))
    thresholds = (curve.withColumn("r", F.row_number().over(best)).filter("r = 1")
                  .select("category", (F.col("bucket") / buckets).alias("threshold")))
    return profiles, checkpointed(spark, thresholds)


def predict_categories(vectors: DataFrame, profiles: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(doc_id, category, score) for every category whose threshold the document reaches."""
    return _predict(doc_term_weights(vectors), profiles, thresholds)


def _predict(w: DataFrame, profiles: DataFrame, thresholds: DataFrame) -> DataFrame:
    return (_cosines(_unit_documents(w), profiles, _numbered(profiles)).join(F.broadcast(thresholds), "category")
            .filter(F.col("score") >= F.col("threshold")).select("doc_id", "category", "score"))


def category_classifier_training(qrels: DataFrame, vectors: DataFrame, folds: int = 5) -> DataFrame:
    """Trains the multi-label classifier on four folds and scores it on the held-out fold.

    One row per category, also for those that no training document has (no
    threshold, so never predicted): its threshold, training documents, and on held-out
    documents (with a vector and at least one category) the numbers
    assigned, predicted and both, with precision, recall and F1.
    """
    parsed = parse_once(qrels, vectors)
    tdc, tdt = _training(parsed)
    labelled = tdt.select("doc_id").distinct()
    train = labelled.filter(~held_out("doc_id", folds))
    test = labelled.filter(held_out("doc_id", folds))
    profiles, thresholds = _fit_rocchio(parsed, train)
    predicted = _predict(parsed.w.join(test, "doc_id", "left_semi"), profiles, thresholds)
    truth = tdc.join(test, "doc_id", "left_semi")
    n_train = tdc.join(train, "doc_id", "left_semi").groupBy("category").agg(F.count("*").alias("n_train"))
    assigned = truth.groupBy("category").agg(F.count("*").alias("n_assigned"))
    n_pred = predicted.groupBy("category").agg(F.count("*").alias("n_predicted"))
    correct = (predicted.join(truth, ["doc_id", "category"]).groupBy("category")
               .agg(F.count("*").alias("n_correct")))
    out = (tdc.select("category").distinct().join(thresholds, "category", "left")
           .join(n_train, "category", "left").join(assigned, "category", "left")
           .join(n_pred, "category", "left").join(correct, "category", "left"))
    a, p, c = (F.coalesce(n, F.lit(0)) for n in ("n_assigned", "n_predicted", "n_correct"))
    precision = F.when(p > 0, c / p)
    recall = F.when(a > 0, c / a)
    return out.select("category", "threshold", F.coalesce("n_train", F.lit(0)).alias("n_train"),
                      a.alias("n_assigned"), p.alias("n_predicted"), c.alias("n_correct"),
                      precision.alias("precision"), recall.alias("recall"),
                      F.when(p + a > 0, 2 * c / (p + a)).alias("f1"))


# ---------------------------------------------------------------- k-means

def _nearest(docs: pa.Table, centroids: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and similarity of each document: the best score, then the smaller cluster; 0 and 0.0 where no term is shared."""
    doc, cluster, score = _dot_products(docs, centroids)
    cluster = cluster.to_numpy(zero_copy_only=False)
    best = _best(doc, cluster, score)
    clusters, similarity = np.zeros(len(docs), np.int32), np.zeros(len(docs))
    clusters[doc[best]], similarity[doc[best]] = cluster[best], score[best]
    return clusters, similarity


def _assigned(docs: pa.Table, centroids: pa.Table) -> pa.Table:
    clusters, similarity = _nearest(docs, centroids)
    return pa.table([docs["doc_id"], pa.array(clusters), pa.array(similarity)], ["doc_id", "cluster", "similarity"])


def _member_sums(docs: pa.Table, centroids: pa.Table) -> pa.Table:
    """(cluster, term_id, s): the sum of the documents that are nearest to each cluster."""
    clusters, _ = _nearest(docs, centroids)
    terms, x = (docs[c].combine_chunks() for c in ("terms", "x"))
    named = terms.flatten().dictionary_encode()
    of_term = np.repeat(clusters, pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    cells, at = np.unique(of_term.astype(np.int64) * len(named.dictionary) + named.indices.to_numpy(), return_inverse=True)
    cluster, term = np.divmod(cells, max(len(named.dictionary), 1))
    return pa.table([pa.array(cluster.astype(np.int32)), named.dictionary.take(pa.array(term)),
                     pa.array(np.bincount(at, x.flatten().to_numpy()))], ["cluster", "term_id", "s"])


def document_kmeans_clusters(spark, vectors: DataFrame, k: int = 8, iterations: int = 10,
                             seed: int = 42) -> DataFrame:
    """Spherical k-means over unit document vectors, by iterative refinement.

    Seeds are the k documents with the smallest seeded hash of their id (a
    deterministic sample). Each round assigns every document to the most
    cosine-similar centroid (ties to the smaller cluster; a document sharing
    no term with any centroid goes to cluster 0), then recomputes each
    centroid as the normalised sum of its members. Documents are dealt out once and
    stay where they are; a round moves only centroids and the sums of each tile. Centroids are
    checkpointed every round to keep the plan short. Returns (doc_id,
    cluster, similarity).
    """
    docs = _unit_documents(doc_term_weights(vectors))
    dealt = docs.whole.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tile").sortWithinPartitions("tile")
    docs = docs._replace(whole=dealt.persist(StorageLevel.DISK_ONLY))
    terms = F.inline(F.arrays_zip("terms", "x")).alias("term_id", "x")
    seeds = (docs.whole.select("doc_id").withColumn("h", F.xxhash64("doc_id", F.lit(seed))).orderBy("h", "doc_id").limit(k)
             .withColumn("cluster", F.row_number().over(Window.orderBy("h", "doc_id")).cast("int") - 1))
    centroids = checkpointed(spark, docs.whole.join(seeds.select("doc_id", "cluster"), "doc_id").select("cluster", terms)
                             .withColumnRenamed("x", "p"))
    for _ in range(iterations - 1):
        sums = (_with_profiles(docs, centroids, "cluster").applyInArrow(_member_sums, "cluster int, term_id string, s double")
                .groupBy("cluster", "term_id").agg(F.sum("s").alias("s")))
        sums = checkpointed(spark, sums)
        norm = sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("n")).filter("n > 0")
        centroids = sums.join(norm, "cluster").select("cluster", "term_id", (F.col("s") / F.col("n")).alias("p"))
    assignment = checkpointed(spark, _with_profiles(docs, centroids, "cluster")
                              .applyInArrow(_assigned, "doc_id string, cluster int, similarity double"))
    docs.whole.unpersist()
    return assignment
