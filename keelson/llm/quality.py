"""Judges document quality from the text itself and from the sites it comes from.

The text gives evidence: how much more often good documents than bad ones use its words and pieces of
words, and its shape (symbols, capitals, repeated words and the like). A logistic model, fitted on labelled
documents, weighs these. Its host and the path on that host give a prior,
by hierarchical empirical Bayes: the rate of good documents of a path is drawn towards that
of its host, and the host's towards the rate of all. The fewer documents a site has, the further it is
drawn; how strongly, the spread of rates between large sites tells. Evidence and prior add up as log odds.
A document's own evidence is left out of the rates of its sites, so that it counts once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.storage import checkpointed

#: Labelled documents that the text model is fitted on, at most: those of the smallest hash.
SAMPLE = 20_000
#: Rejected if good with a lower probability.
THRESHOLD = 0.5
#: Words, and pieces of PIECE bytes, each hash to so many numbers.
BUCKETS, PIECE = 1 << 16, 5
#: How many documents of the usual mix a word is taken to have been in already, before any is counted.
PRIOR_DOCS = 4
_BYTES_AT_ONCE = 1 << 20


def text_buckets(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the different words of a text and of its different pieces, A-Z lower-cased.

    Words are below BUCKETS, pieces from there on. Pieces also cross words.
    """
    text = (text or b"").lower()
    words = np.unique(np.array([zlib.crc32(w) & (BUCKETS - 1) for w in set(text.split())], np.int64))
    seen = np.zeros(BUCKETS, bool)
    for start in range(0, len(text), _BYTES_AT_ONCE):
        part = np.frombuffer(text[start:start + _BYTES_AT_ONCE + PIECE - 1], np.uint8).astype(np.uint64)
        code = np.zeros(max(0, len(part) - PIECE + 1), np.uint64)
        for i in range(PIECE):
            code = code << np.uint64(8) | part[i:i + len(code)]
        seen[code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)] = True
    return words, np.flatnonzero(seen) + BUCKETS


def count_buckets(labelled: DataFrame) -> np.ndarray:
    """Good and bad documents, as two rows, that have each word or piece, from ``text`` and ``quality`` (0 or 1).

    The last column counts all documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 2 * BUCKETS + 1), np.int64)
        for batch in batches:
            for text, quality in zip(batch.column("text"), batch.column("quality").to_pylist()):
                for own in text_buckets(text.as_py()):
                    totals[1 - quality, own] += 1
                totals[1 - quality, -1] += 1
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": used, "good": totals[0, used], "bad": totals[1, used]})

    sums = (labelled.select(F.col("text").cast("binary").alias("text"), F.col("quality").cast("int").alias("quality"))
            .mapInArrow(count, "bucket long, good long, bad long").groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
            .toArrow())
    counts = np.zeros((2, 2 * BUCKETS + 1), np.int64)
    counts[:, sums["bucket"].to_numpy()] = sums["good"].to_numpy(), sums["bad"].to_numpy()
    return counts


def wording(text: bytes | None, counts: np.ndarray, own: int | None = None) -> tuple[float, float]:
    """Mean log odds for good of a text's words, and of its pieces; 0 without any.

    A document that was counted gives its quality as ``own`` and is taken out of the counts first.
    """
    out = []
    for buckets in text_buckets(text):
        good, bad = counts[:, buckets].astype(float)
        n_good, n_bad = counts[:, -1].astype(float)
        if own is not None:
            good, bad, n_good, n_bad = good - own, bad - (1 - own), n_good - own, n_bad - (1 - own)
        share = n_good / max(n_good + n_bad, 1.0)
        odds = np.log((good + PRIOR_DOCS * share + 1e-9) / (bad + PRIOR_DOCS * (1 - share) + 1e-9))
        out.append(float((odds - np.log((share + 1e-9) / (1 - share + 1e-9))).mean()) if len(buckets) else 0.0)
    return out[0], out[1]


def _wording(spark: SparkSession, counts: np.ndarray):
    """``wording`` as a function of columns, text and own quality."""
    shared = spark.sparkContext.broadcast(counts)
    kind = pa.struct([("words", pa.float64()), ("pieces", pa.float64())])

    def weigh(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, own in columns:
            yield pa.array([dict(zip(("words", "pieces"), wording(t.as_py(), shared.value, q)))
                            for t, q in zip(texts, own.to_pylist())], kind)

    return F.arrow_udf(weigh, "struct<words:double,pieces:double>").asNondeterministic()


def shape_features(text: Column) -> dict[str, Column]:
    """Measures of a text between 0 and about 1; all 0 for a null or empty text."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    size, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))

    def part(kept: str) -> Column:
        return F.coalesce(F.length(F.regexp_replace(text, kept, "")) / size, F.lit(0.0))

    return {"symbols": part(r"[\p{L}\p{N}\s.,;:?'\"()-]+"), "capitals": part(r"[^\p{Lu}]+"),
            "digits": part(r"[^0-9]+"), "bars": part(r"[^|!]+"),
            "repeats": F.when(F.size(words) > 0, 1 - F.size(F.array_distinct(words)) / n).otherwise(0.0),
            "same_again": F.size(F.filter(F.arrays_zip(words.alias("a"), F.slice(words, 2, n).alias("b")),
                                          lambda x: x["a"] == x["b"])) / n}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic model, the constant last, by Newton steps with a ridge penalty.

    The penalty treats all measures alike, however far each spreads.
    """
    spread = np.append(np.maximum(x.std(axis=0), 1e-6), 1.0)
    x = np.column_stack([x, np.ones(len(x))]) / spread
    w, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w / spread


def _odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def _strength(rates: DataFrame, good: str, n: str, mean: float) -> float:
    """How many documents the prior of these sites is worth, from the spread of their rates.

    The variance of true rates is what is left of the observed one after that of chance.
    """
    k = rates.agg(F.sum(n).alias("n"), F.sum(F.col(n) * (F.col(good) / F.col(n) - mean) ** 2).alias("spread"),
                  F.count("*").alias("sites"), F.sum(F.col(n) * F.col(n)).alias("squares")).first()
    if not k["n"] or k["sites"] < 2:
        return 1000.0
    chance = mean * (1 - mean)
    between = (k["spread"] - (k["sites"] - 1) * chance) / max(k["n"] - k["squares"] / k["n"], 1e-9)
    return float(np.clip(chance / between - 1 if between > 0 else 1000.0, 1.0, 1000.0))


def judge_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str | None = None,
                  sample: int = SAMPLE) -> DataFrame:
    """(doc_id, row, evidence, host_rate, path_rate, good) for every row of ``docs``; good is a probability.

    ``labels`` (doc_id, quality 0 or 1) marks some documents; null labels are left out, and of
    repeated ones the lowest counts. ``row`` is a hash of the row's id, text, host and path. Nulls in the
    host or path column are a site like any other. Without a path column, path_rate is host_rate. Null and empty texts
    have the evidence of a text without any marks. Site rates come from all other documents: each counts with the chance
    that its own text gives it. Without labels of both kinds nothing can be told, and every document is good
    with probability 1.
    """
    return _judged(docs, labels, host, path, sample, F.lit(0)).drop("doc")


def _judged(docs: DataFrame, labels: DataFrame, host: str, path: str | None, sample: int, doc: Column) -> DataFrame:
    """``judge_quality`` with ``doc``, a column of ``docs`` that is carried along, so that it needn't be joined again."""
    spark = docs.sparkSession
    site = F.lit(None).cast("string") if path is None else F.col(path)
    own = docs.select("doc_id", "text", F.col(host).alias("host"), site.alias("path"), _row_hash(host, path).alias("row"),
                      doc.alias("doc"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("quality"))
    chosen = (own.select("doc_id", "row").join(known, "doc_id").orderBy(F.xxhash64("row"), "row").limit(sample)
              .groupBy("row").agg(F.min("quality").alias("quality")))
    # Of bounded size, so every task can have it and only the texts that it names move.
    labelled = checkpointed(spark, own.select("row", "text").join(F.broadcast(chosen), "row").dropDuplicates(["row"]))
    counts = count_buckets(labelled)
    if not counts[:, -1].all():
        one = F.lit(1.0)
        return own.select("doc", "doc_id", "row", F.lit(0.0).alias("evidence"), one.alias("host_rate"),
                          one.alias("path_rate"), one.alias("good"))
    shape, worded = shape_features(F.col("text")), _wording(spark, counts)
    names = ["words", "pieces", *shape]
    text = F.col("text").cast("binary")

    def measured(rows: DataFrame, quality: Column, *kept: str) -> DataFrame:
        return rows.select(*kept, worded(text, quality).alias("worded"), *(c.alias(n) for n, c in shape.items())).select(
            *kept, "worded.*", *shape)

    rows = measured(labelled, F.col("quality"), "quality").select(*names, "quality").toArrow()
    rows = np.column_stack([c.to_numpy() for c in rows.columns]).astype(float)
    *weights, constant = fit_logistic(rows[:, :-1], rows[:, -1]).tolist()
    base = float(rows[:, -1].mean())
    logit = sum((F.col(n) * w for n, w in zip(names, weights)), F.lit(constant))
    scored = checkpointed(spark, measured(own, F.lit(None).cast("int"), "doc", "doc_id", "row", "host", "path").select(
        "doc", "doc_id", "row", "host", "path", logit.alias("logit")))
    chance = 1 / (1 + F.exp(-F.col("logit")))

    paths = checkpointed(spark, scored.groupBy("host", "path").agg(F.sum(chance).alias("good"), F.count("*").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    whole = hosts.agg(F.sum("host_good") / F.sum("host_n")).first()[0]
    whole = float(np.clip(0.5 if whole is None else whole, 1e-4, 1 - 1e-4))
    by_host, by_path = _strength(hosts, "host_good", "host_n", whole), _strength(paths, "good", "n", whole)
    sites = checkpointed(spark, paths.join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h")))
                         .select("h", F.col("path").alias("p"), "good", "n", "host_good", "host_n"))
    host_rate = (F.col("host_good") - chance + by_host * whole) / (F.col("host_n") - 1 + by_host)
    path_rate = (F.col("good") - chance + by_path * F.col("host_rate")) / (F.col("n") - 1 + by_path)
    # The model's constant holds the odds of the labelled sample; the site's take their place.
    evidence = F.col("logit") - float(np.log(base / (1 - base)))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
            .withColumn("host_rate", host_rate).withColumn("path_rate", F.col("host_rate") if path is None else path_rate)
            .withColumn("evidence", evidence).withColumn("good", 1 / (1 + F.exp(-(evidence + _odds(F.col("path_rate"))))))
            .select("doc", "doc_id", "row", "evidence", "host_rate", "path_rate", "good"))


def _row_hash(host: str, path: str | None) -> Column:
    return F.xxhash64("doc_id", "text", host, *([path] if path else []))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                     host: str = "source", path: str | None = None) -> DataFrame:
    """``docs`` without the rows that are good with a probability under ``threshold``."""
    return _judged(docs, labels, host, path, SAMPLE, F.struct("*")).where(F.col("good") >= threshold).select("doc.*")
