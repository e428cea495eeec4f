"""Whole-table queries of the corpus operators, bound to a folder of Parquet tables.

Each function takes (spark, data_dir) and applies its operator, with the parameters meant for
production, to every row of ``documents``, ``embeddings`` or ``pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (chats, decontaminate, language, mixture, neighbours, periods, quality, repeats, search, shards,
                         simhash, tokens, urls)

SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
SITE_RULES = (urls.site_rule("com/", True), urls.site_rule("example.com/en/", False),
              urls.site_rule("www.example.com/en/", True), urls.site_rule("net/es/", False),
              urls.site_rule("net/fr/", False))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards equally large in bytes, tokens and rows."""
    return shards.shard_documents(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pieces of every document, by greedy longest match over the multilingual vocabulary."""
    pieces = tokens.read_vocabulary(tokens.default_vocabulary())
    return tokens.count_tokens(table(spark, data_dir, "documents").select("doc_id", "text"), pieces).select(
        "doc_id", "n_tokens")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    marked = decontaminate.mark_benchmark_passages(table(spark, data_dir, "documents").select("doc_id", "text"),
                                                   table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select("doc_id", "passages.n_words", n_hit.alias("n_hit"),
                         F.size("passages.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort("passages.items"), ","), 256).alias("items_sha256"),
                         (n_hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is good, from its text and from its source's other documents."""
    return quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "evidence", "host_rate", "good", (F.col("good") >= quality.THRESHOLD).alias("keep"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which site rule."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, SITE_RULES, urls.junk_rules()).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles of all documents but a held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of the sources by weight takes."""
    mix = mixture.mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere too."""
    cut = repeats.cut_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to see where its wording may come from."""
    return search.rank_documents(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """How often the words of each text go round in circles, the run of most rounds, and digests of all runs and of what is left.

    exponent_milli is the number of rounds in thousandths, rounded down.
    """
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    found = periods.periodic_runs(docs.select("doc_id", "text")).withColumn("best", best)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def chat_sequences(conversations: DataFrame) -> DataFrame:
    """Digests of what each conversation says once it is formatted for training, and of what the model learns of it."""
    pieces = tokens.read_vocabulary(tokens.default_vocabulary())
    return chats.chat_digests(chats.format_chats(conversations, pieces), pieces)
