"""Corpus queries bound to a data folder holding the three corpus line tables.

Each function takes (spark, data_dir), reads ``topic_qrels``, ``term_vectors``
and ``stem_dict`` (file, line_no, line) from it and returns the lazy result of
the matching operator over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import corpus as ops
from keelson.operators import discovery, learning
from keelson.sources.tables import STEM_DICT, TERM_VECTORS, TOPIC_QRELS, read_lines


def _qrels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, TOPIC_QRELS)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, TERM_VECTORS)


def _stems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, STEM_DICT)


def _all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _qrels(spark, data_dir), _vectors(spark, data_dir), _stems(spark, data_dir)


def category_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_pair_lift(_qrels(spark, data_dir))


def parse_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_topic_assignments(_qrels(spark, data_dir))


def parse_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_term_vectors(_vectors(spark, data_dir))


def parse_stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_stem_dictionary(_stems(spark, data_dir))


def corpus_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.malformed_lines(*_all(spark, data_dir))


def docs_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.docs_per_category(_qrels(spark, data_dir))


def docs_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.docs_per_term(_vectors(spark, data_dir))


def category_term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_term_cooccurrence(_qrels(spark, data_dir), _vectors(spark, data_dir))


def term_category_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.term_category_relevance(*_all(spark, data_dir))


def relevance_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.relevance_lines(ops.term_category_relevance(*_all(spark, data_dir)))


def term_category_relevance_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.term_category_relevance_bag(*_all(spark, data_dir))


def top_stems_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_stems_per_category(ops.term_category_relevance(*_all(spark, data_dir)))


def top_categories_per_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_categories_per_stem(ops.term_category_relevance(*_all(spark, data_dir)))


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_similarity(_qrels(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.related_terms(_vectors(spark, data_dir), _stems(spark, data_dir))


def category_stem_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_stem_jaccard(*_all(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_profile(_qrels(spark, data_dir), _vectors(spark, data_dir))


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.document_term_counts(_qrels(spark, data_dir), _vectors(spark, data_dir))


def category_weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_weighted_terms(_qrels(spark, data_dir), _vectors(spark, data_dir))


def unknown_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unknown_term_ids(_vectors(spark, data_dir), _stems(spark, data_dir))


def orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_documents(_qrels(spark, data_dir), _vectors(spark, data_dir))


def stem_dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stem_dictionary_conflicts(_stems(spark, data_dir))


def approx_distinct_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_terms_per_category(_qrels(spark, data_dir), _vectors(spark, data_dir))


def approx_term_category_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_term_category_jaccard(*_all(spark, data_dir))


def naive_bayes_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.naive_bayes_category_model(_qrels(spark, data_dir), _vectors(spark, data_dir))


def centroid_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.centroid_category_prediction(_qrels(spark, data_dir), _vectors(spark, data_dir))


def centroid_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.centroid_prediction_quality(_qrels(spark, data_dir), _vectors(spark, data_dir))


def category_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.category_classifier_training(_qrels(spark, data_dir), _vectors(spark, data_dir))


def document_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.document_kmeans_clusters(spark, _vectors(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.similar_documents(_vectors(spark, data_dir))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.search_documents(_qrels(spark, data_dir), _vectors(spark, data_dir), top_stems_per_category(spark, data_dir))


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.category_rules(_qrels(spark, data_dir))
