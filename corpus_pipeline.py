"""Turns raw documents into training shards, in five stages.

Each stage takes the documents that the one before kept. All but the last return the
columns of ``documents``; the last tells the shard and slot of every document that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import decontaminate, mixture, quality, shards, simhash
from keelson.llm.queries import SHARDS, SOURCE_WEIGHTS, table
from keelson.plans.storage import checkpointed


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier finds good."""
    return quality.drop_low_quality(docs, table(spark, data_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them: those of favoured sources may repeat."""
    return mixture.take_mixture(docs, SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shards.shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_documents),
    ("source mixture", mix_by_weight),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(spark, stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
