"""Streaming term-category relevance over arriving category and vector lines.

Both inputs are folders of arriving line files (file, line_no, line) read
with an explicit schema; the dictionary is a static table. Each micro-batch
of lines, from either input, is merged into the stored per-document pair
state and counts by ``keelson.plans.incremental_relevance``, under the ids of
stream and micro-batch, so a document's categories and vector can arrive in any
order and a replayed micro-batch changes nothing. Malformed lines are
quarantined in the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.plans.incremental_relevance import merge_corpus_lines

LINE_SCHEMA = "file string, line_no bigint, line string"


def read_line_stream(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Line-table rows from files arriving in ``source``."""
    return spark.readStream.schema(LINE_SCHEMA).format(fmt).load(source).select("file", "line_no", "line")


def start_term_category_relevance(spark: SparkSession, qrels_source: str, vectors_source: str,
                                  stem_lines: DataFrame, store_root: str, checkpoint: str,
                                  fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Keeps the stored relevance table current while corpus lines stream in."""
    lines = (read_line_stream(spark, qrels_source, fmt).withColumn("input", F.lit("qrels"))
             .unionByName(read_line_stream(spark, vectors_source, fmt).withColumn("input", F.lit("vectors"))))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            qrels = batch.filter(F.col("input") == "qrels").drop("input")
            vectors = batch.filter(F.col("input") == "vectors").drop("input")
            # Another stream on the same store counts its micro-batches from 0 as well.
            stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            merge_corpus_lines(batch.sparkSession, store_root, f"{stream}-{batch_id}", qrels, vectors, stem_lines)
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
