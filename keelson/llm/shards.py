"""Puts documents into shards that are equally large in bytes, tokens and rows, by vector bin packing.

Equal texts form a group and stay together. A group goes to the shard whose
remaining capacity, as a vector of bytes, tokens and rows, has the highest dot product
with the group's own vector: where there is most room for what the group needs most.

Groups of more than a hundredth of a shard are packed first, all together; there can
be only so many of them. The others are dealt over tasks by a hash, and each task
fills its own even part of what room is left in every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.mixture import word_count
from keelson.plans.storage import checkpointed

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Groups above this part of a shard, in any measure, are packed before all others.
LARGE = 0.01
#: Groups that one task packs, and rows that one task numbers.
ROWS_PER_TASK = 50_000
_MEASURES = ["bytes", "tokens", "rows"]
#: Bytes count most, as shards are to be equally large first of all.
WEIGHTS = np.array([3.0, 1.0, 1.0])


def pack(vectors: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each vector, largest first; ``room`` (shards x measures) is used up.

    Measures count as parts of the total room, times their weights. Ties go to the shard of the lowest number.
    """
    scale = WEIGHTS / np.maximum(room.sum(axis=0), 1e-9)
    needs, left = vectors * scale, room * scale
    placed = np.empty(len(vectors), np.int64)
    for i in np.argsort(-needs.max(axis=1), kind="stable"):
        placed[i] = shard = np.argmax(left @ needs[i])
        left[shard] -= needs[i]
    room[:] = left / scale
    return placed


def shard_documents(docs: DataFrame, shards: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, and slot (gapless from 0 in each shard).

    size is the UTF-8 bytes of the text plus 16; text_crc32 is unsigned. Null texts have no bytes and
    form no group. A group that needs more than a whole shard is cut
    into as many equal pieces as it would fill. Repeated rows are documents of their own. Other
    columns don't matter.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("binary")
    rows = checkpointed(spark, docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), word_count(F.col("text")).alias("tokens"),
        F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text")).alias("group")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"),
                                       F.count("*").alias("rows"))
    groups = checkpointed(spark, groups)
    total = groups.agg(*(F.sum(m).cast("double").alias(m) for m in _MEASURES), F.count("*").alias("groups")).first()
    if not total["groups"]:
        return _numbered(rows.withColumn("shard", F.lit(0)), 1)
    shard = np.maximum([total[m] for m in _MEASURES], 1.0) / shards
    part = F.greatest(*(F.col(m) / float(s) for m, s in zip(_MEASURES, shard)))
    # The parts of all groups sum up to `shards` in each of three measures: at most 3 * shards / LARGE are large.
    large = groups.where(part > LARGE).withColumn("pieces", F.ceil(part).cast("int")).orderBy("group").collect()
    pieces = [(g["group"], [g[m] / g["pieces"] for m in _MEASURES]) for g in large for _ in range(g["pieces"])]
    room = np.tile(shard, (shards, 1))
    placed = pack(np.array([v for _, v in pieces]).reshape(-1, 3), room)
    by_group: dict[int, list[int]] = {}
    for (group, _), at in zip(pieces, placed.tolist()):
        by_group.setdefault(group, []).append(at)
    first = spark.createDataFrame([*by_group.items()], "group long, shards array<int>")

    tasks = -(-total["groups"] // rows_per_task)
    room = np.maximum(room, 0)

    def fill(part: pa.Table) -> pa.Table:
        part = part.sort_by("group")
        own = np.column_stack([part[m].to_numpy() for m in _MEASURES]).astype(float)
        share = own.sum(axis=0) / np.maximum(room.sum(axis=0), 1e-9)
        at = pack(own, room * share)
        return pa.table({"group": part["group"], "shards": pa.array(at[:, None].tolist(), pa.list_(pa.int32()))})

    rest = (groups.where(part <= LARGE).withColumn("task", F.pmod(F.xxhash64("group"), F.lit(tasks)))
            .groupBy("task").applyInArrow(fill, "group long, shards array<int>"))
    piece = F.pmod(F.xxhash64("doc_id"), F.size("shards")) + 1
    # Copies make groups few and rows many, so the parts that are numbered go by rows.
    return _numbered(rows.join(first.unionByName(rest), "group")
                     .withColumn("shard", F.element_at("shards", piece.cast("int"))), -(-int(total["rows"]) // rows_per_task))


def _numbered(rows: DataFrame, parts: int) -> DataFrame:
    """Adds ``slot``: rows are numbered within parts of a shard, and each part starts where the one before ends."""
    spark = rows.sparkSession
    rows = checkpointed(spark, rows.select("doc_id", "size", "text_crc32", "shard",
                                           F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("nth", F.row_number().over(order)).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")))
