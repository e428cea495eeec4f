"""Mixes sources to target weights by balanced sampling with the cube method.

A source with a target of 1.4 times its size gives each of its documents once, and
four in ten a second time. Which ones, the cube method decides: every document starts
with the probability 0.4, and probabilities are moved in directions that keep the
expected numbers of tokens and of documents as they are, until each is 0 or 1. The
few that no such move can settle meet those of other tasks in a next pass, with some that were kept
back for the end. There the last ones land where a source's tokens stay nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.plans.storage import checkpointed

#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents that one task settles together.
ROWS_PER_TASK = 50_000
#: Documents that each task leaves for the last pass.
RESERVE = 64


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row per source (source, source_size).

    Sources in order of their code points, null last, have the weights in turn and share the
    total size by weight. A target stops at ``most`` times its source's size; what is above
    is shared by the rest by weight, until no target is above. The table has one row per
    source, so its order needs a single task.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    limit = F.col("source_size") * float(most)
    own = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                             (turn + 1).cast("int")).alias("weight"))
    # In order of limit / weight, the sources at their limit come first. Each row tells the share per
    # weight if just the rows before it are at theirs; the first share within its own limit is right.
    order = Window.orderBy(limit / F.col("weight"), "weight", F.asc_nulls_last("source"))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    within = own.withColumn("share", share).withColumn("fits", F.col("share") * F.col("weight") <= limit)
    right = F.first(F.when(F.col("fits"), F.col("share")), ignorenulls=True).over(every)
    return within.select("source", "source_size", F.least(right * F.col("weight"), limit).alias("target"))


def settle(chances: np.ndarray, sizes: np.ndarray, seed: int, eps: float = 1e-9) -> np.ndarray:
    """Moves probabilities to 0 or 1, keeping their sum and that of chance times size; at most two stay between.

    Each move goes one way or the other at random, so that every expected value stays as it was.
    """
    random = np.random.default_rng(seed)
    chances, held = chances.astype(float).tolist(), []
    sizes = sizes.astype(float).tolist()
    for i, chance in enumerate(chances):
        if not eps < chance < 1 - eps:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        # The direction that leaves both sums as they are, for three documents.
        u = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min(((1 - chances[j]) / x if x > 0 else -chances[j] / x) for j, x in zip(held, u) if x)
        down = min((chances[j] / x if x > 0 else (chances[j] - 1) / x) for j, x in zip(held, u) if x)
        step = up if random.random() * (up + down) < down else -down
        for j, x in zip(held, u):
            chances[j] += step * x
        held = [j for j in held if eps < chances[j] < 1 - eps]
    return np.round(chances, 12)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rounds the last few, then turns over one document after another while that brings the tokens nearer."""
    out = np.round(chances)
    missing = (chances - out) @ sizes
    for _ in range(len(out)):
        gains = sizes * (1 - 2 * out)
        best = np.argmin(np.abs(missing - gains))
        if abs(missing - gains[best]) >= abs(missing):
            break
        out[best], missing = 1 - out[best], missing - gains[best]
    return out


def _pass(rows: DataFrame, last: bool, reserve: int) -> DataFrame:
    """Settles the rows of each (source, part) together, in the order of ``draw``; all but the last pass spare the first."""
    def run(groups: pa.Table) -> pa.Table:
        order = groups.sort_by([("draw", "ascending"), ("row", "ascending"), ("size", "ascending")])
        sizes = order["size"].to_numpy()
        chances, seed = order["chance"].to_numpy().copy(), order["draw"][0].as_py() & 0xFFFFFFFF
        spared = 0 if last else reserve
        chances[spared:] = settle(chances[spared:], sizes[spared:], seed)
        chances = land(chances, sizes + 0.0) if last else chances
        return order.set_column(order.schema.get_field_index("chance"), "chance", pa.array(chances))

    return rows.groupBy("source", "part").applyInArrow(run, rows.schema)


def mix_sources(docs: DataFrame, weights: Sequence[float], most: int = MOST_COPIES, seed: int = 7,
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per document: doc_id, row, size, source, source_size, target and copies to take.

    size counts words; ``row`` is a hash of the document's id, text and source, by which the input can be
    joined. Targets are those of ``source_targets``. copies is 0 to ``most``; a source's copies times
    sizes add up to its target as nearly as whole documents allow. Equal input gives equal copies, in
    any order of rows; of wholly equal rows each is drawn for itself. Null texts have size 0, and a null source is a
    source. Sources of size 0 have target 0, and their documents are taken once, as they cost nothing.
    """
    spark = docs.sparkSession
    sized = checkpointed(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                            F.xxhash64("doc_id", "text", "source").alias("row")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    plan = checkpointed(spark, targets.join(sources.select(F.col("source").alias("s"), "rows"),
                                            F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    s = plan.select(F.col("source").alias("s"), "source_size", "target", ratio.alias("ratio"),
                    F.ceil(F.col("rows") / rows_per_task).alias("parts"))
    draw = F.xxhash64("row", F.lit(seed))
    rows = (sized.join(s, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "row", "size", "source", "source_size", "target", draw.alias("draw"),
                    F.floor("ratio").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("chance"),
                    F.pmod(F.xxhash64("draw", "doc_id"), F.col("parts")).alias("part")))
    reserve = min(RESERVE, rows_per_task // 10)
    between, settled, parts = "chance > 0 and chance < 1", [], (plan.agg(F.max("rows")).first()[0] or 0) / rows_per_task
    while True:
        rows = checkpointed(spark, _pass(rows, parts <= 1, reserve))
        if parts <= 1:
            settled.append(rows)
            break
        settled.append(rows.where(f"not ({between})"))
        parts *= (reserve + 2) / rows_per_task  # so many of a part are left at most
        rows = rows.where(between).withColumn("part", F.pmod(F.col("draw"), F.lit(int(np.ceil(parts)))))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "row", "size", "source", "source_size", "target",
                      (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def take_mixture(docs: DataFrame, weights: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it: left out, once, or repeated."""
    # Wholly equal rows share a hash. So many of them are taken at least once, twice and so on; the first ones most often.
    least = [F.count_if(F.col("copies") >= times) for times in range(1, most + 1)]
    mix = mix_sources(docs, weights, most).groupBy(F.col("row").alias("hash")).agg(F.array(*least).alias("least"))
    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text", "source").alias("hash"))
    marked = marked.withColumn("nth", F.row_number().over(Window.partitionBy("hash").orderBy("hash")))
    return (marked.join(mix, "hash").select("doc", F.explode(F.filter("least", lambda n: F.col("nth") <= n)))
            .select("doc.*"))
