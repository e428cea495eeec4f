"""Nearest neighbours by inner product, with one vantage-point tree per shard of the vectors.

Vectors near the same one of a few chosen vectors, the pivots, share a shard. A sample of all vectors tells at once how
near a query's neighbours must be at least; a shard that lies further from the query than that is skipped.

A vantage-point tree splits its vectors by their distance to one of them: an inner and an
outer half. By the triangle inequality, a search can skip a half that lies further from
the query than its worst neighbour so far. ``factor`` scales how far away a half seems: with
1 the search is exact, and with more it skips halves that could still hold a neighbour. Shards are always skipped exactly.

Inner products turn into distances by one more component, which gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.plans.storage import checkpointed

#: Vectors of one tree, and vectors that every task knows: pivots, and rivals that neighbours must beat.
SHARD_ROWS, SAMPLE = 8192, 4096
_LEAF, _ROWS_AT_ONCE = 256, 1024


class VantageTree:
    """A tree over distinct vectors of equal length; halves are index ranges of one array."""

    def __init__(self, points: np.ndarray):
        self.points, self.order, self.nodes = points, np.arange(len(points)), {}
        todo = [(0, len(points))]
        while todo:
            start, stop = todo.pop()
            if stop - start <= _LEAF:
                continue
            own = self.order[start:stop]
            centre = points[own[0]]
            far = np.sqrt(((points[own] - centre) ** 2).sum(axis=1))
            own[:] = own[np.argsort(far, kind="stable")]
            far.sort()
            half = (stop - start) // 2
            self.nodes[start, stop] = centre, far[half - 1], far[half], far[-1], start + half
            todo += [(start, start + half), (start + half, stop)]
        self.sorted = points[self.order]

    def search(self, queries: np.ndarray, k: int, factor: float, within: np.ndarray) -> list[np.ndarray]:
        """For each query the numbers of the nearest ``k`` points found ``within`` a distance, and of all that tie up to rounding."""
        best = np.repeat(within[:, None], k, axis=1)
        found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in queries]
        length = (queries ** 2).sum(axis=1)

        def visit(start: int, stop: int, who: np.ndarray) -> None:
            if not len(who):
                return
            if (start, stop) not in self.nodes:
                leaf = self.sorted[start:stop]
                far = np.sqrt(np.maximum(length[who, None] + (leaf ** 2).sum(axis=1) - 2 * queries[who] @ leaf.T, 0))
                best[who] = np.sort(np.concatenate((best[who], far), axis=1), axis=1)[:, :k]
                rows, at = np.nonzero(far <= best[who, -1:] + _SLACK)
                cuts = np.searchsorted(rows, np.arange(1, len(who)))
                for q, places, own in zip(who.tolist(), np.split(at, cuts), np.split(far[rows, at], cuts)):
                    found[q].append((places + start, own))
                return
            centre, inner, outer, edge, middle = self.nodes[start, stop]
            far = np.sqrt(((queries[who] - centre) ** 2).sum(axis=1))
            gaps = np.maximum(far - inner, 0), np.maximum(np.maximum(outer - far, far - edge), 0)
            near = gaps[0] <= gaps[1]
            halves = (start, middle), (middle, stop)
            for side, first in ((0, near), (1, ~near), (1, near), (0, ~near)):
                visit(*halves[side], who[first & (gaps[side] * factor <= best[who, -1] + _SLACK)])

        visit(0, len(self.order), np.arange(len(queries)))
        out = []
        for parts, worst in zip(found, best[:, -1]):
            places, far = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, int), np.empty(0))
            out.append(self.order[places[far <= worst + _SLACK]])
        return out


#: Distances this close count as ties until the exact inner products decide.
_SLACK = 1e-6


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


class Pivots:
    """The sample that every task knows, in the space where all vectors have the length of the ``longest``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, n_pivots: int, longest: float):
        self.ids, self.longest, self.n_pivots = ids, longest, n_pivots
        self.points = self.lifted(points)

    def lifted(self, points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (points ** 2).sum(axis=1), 0))
        return np.column_stack([points, rest]) / self.longest

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Of points of length 1 to the sample."""
        return np.sqrt(np.maximum(2 - 2 * points @ self.points.T, 0))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector, and how far it is."""
        far = np.concatenate([self.distances(self.lifted(vectors[i:i + _ROWS_AT_ONCE]))[:, :self.n_pivots]
                              for i in range(0, len(vectors), _ROWS_AT_ONCE)])
        nearest = far.argmin(axis=1)
        return nearest, far[np.arange(len(far)), nearest]

    def reach(self, ids: np.ndarray, queries: np.ndarray, k: int, radius: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """For each query, how near its ``k`` neighbours are at least, and the pivots whose vectors may be that near."""
        for start in range(0, len(ids), _ROWS_AT_ONCE):
            part = queries[start:start + _ROWS_AT_ONCE]
            far = self.distances(np.column_stack([part / np.sqrt((part ** 2).sum(axis=1))[:, None], np.zeros(len(part))]))
            gaps = far[:, :self.n_pivots] - radius
            far[ids[start:start + _ROWS_AT_ONCE, None] == self.ids] = np.inf
            within = np.partition(far, k - 1, axis=1)[:, k - 1] if k <= far.shape[1] else np.full(len(part), np.inf)
            for row, bound in zip(gaps, within.tolist()):
                yield bound, np.flatnonzero(row <= bound + _SLACK)


class Shard:
    """The tree of one shard, with the ids and number of copies of each distinct vector."""

    def __init__(self, parts: list[pa.RecordBatch], pivots: Pivots):
        table = pa.Table.from_batches(parts).sort_by("vec_id")
        points = _vectors(table["embedding"].combine_chunks())
        _, first, same = np.unique(points.view(f"V{points.shape[1] * 8}")[:, 0], return_index=True, return_inverse=True)
        order = np.argsort(same, kind="stable")
        self.ids, self.copies = table["vec_id"].to_numpy()[order], table["copies"].to_numpy()[order]
        self.starts = np.searchsorted(same[order], np.arange(len(first) + 1))
        self.points, self.point_of = points[first], same[order]
        self.by_id = np.argsort(self.ids, kind="stable")
        self.tree = VantageTree(pivots.lifted(self.points))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, within: np.ndarray, k: int, factor: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of the best ``k`` vectors found for each query, without those of its own id."""
        unit = np.column_stack([queries / np.sqrt((queries ** 2).sum(axis=1))[:, None], np.zeros(len(queries))])
        # As many points as hold the query's own id may drop out, so that many more are searched for.
        own = np.searchsorted(self.ids[self.by_id], ids, "right") - np.searchsorted(self.ids[self.by_id], ids, "left")
        found: list = [None] * len(ids)
        for more in np.unique(own):
            who = np.flatnonzero(own == more)
            for q, near in zip(who.tolist(), self.tree.search(unit[who], k + int(more), factor, within[who])):
                found[q] = near
        for query, own_id, near in zip(queries, ids, found):
            scores = (self.points[near] * query).sum(axis=1)
            rows = _ranges(self.starts[near], np.minimum(self.starts[near + 1], self.starts[near] + k + 1))
            scores = np.repeat(scores, np.minimum(self.starts[near + 1] - self.starts[near], k + 1))
            others = self.ids[rows] != own_id
            rows, scores = rows[others], scores[others]
            rows, scores = np.repeat(rows, self.copies[rows]), np.repeat(scores, self.copies[rows])
            best = np.lexsort((self.ids[rows], -scores))[:k]
            yield self.ids[rows[best]], scores[best]


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return np.concatenate([np.arange(a, b) for a, b in zip(starts.tolist(), stops.tolist())] or [np.empty(0, np.int64)])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
                       shard_rows: int = SHARD_ROWS, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): for each query the ``k`` vectors of largest inner product.

    Both tables have vec_id and embedding. A query's own vec_id is no neighbour of it; ties go
    to the smaller vec_id, and a query with fewer than ``k`` others gets them all. Rows whose vec_id or vector is null,
    or whose vector is all zero or holds a null or non-finite component, take no part. All vectors need one length.
    ``factor`` over 1 makes the search faster and inexact. Of repeated vectors each counts; a repeated query is
    answered once, and different queries of one vec_id are ranked apart.

    Each shard's tree is built once, and queries pass by it as a stream. Of equal vectors only those with the
    ``k + 1`` smallest ids can be neighbours, so however many there are, few are searched.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
        return (df.select(F.col("vec_id").cast("long"), x.alias("embedding"))
                .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
                .where(~bad & F.exists("embedding", lambda c: c != 0)))

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, c: a + c * c))
    among_equals = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    own = checkpointed(spark, usable(vectors).groupBy("vec_id", "embedding").agg(F.least(F.count("*"), F.lit(k)).alias("copies"))
                       .withColumn("place", among_equals).where(F.col("place") <= k + 1).drop("place"))
    known = own.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    names = "query_id long, rank int, vec_id long, score double"
    if not known["n"]:
        return spark.createDataFrame([], names)
    chosen = own.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id", "embedding"), "vec_id").limit(sample).toArrow()
    pivots = Pivots(chosen["vec_id"].to_numpy(), _vectors(chosen["embedding"].combine_chunks()),
                    min(len(chosen), -(-known["n"] // shard_rows)), known["longest"])
    shared = spark.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pivot, far = shared.value.place(_vectors(batch)) if len(batch) else (np.empty(0, int), np.empty(0))
            yield pa.StructArray.from_arrays([pa.array(pivot, pa.int32()), pa.array(far, pa.float64())], ["pivot", "far"])

    placed = checkpointed(spark, own.withColumn(
        "at", F.arrow_udf(place, "struct<pivot:int,far:double>").asNondeterministic()("embedding")).select("vec_id", "embedding", "copies", "at.*"))
    spread = {r["pivot"]: r for r in placed.groupBy("pivot").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect()}
    radius = np.array([spread[p]["radius"] if p in spread else -np.inf for p in range(pivots.n_pivots)])
    # A crowded pivot has several shards.
    parts = [-(-spread[p]["n"] // shard_rows) if p in spread else 0 for p in range(pivots.n_pivots)]
    starts = np.concatenate(([0], np.cumsum(parts)))
    table = F.broadcast(spark.createDataFrame([(p, int(starts[p]), n) for p, n in enumerate(parts)], "pivot int, start int, parts int"))

    def reach(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, points in columns:
            found = shared.value.reach(ids.to_numpy(), _vectors(points), k, radius) if len(ids) else ()
            yield pa.array([{"within": bound, "shards": _ranges(starts[near], starts[near + 1])} for bound, near in found],
                           pa.struct([("within", pa.float64()), ("shards", pa.list_(pa.int32()))]))

    asked = usable(queries).distinct().withColumn("at", F.arrow_udf(reach, "struct<within:double,shards:array<int>>").asNondeterministic()(
        "vec_id", "embedding"))
    # A shard's vectors come first, then the queries, which need not be held.
    rows = placed.join(table, "pivot").select(
        (F.col("start") + F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts"))).cast("int").alias("shard"), F.lit(0).alias("kind"),
        "vec_id", "embedding", "copies", F.lit(0.0).alias("within")).unionByName(asked.select(
            F.explode("at.shards").alias("shard"), F.lit(1).alias("kind"), "vec_id", "embedding", F.lit(0).cast("long").alias("copies"), "at.within"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard, now = [], None, None
        for batch in batches:
            key = batch.column("shard").to_numpy() * 2 + batch.column("kind").to_numpy()
            for part in np.split(np.arange(len(key)), np.flatnonzero(np.diff(key)) + 1):
                if not len(part):
                    continue
                own, number, is_query = batch.slice(part[0], len(part)), *divmod(int(key[part[0]]), 2)
                if number != now:
                    held, shard, now = [], None, number
                if not is_query:
                    held.append(own)
                    continue
                if held:
                    shard, held = Shard(held, shared.value), []
                yield _answers(shard, own, k, factor)

    found = rows.repartition("shard").sortWithinPartitions("shard", "kind").mapInArrow(
        search, "query_id long, query long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _answers(shard: Shard, asked: pa.RecordBatch, k: int, factor: float) -> pa.RecordBatch:
    ids, queries = asked.column("vec_id").to_numpy(), _vectors(asked.column("embedding"))
    names = np.array([xxhash.xxh64_intdigest(q.tobytes()) for q in queries], np.uint64).view(np.int64)
    found = [*shard.nearest(ids, queries, asked.column("within").to_numpy(), k, factor)]
    sizes = [len(near) for near, _ in found]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (
        np.repeat(ids, sizes), np.repeat(names, sizes), np.concatenate([near for near, _ in found]),
        np.concatenate([scores for _, scores in found]))], ["query_id", "query", "vec_id", "score"])
