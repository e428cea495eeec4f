"""Ranks documents for queries by their shared terms, exactly, with ball trees over sparse vectors.

A document is a vector with one component per term, larger the more often the term occurs in
it and the shorter the document is. A query's vector holds the weights of its terms, larger for rarer ones.
The score is their inner product.

A ball tree keeps similar documents together. Each of its nodes knows their centroid and the distance of the furthest
document from it, so no document below scores more than centroid times query plus that radius times the length of the
query's part that the node has terms for. A search opens the most promising node first and ends when none can beat the best documents so far.
Bounds are rounded up and scores are whole numbers, so the result is that of scoring every document.

Only terms of queries matter for a score, so the rest of a document is left out of its vector.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.decontaminate import words
from keelson.plans.storage import checkpointed

#: Documents, and terms of documents, that one tree holds on average.
TREE_DOCS, TREE_TERMS = 4096, 1 << 19
_LEAF = 64
#: Size of the bit map that tells which terms occur in queries.
FILTER_BITS = 1 << 23
#: A seldom term's weight, how fast repeats of a term add less, and the share of length that counts.
SCALE, SATURATION, LENGTH_PERCENT = 1000, 8, 75
_ONE = 1_000_000_000


class BallTree:
    """Documents as sparse vectors: those of document i are ``terms`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``.

    Every document has a term. Values are positive whole numbers.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.n_terms, sizes = n_terms, np.diff(starts)
        length = np.add.reduceat(values.astype(float) ** 2, starts[:-1])
        order, self.nodes = np.arange(len(ids)), []
        todo = [(0, len(ids), -1)]
        while todo:
            start, stop, parent = todo.pop()
            own = order[start:stop]
            at = _entries(starts[own], sizes[own])
            first = np.concatenate(([0], np.cumsum(sizes[own])[:-1]))
            mine, x = terms[at], values[at].astype(float)
            centre = np.bincount(mine, x, n_terms) / len(own)
            far = self._distances(length[own], mine, x, first, centre)
            kept = np.flatnonzero(centre)
            number = len(self.nodes)
            # The error of a distance is far below this share of the lengths that it comes from.
            radius = np.sqrt(far.max() + 1e-9 * (length[own].max() + centre @ centre))
            self.nodes.append([start, stop, kept, centre[kept], radius, []])
            if parent >= 0:
                self.nodes[parent][5].append(number)
            if len(own) <= _LEAF or not far.max() > 1e-6 * length[own].max():
                continue
            # Between the document furthest from the centre and the one furthest from that, halves are cut in the middle.
            one = self._dense(starts, terms, values, own[np.argmax(far)])
            two = self._dense(starts, terms, values, own[np.argmax(self._distances(length[own], mine, x, first, one))])
            side = np.add.reduceat(x * (one - two)[mine], first)
            order[start:stop] = own[np.argsort(side, kind="stable")]
            half = (start + stop) // 2
            todo += [(start, half, number), (half, stop, number)]
        at = _entries(starts[order], sizes[order])
        self.ids, self.terms, self.values = ids[order], terms[at], values[at]
        self.starts = np.concatenate(([0], np.cumsum(sizes[order])))

    def _dense(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, i: int) -> np.ndarray:
        return np.bincount(terms[starts[i]:starts[i + 1]], values[starts[i]:starts[i + 1]], self.n_terms)

    @staticmethod
    def _distances(length: np.ndarray, terms: np.ndarray, x: np.ndarray, first: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances of documents to a dense point."""
        return np.maximum(length - 2 * np.add.reduceat(x * point[terms], first) + point @ point, 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores above 0 of the ``k`` best documents, best first, ties by id; different terms, whole weights."""
        query = np.zeros(self.n_terms, np.int64)
        query[terms] = weights
        rounded = query.astype(float)

        def bound(node: int) -> float:
            _, _, kept, centre, radius, _ = self.nodes[node]
            own = rounded[kept]  # terms that no document below has can't add to a score
            return (own @ centre + np.sqrt(own @ own) * radius) * (1 + 1e-9) + 1

        best_ids, best, worst = np.empty(0, np.int64), np.empty(0, np.int64), 1
        heap = [(-bound(0), 0)]
        while heap and -heap[0][0] >= worst:
            _, node = heapq.heappop(heap)
            start, stop, _, _, _, children = self.nodes[node]
            if children:
                for child in children:
                    value = bound(child)
                    if value >= worst:
                        heapq.heappush(heap, (-value, child))
                continue
            a, b = self.starts[start], self.starts[stop]
            scores = np.add.reduceat(query[self.terms[a:b]] * self.values[a:b], self.starts[start:stop] - a)
            good = np.flatnonzero(scores >= worst)
            if len(good):
                best, best_ids = np.concatenate((best, scores[good])), np.concatenate((best_ids, self.ids[start:stop][good]))
                order = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[order], best_ids[order]
                worst = int(best[-1]) if len(best) == k else 1
        return best_ids, best


def _entries(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all entries of some documents, one after another."""
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


_TERMS = "struct<n:long,terms:array<string>,counts:array<long>>"


def _counted(text: Column, wanted: np.ndarray | None, spark) -> Column:
    """Number of terms of a text, and its different terms with their counts: all, or those the bit map ``wanted`` may hold."""
    shared = spark.sparkContext.broadcast(wanted)
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits, known = shared.value, {}

        def asked(term: bytes) -> bool:
            if term not in known:
                if len(known) > 200_000:
                    known.clear()
                at = xxhash.xxh64_intdigest(term, 42) & (FILTER_BITS - 1)
                known[term] = bits is None or bool(int(bits[at >> 6]) >> (at & 63) & 1)
            return known[term]

        for texts in batches:
            out = []
            for text in texts:
                found = words(text.as_py())
                own = {term: n for term, n in Counter(found).items() if asked(term)}
                out.append({"n": len(found), "terms": [t.decode() for t in own], "counts": [*own.values()]})
            yield pa.array(out, kind)

    return F.arrow_udf(count, _TERMS).asNondeterministic()(text.cast("binary"))


def _bit_map(terms: DataFrame) -> np.ndarray:
    """A bit map of fixed size with the hashes of all ``term`` values."""
    filled = (terms.select(F.xxhash64("term").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("at"))
              .groupBy(F.shiftright("at", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return bits.view(np.uint64)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, tree_docs: int = TREE_DOCS) -> DataFrame:
    """(item_id, rank from 1, doc_id, score): the ``k`` best documents (doc_id, text) for each query (item_id, text).

    Terms are runs of digits, letters and non-ASCII characters, A-Z lower-cased. With N documents that have a term, and df of
    them holding this one, a term weighs floor(1000 ln((2 N + 2) / (2 df + 1))) for each time the query has it. It
    adds as often tf 10**9 // (1000 tf + 8 m), where tf counts it in the document, and m is 100 for a document of mean length,
    longer ones more. Equal scores go by doc_id; documents that score 0 are left out.

    Null and empty texts have no terms, so such queries have no rows. Repeated documents each take a rank, repeated queries are
    answered once, and different texts of one item_id are ranked apart. Documents without a doc_id count for the
    weights, but are no results. Other columns are ignored.

    The documents are dealt out to trees of bounded size, and every query meets every tree.
    """
    spark = docs.sparkSession
    asked = (queries.select("item_id", "text").distinct().select("item_id", _counted(F.col("text"), None, spark).alias("found"))
             .select("item_id", "found.terms", "found.counts").where("size(terms) > 0"))
    # Written once, so the numbers stay the same.
    asked = checkpointed(spark, asked.withColumn("query", F.monotonically_increasing_id()))
    pairs = F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("n")))
    asked_terms = asked.select("query", pairs)
    vectors = checkpointed(spark, docs.select(
        F.col("doc_id").cast("long"), _counted(F.col("text"), _bit_map(asked_terms), spark).alias("found"))
        .select("doc_id", "found.*").where("n > 0"))
    total = vectors.agg(F.count("*").alias("docs"), F.sum("n").alias("terms"), F.sum(F.size("terms")).alias("entries")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 1
    trees = max(1, -(-n_docs // tree_docs), -(-(total["entries"] or 0) // TREE_TERMS))
    known = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(SCALE * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = (asked_terms.join(known, "term").groupBy("query")
                .agg(F.collect_list(F.struct("term", (weight * F.col("n")).alias("w"))).alias("own"))
                .select("query", F.col("own.term").alias("terms"), F.col("own.w").alias("counts")))
    # The documents of a tree come first, then the queries, which need not be held.
    tree = F.pmod(F.xxhash64("doc_id", "n", "terms"), F.lit(trees)).cast("int")
    own = vectors.where("doc_id is not null and size(terms) > 0").select(
        tree.alias("tree"), F.lit(0).alias("kind"), F.col("doc_id").alias("id"), "n", "terms", "counts")
    rows = own.unionByName(weighted.select(
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(1).alias("kind"), F.col("query").alias("id"),
        F.lit(0).cast("long").alias("n"), "terms", "counts"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree, numbers, now = [], None, {}, None
        for batch in batches:
            key = batch.column("tree").to_numpy() * 2 + batch.column("kind").to_numpy()
            for part in np.split(np.arange(len(key)), np.flatnonzero(np.diff(key)) + 1):
                if not len(part):
                    continue
                rows, number, kind = batch.slice(part[0], len(part)), *divmod(int(key[part[0]]), 2)
                if number != now:
                    held, tree, now = [], None, number
                if not kind:
                    held.append(rows)
                    continue
                if held:
                    tree, numbers = _tree(held, n_docs, n_terms)
                    held = []
                if tree:
                    yield _answers(tree, numbers, rows, k)

    found = rows.repartition("tree").sortWithinPartitions("tree", "kind").mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))


def _tree(held: list[pa.RecordBatch], n_docs: int, n_terms: int) -> tuple[BallTree, dict[str, int]]:
    table = pa.Table.from_batches(held)
    terms = table["terms"].combine_chunks()
    coded = terms.flatten().dictionary_encode()
    sizes = np.diff(terms.offsets.to_numpy())
    counts = table["counts"].combine_chunks().flatten().to_numpy()
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * table["n"].to_numpy() * n_docs // n_terms
    values = _ONE * counts // (1000 * counts + SATURATION * np.repeat(length, sizes))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    numbers = {term: i for i, term in enumerate(coded.dictionary.to_pylist())}
    return BallTree(table["id"].to_numpy(), starts, coded.indices.to_numpy(), values, len(numbers)), numbers


def _answers(tree: BallTree, numbers: dict[str, int], queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    out = [(np.empty(0, np.int64),) * 3]
    for query, terms, weights in zip(*(queries.column(c).to_pylist() for c in ("id", "terms", "counts"))):
        own = [(numbers[t], w) for t, w in zip(terms, weights) if t in numbers]
        if own:
            ids, scores = tree.search(*np.array(own, np.int64).T, k)
            out.append((np.full(len(ids), query), ids, scores))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query", "doc_id", "score"])
