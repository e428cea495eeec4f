"""Removes long passages that occur more than once in a corpus, by column-wise suffix sorting.

A byte goes if any string of ``length`` bytes that covers it also starts somewhere else.
Three steps find those strings without comparing all suffixes of all texts:

1. Anchors. Every string of that length contains an anchor, a place chosen by content
   alone: its substring of a third of the length with the smallest hash. Equal strings have equal
   anchors at the same distance from their start. An anchor's context holds all strings that it stands for. Contexts
   that occur twice are repeats as a whole; anchors that occur once are done with.
2. Columns. The different contexts of one anchor become rows, aligned at the anchor. Equal strings now
   start in the same column. Columns are added from right to left, one symbol of each row a
   round. Each round updates the order of all suffixes that start there by sorting on the new symbol
   alone (read in the order before, the column is the collection's Burrows-Wheeler transform) and the common prefix
   lengths of neighbours. Where one reaches ``length``, a repeat starts.
3. The repeats of each document are joined to it, and what they cover is cut out.

Rows meet by anchor, so the sorting is split over any number of tasks. A very common anchor
would overload one; for those, every string is told by a hash of its own instead.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.plans.storage import checkpointed

LENGTH = 200
#: Occurrences of an anchor up to which its different contexts are sorted together.
CROWD = 50_000
#: Size of the bit map that tells which documents can be left out of a shuffle.
FILTER_BITS = 1 << 25
#: Rows that one round of sorting handles at most, except for a single anchor's.
ROWS_AT_ONCE = 1 << 16
_STARTS_AT_ONCE = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_OUTSIDE = 256


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, b)))) for b in (_BASE, inverse))


def _mixed(x: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def substring_hashes(text: np.ndarray, size: int, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A 64-bit hash of every substring of ``size`` bytes."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[0][:len(text)])))
    return _mixed((sums[size:] - sums[:-size]) * powers[1][:len(text) - size + 1])


def anchors(text: bytes, length: int, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors: of each string of ``length`` bytes the leftmost smallest third."""
    size = length // 3
    places, hashes = [], []
    for start in range(0, len(text) - length + 1, _STARTS_AT_ONCE):
        part = np.frombuffer(text, np.uint8, min(_STARTS_AT_ONCE + length - 1, len(text) - start), start)
        own = substring_hashes(part, size, powers)
        low = (own & ~np.uint64((1 << 20) - 1)) | np.arange(len(own), dtype=np.uint64)  # ties go to the left
        width, span = length - size + 1, 1
        while span * 2 <= width:
            low, span = np.minimum(low[:-span], low[span:]), span * 2
        if span < width:
            low = np.minimum(low[:len(low) - width + span], low[width - span:])
        at = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
        at = at[np.concatenate(([True], at[1:] != at[:-1]))]
        places.append(at + start)
        hashes.append(own[at])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first].view(np.int64)


def repeats_by_column(rows: np.ndarray, length: int) -> np.ndarray:
    """For each row and column: whether the string of ``length`` symbols from there is in that column of another row.

    ``rows`` is a matrix of symbols, where _OUTSIDE stands for places outside a text; strings with one don't count.
    """
    n, width = rows.shape
    order, common = np.arange(n), np.zeros(n, np.uint16)  # common[i]: prefix shared by the i-th suffix and the one before
    found = np.zeros((width, n), bool)
    columns = np.ascontiguousarray(rows.T)
    inside = np.zeros(n, np.int64)
    for column in range(width - 1, -1, -1):
        symbols = columns[column]
        new = symbols[order]
        moved = np.argsort(new, kind="stable")
        tables, span = [common], 1
        while span * 2 <= n:
            tables.append(np.minimum(tables[-1][:-span], tables[-1][span:]))
            span *= 2
        # Two suffixes that are now neighbours share the least of all common prefixes that lay between them.
        before, after = moved[:-1], moved[1:]
        same = np.flatnonzero(new[before] == new[after])
        low, high = before[same] + 1, after[same]
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        common = np.zeros(n, np.uint16)
        for k in np.unique(level).tolist():
            at = level == k
            least = np.minimum(tables[k][low[at]], tables[k][high[at] - (1 << k) + 1])
            common[same[at] + 1] = np.minimum(least + 1, length)
        order = order[moved]
        inside = np.where(symbols == _OUTSIDE, 0, inside + 1)
        long = np.flatnonzero(common >= length)
        found[column, order[long]] = found[column, order[long - 1]] = True
        found[column] &= inside >= length
    return found.T


def _occurrences(texts: DataFrame, length: int) -> DataFrame:
    """Anchors with their contexts, and what each text of ``texts`` (key, body) repeats by itself.

    Of equal contexts in one text the first is returned, with their number n. What all of them cover
    follows in rows that have a start and a stop, but no anchor.
    """
    reach = length - length // 3

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, digest = _powers(_STARTS_AT_ONCE + length), xxhash.xxh3_64_intdigest
        for batch in batches:
            parts = []
            for key, body in zip(batch.column("key").to_numpy().tolist(), batch.column("body")):
                text = body.as_py()
                at, anchor = anchors(text, length, powers)
                if not len(at):
                    continue
                context = np.array([digest(text[max(0, p - reach):p + length], min(p, reach)) for p in at.tolist()],
                                   np.uint64).view(np.int64)
                _, first, which, n = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
                parts.append((np.full(len(first), key), anchor[first], context[first], at[first], n, np.full(len(first), -1)))
                again = at[n[which] > 1]
                if len(again):
                    start, stop = _joined(np.maximum(again - reach, 0), np.minimum(again + length, len(text)))
                    none = np.zeros(len(start), np.int64)
                    parts.append((none + key, none, none, start, none, stop))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)],
                                                 ["key", "anchor", "context", "at", "n", "stop"])

    return texts.mapInArrow(find, "key long, anchor long, context long, at long, n long, stop long")


def _joined(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs that ascending spans of equal length cover."""
    new = np.concatenate(([True], start[1:] > stop[:-1]))
    return start[new], stop[np.concatenate((new[1:], [True]))]


def _likely(keys: DataFrame, column: str = "key") -> Column:
    """A test of ``column`` that holds for every ``key`` of ``keys``, and for few others unless there are very many.

    It is a bit map of fixed size, so it can go to every task however large the corpus is.
    """
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (keys.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def likely(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            own = batch.to_numpy(zero_copy_only=False) & (FILTER_BITS - 1)
            yield pa.array(shared.value[own >> 6] >> (own & 63) & 1 == 1)

    return likely(column)


def repeated_spans(texts: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(key, spans): for the rows of ``texts`` (key, body) that have any, the spans (start, stop) that repeats cover.

    Spans are in order, but may overlap, and the last may end after the text.
    """
    spark, reach = texts.sparkSession, length - length // 3
    places = checkpointed(spark, _occurrences(texts, length))
    anchored = places.where("stop < 0")
    # Most anchors occur once; what is known of the others is summed up before it moves, however common one is.
    common = checkpointed(spark, anchored.groupBy("anchor").agg(
        F.sum("n").alias("times"), (F.min("context") != F.max("context")).alias("rivals")).where("times > 1"))
    contexts = (anchored.where(_likely(common.select(F.col("anchor").alias("key")), "anchor")).groupBy("anchor", "context")
                .agg(F.sum("n").alias("n"), F.min_by(F.struct("key", "at"), "key").alias("owner"))
                .join(common, "anchor").where("n > 1 or rivals"))
    contexts = checkpointed(spark, contexts)
    wanted = contexts.where("rivals").select(
        "owner.key", F.struct("anchor", "n", "owner.at", (F.col("times") > crowd).alias("crowded")).alias("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"key": pa.int64(), "anchor": pa.int64(), "n": pa.int64(), "at": pa.int64(), "around": pa.binary()}
        for batch in batches:
            out = []
            for key, body, chosen in zip(*(batch.column(c) for c in ("key", "body", "rows"))):
                key, text, single = key.as_py(), body.as_py(), {}
                for row in chosen.as_py():
                    at = row["at"]
                    if not row["crowded"]:
                        out.append((key, row["anchor"], row["n"], at, text[max(0, at - reach):at + length]))
                        continue
                    for start in range(max(0, at - reach), min(at, len(text) - length) + 1):
                        single[start] = min(row["n"], single.get(start, row["n"]))
                for start, n in single.items():
                    digest = hashlib.blake2b(text[start:start + length], digest_size=16).digest()
                    out.append((key, int.from_bytes(digest[:8], "little", signed=True), n, start, digest[8:]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds.values())], [*kinds])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            held.append(batch)
            n_held += len(batch)
            if n_held < ROWS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            names = table["anchor"].to_numpy()
            whole = int(np.searchsorted(names, names[-1]))  # the last anchor may go on in the next batch
            if not whole and len(table["around"][0].as_py()) < length:
                whole = len(table) - 1  # of single strings, one is enough for those to come
                yield from spans(table)
            elif whole:
                yield from spans(table.slice(0, whole))
            held = table.slice(whole).combine_chunks().to_batches()
            n_held = len(table) - whole
        if held:
            yield from spans(pa.Table.from_batches(held))

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Repeats in contexts that occur once; the others are repeats as a whole."""
        long = np.array([len(x.as_py()) >= length for x in table["around"]])
        for whole, part in ((True, table.filter(pa.array(long))), (False, table.filter(pa.array(~long)))):
            if len(part):
                at, once = part["at"].to_numpy(), part["n"].to_numpy() == 1
                if whole:
                    row, first, last = _runs(part["around"], at, length, reach)
                    start, stop = at[row] - reach + first, at[row] - reach + last + length
                else:
                    strings = [*zip(part["anchor"].to_pylist(), part["around"].to_pylist())]
                    times = Counter(strings)
                    row = np.array([i for i, x in enumerate(strings) if times[x] > 1], np.int64)
                    start, stop = at[row], at[row] + length
                keep = once[row]
                yield from pa.table({"key": part["key"].take(pa.array(row[keep])), "start": start[keep],
                                     "stop": stop[keep]}).to_batches()

    docs = texts.where(_likely(wanted.select("key")))
    rows = (docs.join(wanted.groupBy("key").agg(F.collect_list("row").alias("rows")), "key").select("key", "body", "rows")
            .mapInArrow(cut, "key long, anchor long, n long, at long, around binary"))
    partly = rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "key long, start long, stop long")
    whole = (places.where("stop < 0").join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"])
             .select("key", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + length).alias("stop")))
    alone = places.where("stop >= 0").select("key", F.col("at").alias("start"), "stop")
    return (partly.unionByName(whole).unionByName(alone).groupBy("key")
            .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))


def _runs(around: pa.ChunkedArray, at: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, ...]:
    """Row, first and last column of each run of columns where repeats start."""
    grid = np.full((len(around), reach + length), _OUTSIDE, np.uint16)
    for row, first, text in zip(grid, np.maximum(reach - at, 0).tolist(), around):
        text = text.as_py()
        row[first:first + len(text)] = np.frombuffer(text, np.uint8)
    change = np.diff(np.pad(repeats_by_column(grid, length), ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(change == 1)
    return row, first, np.nonzero(change == -1)[1] - 1


def cut_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) per row of ``docs`` (doc_id, text).

    spans lists the removed runs [start, stop) of UTF-8 bytes, apart from each other; kept has the remaining
    bytes, which may end inside a character. Strings are judged on the input, within and across
    documents, but never reach from one into the next. Null texts count as empty. Repeated rows are copies
    of each other, so they lose what is long enough. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
    spans = checkpointed(spark, repeated_spans(texts.select("key", "body"), length, crowd))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    kind = pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())])

    def remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bodies, found in columns:
            out = []
            for body, runs in zip(bodies, found):
                body, merged, kept, at = body.as_py(), [], [], 0
                for run in runs.as_py() or ():
                    run["stop"] = min(run["stop"], len(body))
                    if merged and run["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], run["stop"])
                    else:
                        merged.append(run)
                for run in merged:
                    kept.append(body[at:run["start"]])
                    at = run["stop"]
                out.append({"spans": merged, "kept": b"".join([*kept, body[at:]])})
            yield pa.array(out, kind)

    result = "struct<spans:array<struct<start:long,stop:long>>,kept:binary>"
    done = F.arrow_udf(remove, result).asNondeterministic()("body", "spans")
    marked = texts.withColumn("likely", _likely(spans.select("key")))
    size = F.length("body").cast("long").alias("n_bytes")
    none = F.array().cast("array<struct<start:long,stop:long>>").alias("spans")
    return (marked.where("likely").join(spans, "key", "left").select("doc_id", size, done.alias("cut"))
            .select("doc_id", "n_bytes", "cut.*")
            .unionByName(marked.where("not likely").select("doc_id", size, none, F.col("body").alias("kept"))))
