"""Finds passages of a benchmark in documents by Wu-Manber multi-pattern search.

Benchmark items are cut into windows of consecutive words, and documents are
searched for all windows at once. The search looks at the last few characters
of the place where a window could end: a shift table says how far it may jump
ahead without missing one, and only where it says zero are the windows
filed under those characters compared with the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.plans.storage import checkpointed

WINDOW_WORDS = 10
#: Benchmark text, in bytes, that one pass over the documents searches for.
BYTES_PER_PASS = 16 << 20

#: A-Z become a-z; all other ASCII characters that aren't letters or digits separate words.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and any non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_LETTERS).split()


def windows(text: bytes | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """Every ``size`` consecutive words, framed by single spaces; a shorter text is one window."""
    found = words(text)
    return {b" " + b" ".join(found[i:i + size]) + b" " for i in range(max(1, len(found) - size + 1))} if found else set()


class WindowSearch:
    """Search tables over windows of similar length: the shortest has over half as many bytes as the longest."""

    def __init__(self, patterns: dict[bytes, set]):
        self.patterns = patterns
        self.reach = min(map(len, patterns))
        self.block = max(2, min(8, self.reach // 3))
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.reach + 1):
                block, jump = pattern[end - self.block:end], self.reach - end
                self.shift[block] = min(jump, self.shift.get(block, jump))
            self.ending[pattern[self.reach - self.block:self.reach]].append(pattern)

    def find(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """(start, end, window) of every occurrence, starts ascending."""
        reach, block, shift, longest = self.reach, self.block, self.shift.get, self.reach - self.block + 1
        end, size = reach, len(text)
        while end <= size:
            jump = shift(text[end - block:end], longest)
            if jump:
                end += jump
                continue
            start = end - reach
            for pattern in self.ending[text[end - block:end]]:
                if text.startswith(pattern, start):
                    yield start, start + len(pattern), pattern
            end += 1


def _search_tables(items: list[tuple], size: int) -> list[WindowSearch]:
    by_length: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        for window in windows(text, size):
            by_length[len(window).bit_length()][window].add(item_id)
    return [WindowSearch(patterns) for patterns in by_length.values()]


def _search(tables: list[WindowSearch], text: bytes | None, spans: list, items: list) -> dict:
    """Adds what the tables find in a text to word spans and items that are known already."""
    found = words(text)
    joined, hits, known = b" " + b" ".join(found) + b" ", [], {x for x in items or ()}
    for table in tables:
        for start, end, window in table.find(joined):
            known |= table.patterns[window]
            if hits and hits[-1][0] <= start < hits[-1][1]:
                hits[-1][1] = max(hits[-1][1], end)
            else:
                hits.append([start, end])
    new, at, word = [], 0, 0
    for start, end in sorted(hits):
        word += joined.count(b" ", at, start)
        new.append((word, word + joined.count(b" ", start, end) - 1))
        at = start
    merged: list[list[int]] = []
    for start, end in sorted([*new, *((x["start"], x["end"]) for x in spans or ())]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return {"n_words": len(found), "spans": [{"start": a, "end": b} for a, b in merged],
            "items": sorted(known - {None})}


def _passes(benchmark: DataFrame, bytes_per_pass: int) -> Iterator[list[tuple]]:
    """The benchmark's (item_id as text, text) rows in groups of bounded size, one on the driver at a time."""
    rows, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    whole = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if whole > bytes_per_pass:  # the driver takes a partition at a time
        items = items.repartition(-(-whole // bytes_per_pass))
    for item_id, text in items.toLocalIterator():
        if rows and size + len(text) > bytes_per_pass:
            yield rows
            rows, size = [], 0
        rows.append((item_id, bytes(text)))
        size += len(text)
    yield rows  # an empty last pass still counts the words


def _stored_hits(docs: DataFrame, items: list[tuple], size: int) -> DataFrame:
    """(hash, found): passages of ``items`` by the hash of the text that has them, as a stored table."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    text = F.col("text").cast("binary")
    found = _searcher(shared, size)(text, F.lit(None).cast(_PASSAGES))
    hits = checkpointed(docs.sparkSession, docs.select(F.md5(text).alias("hash"), found.alias("found"))
                        .where("size(found.spans) > 0"))
    shared.destroy()
    return hits


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                            bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """``docs`` with a column ``passages``: {n_words, spans of [start, end) word positions, items}.

    spans covers every word inside an occurrence of a window of ``benchmark``
    (item_id, text), without overlaps; items has the ids, as text, of items with such windows.
    Null texts have no words. A benchmark row without an id marks words but
    names no item. A benchmark of more than ``bytes_per_pass`` is searched for in several passes over the
    same rows. Each stores its hits and frees its search tables before the next starts, and the last
    adds up the hits of all. A column of ``docs`` that is called passages is replaced.
    """
    passes = _passes(benchmark, bytes_per_pass)
    last, hits = next(passes), []
    for items in passes:
        hits.append(_stored_hits(docs, last, size))
        last = items
    search, text = _searcher(docs.sparkSession.sparkContext.broadcast(last), size), F.col("text").cast("binary")
    if not hits:
        return docs.drop("passages").withColumn("passages", search(text, F.lit(None).cast(_PASSAGES)))
    known = reduce(DataFrame.unionByName, hits).groupBy("hash").agg(F.struct(
        F.lit(None).cast("long").alias("n_words"), F.flatten(F.collect_set("found.spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("found.items"))).alias("items")).alias("known"))
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "passages"))
    return (docs.select(kept.alias("doc"), text.alias("text"), F.md5(text).alias("hash")).join(known, "hash", "left")
            .select("doc", search(F.col("text"), F.col("known")).alias("passages")).select("doc.*", "passages"))


_PASSAGES = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


def _searcher(items, size: int):
    """A function of (text, known passages) that adds those of the broadcast ``items``."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    passages = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = _search_tables(items.value, size)
        for texts, known in columns:
            before = (x.as_py() or {} for x in known)
            yield pa.array([_search(tables, text.as_py(), old.get("spans"), old.get("items"))
                            for text, old in zip(texts, before)], passages)

    # Filters on a deterministic function's result would run the search a second time.
    return F.arrow_udf(search, _PASSAGES).asNondeterministic()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark."""
    marked = mark_benchmark_passages(docs.select(F.struct("*").alias("doc"), "text"), benchmark, size)
    return marked.where("size(passages.spans) = 0").select("doc.*")
