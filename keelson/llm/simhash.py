"""Near-duplicate documents by SimHash fingerprints, compared many at a time on bit planes.

A fingerprint has one bit per hash bit: set if more than half of the
document's word shingles have it set. Two documents are linked when their
fingerprints differ in at most ``radius`` bits, and linked documents form groups.

Finding the links exactly takes three steps. The 64 bits are cut into blocks,
more than ``radius`` of them, so two close fingerprints agree on at least
``blocks - radius`` whole blocks; each fingerprint is therefore filed once
under every choice of so many blocks. Within a file, fingerprints are stored
as bit planes (one machine word holds the same bit of 64 fingerprints), and the
distances of 64 fingerprints to another are counted together with carry-save
adders. A word is given up once all its 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.plans.graph import connected_components
from keelson.plans.storage import checkpointed

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints that one comparison task takes of each of two parts of a crowded file.
PART_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], gaps + 1))[: len(words) - size + 1].tolist()
    stops = np.concatenate((gaps, [len(joined)]))[size - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(i, i + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], stops[part])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of ``docs`` (doc_id, text)."""
    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def _blocks(count: int, radius: int) -> int:
    """The fewest blocks whose files hold about 64 unrelated fingerprints at most."""
    blocks = radius + 1
    while (64 // blocks) * (blocks - radius) < 32 and count > 64 << ((64 // blocks) * (blocks - radius)):
        blocks += 1
    return blocks


def _masks(blocks: int, radius: int) -> list[int]:
    """Bit masks (signed) of every choice of ``blocks - radius`` of the blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    spans = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(x)).view(np.int64)) for x in combinations(spans, blocks - radius)]


def close_pairs(prints: DataFrame, radius: int = RADIUS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Pairs within the radius end up connected; of the pairs in one file only
    a spanning set is returned. A file of more than ``part_rows`` fingerprints is
    cut into parts, and every two parts are compared in a task of their own.
    """
    masks = _masks(_blocks(prints.count(), radius), radius)
    file = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                               for i, m in enumerate(masks))))
    filed = prints.select("fingerprint", file.alias("file"))
    crowded = filed.groupBy("file").count().where(F.col("count") > part_rows)
    parts = F.coalesce(F.ceil(F.col("count") / part_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = (filed.join(crowded, "file", "left").withColumn("parts", parts)
             .select("fingerprint", "file", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 2), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            rows = np.concatenate((rest, rows))
            whole = np.searchsorted(rows[:, 1], rows[-1, 1])  # the last cell may go on in the next batch
            yield _linked(rows[:whole], radius)
            rest = rows[whole:]
        yield _linked(rest, radius)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def _linked(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links between rows (fingerprint, cell), sorted by cell, to the first row of their group."""
    prints, root = np.ascontiguousarray(rows[:, 0]).view(np.uint64), np.arange(len(rows))
    for i, j in _matches(prints, rows[:, 1], radius):
        while (root[i] != root[j]).any():
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
            root = root[root]
    while (root != root[root]).any():
        root = root[root]
    moved = np.flatnonzero(root != np.arange(len(rows)))
    return pa.RecordBatch.from_arrays([pa.array(rows[moved, 0]), pa.array(rows[root[moved], 0])], ["a", "b"])


def _matches(prints: np.ndarray, cells: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs i < j of one cell whose fingerprints differ in at most ``radius`` bits."""
    n = len(prints)
    if n < 2:
        return
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    planes = np.stack([np.packbits(((padded >> np.uint64(p)) & np.uint64(1)).astype(bool), bitorder="little").view("<u8")
                       for p in range(64)])
    end = np.searchsorted(cells, cells, side="right")
    index = np.arange(n)
    words = np.where(end > index + 1, (end - 1) // 64 - (index + 1) // 64 + 1, 0)
    before = np.concatenate(([0], np.cumsum(words)))
    for start in range(0, before[-1], _PAIRS_AT_ONCE):
        pair = np.arange(start, min(start + _PAIRS_AT_ONCE, before[-1]))
        row = np.searchsorted(before, pair, side="right") - 1
        word = (row + 1) // 64 + pair - before[row]
        first, last = np.maximum(row + 1 - word * 64, 0), np.minimum(end[row] - word * 64, 64)
        every = np.uint64(0xFFFFFFFFFFFFFFFF)
        lanes = (every << first.astype(np.uint64)) & (every >> (64 - last).astype(np.uint64))
        near, kept = _within(planes, prints[row], word, lanes, radius)
        bits = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(bits)
        yield row[kept[at]], word[kept[at]] * 64 + lane


def _within(planes: np.ndarray, wanted: np.ndarray, word: np.ndarray, lanes: np.ndarray,
            radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each (wanted, word): which of the word's lanes differ in at most ``radius`` bits.

    Returns the non-empty lane sets and their positions in the input.
    """
    kept, digits = np.arange(len(word)), max(1, radius.bit_length())
    count = [np.zeros(len(word), np.uint64) for _ in range(digits + 1)]  # the last digit stays set once reached
    for p in range(64):
        carry = planes[p, word] ^ (np.uint64(0) - ((wanted >> np.uint64(p)) & np.uint64(1)))
        for d in range(digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        count[digits] |= carry
        if p % 8 == 7:
            over, equal = count[digits].copy(), ~count[digits]
            for d in reversed(range(digits)):
                if radius >> d & 1:
                    equal &= count[d]
                else:
                    over |= equal & count[d]
                    equal &= ~count[d]
            lanes = lanes & ~over
            alive = np.flatnonzero(lanes)
            if len(alive) < len(lanes):
                kept, word, wanted, lanes = kept[alive], word[alive], wanted[alive], lanes[alive]
                count = [c[alive] for c in count]
    return lanes, kept


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs`` (doc_id, text).

    fingerprint has 16 lower-case hex digits. component_id is the smallest
    doc_id that a chain of links reaches, the row's own included. A null text
    has no words, hence fingerprint 0, and links like any other. Repeated
    doc_ids each get their row. A null doc_id is never a component_id unless
    the whole group has none, and then it is null. Other columns are ignored.
    """
    spark = docs.sparkSession
    marked = checkpointed(spark, fingerprints(docs, shingle_words))
    prints = checkpointed(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(close_pairs(prints, radius)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest doc_id.

    Of different texts with that doc_id the one of the smallest hash stays, and of repeated rows one. Rows
    without a doc_id can't be told apart from others of their group and stay.
    """
    # A doc_id may have texts in several groups, so the text's hash is part of a document's name.
    named = docs.select(F.struct("*").alias("doc"), F.when(F.col("doc_id").isNotNull(), F.struct(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"))).alias("name"))
    groups = near_duplicate_groups(named.select(F.col("name").alias("doc_id"), "doc.text"), shingle_words, radius)
    first = checkpointed(docs.sparkSession, groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("name"))
                         .agg(F.count("*").alias("n")))
    once, several = first.where("n = 1").select("name"), first.where("n > 1").select("name")
    return (named.join(once, "name", "left_semi")
            .unionByName(named.join(several, "name", "left_semi").dropDuplicates(["name"]))
            .unionByName(named.where("name is null")).select("doc.*"))
