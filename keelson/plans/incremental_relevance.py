"""Keeping the term-category relevance table current as corpus files arrive.

State kept under a root folder (see ``keelson.plans.state``): the distinct
(doc, category) and (doc, term) pairs seen so far, which only grow; the counts behind each
relevance row, which are documents per category and term, per category, and per
term; the dictionary; and the names of processed files.

A new batch only reads and writes what it changes. Its new pairs are found by an
anti-join with the stored pairs; co-occurrence grows by
|new DC x all DT| + |old DC x new DT| per (category, term), which joins
only the new pairs' documents; sizes grow by the new pairs' counts. A category's size is part of all its
relevance rows, so scores aren't stored: reading the table joins its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.corpus import (
    TERM_VECTORS, TOPIC_QRELS, doc_categories, doc_terms, jaccard, malformed_in, stem_pairs,
)
from keelson.plans.state import VersionedStore, added_up

DC_SCHEMA = "doc_id string, category string"
DT_SCHEMA = "doc_id string, term_id string"
#: Schema and key of each table of counts; the count comes last.
COUNTS = {"cooccurrence": ("category string, term_id string, n_both bigint", ["category", "term_id"]),
          "category_sizes": ("category string, n_category bigint", ["category"]),
          "term_sizes": ("term_id string, n_term bigint", ["term_id"])}
STEMS_SCHEMA = "term_id string, stem string"
MALFORMED_SCHEMA = "source_table string, file string, line_no bigint, line string, reason string"


def merge_pairs(store: VersionedStore, version: int, new_dc: DataFrame, new_dt: DataFrame,
                stems: DataFrame) -> None:
    """Writes what ``version`` changes, from already de-duplicated new pairs.

    ``new_dc`` and ``new_dt`` must hold only pairs absent from the store.
    The caller commits the version afterwards.
    """
    previous = version - 1
    store.write("doc_categories", version, new_dc)
    store.write("doc_terms", version, new_dt)
    d_dc, d_dt = store.added("doc_categories", DC_SCHEMA, version), store.added("doc_terms", DT_SCHEMA, version)
    old_dc = store.deltas("doc_categories", DC_SCHEMA, previous)
    old_dt = store.deltas("doc_terms", DT_SCHEMA, previous)

    gained = (d_dc.join(old_dt.unionByName(d_dt), "doc_id")
              .unionByName(old_dc.join(d_dt, "doc_id").select("doc_id", "category", "term_id"))
              .groupBy("category", "term_id").agg(F.count("*").alias("n_both")))
    for name, new in (("cooccurrence", gained),
                      ("category_sizes", d_dc.groupBy("category").agg(F.count("*").alias("n_category"))),
                      ("term_sizes", d_dt.groupBy("term_id").agg(F.count("*").alias("n_term")))):
        schema, keys = COUNTS[name]
        stored = store.current(name, schema, keys, previous)
        store.upsert(name, version, added_up(stored, new, keys, new.columns[-1]), keys)
    if _signature(stems) != _signature(store.current("stems", STEMS_SCHEMA, ["term_id", "stem"], previous)):
        store.replace("stems", version, stems)


def _signature(stems: DataFrame) -> tuple:
    return tuple(stems.agg(F.count("*"), F.bit_xor(F.xxhash64("term_id", "stem"))).first())


def merge_corpus_lines(spark: SparkSession, root: str, batch_id: str, qrels: DataFrame,
                       vectors: DataFrame, stem_lines: DataFrame, files: list[str] | None = None) -> bool:
    """Merges newly arrived corpus lines into the stored relevance state.

    Lines may belong to documents seen before, in either input and in any
    order; only pairs not yet stored are added. Malformed lines of the batch
    are kept in the store's ``malformed`` table. Returns False, changing
    nothing, when the batch id was merged before; with ``files``, which the
    caller knows to be new, the id doesn't matter.
    """
    store = VersionedStore(spark, root)
    if files is None and store.has_batch(batch_id):
        return False
    version = store.last_version() + 1
    new_dc = doc_categories(qrels).join(store.deltas("doc_categories", DC_SCHEMA), ["doc_id", "category"],
                                        "left_anti")
    new_dt = doc_terms(vectors).join(store.deltas("doc_terms", DT_SCHEMA), ["doc_id", "term_id"], "left_anti")
    store.write("malformed", version, malformed_in({TOPIC_QRELS: qrels, TERM_VECTORS: vectors}))
    merge_pairs(store, version, new_dc, new_dt, stem_pairs(stem_lines))
    store.commit(version, batch_id, files)
    return True


def merge_corpus_files(spark: SparkSession, root: str, batch_id: str, qrels: DataFrame,
                       vectors: DataFrame, stem_lines: DataFrame) -> bool:
    """Merges the lines of newly arrived corpus files into the stored relevance state.

    ``qrels`` and ``vectors`` are line tables (file, line_no, line) holding one
    or more whole files; files processed before are ignored, so rerunning a
    batch changes nothing. The dictionary is given whole each time. Returns
    whether anything was merged.
    """
    done = VersionedStore(spark, root).processed_files()
    q = qrels.join(done, "file", "left_anti")
    v = vectors.join(done, "file", "left_anti")
    files = sorted(r[0] for r in q.select("file").union(v.select("file")).distinct().collect())
    if not files:
        return False
    return merge_corpus_lines(spark, root, batch_id, q, v, stem_lines, files)


def stored_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed corpus line quarantined by the merges so far."""
    return VersionedStore(spark, root).deltas("malformed", MALFORMED_SCHEMA)


def stored_relevance(spark: SparkSession, root: str) -> DataFrame:
    """The relevance table as of the last merged batch."""
    store = VersionedStore(spark, root)
    version = store.last_version()
    both, n_category, n_term = (store.current(name, *COUNTS[name], version) for name in COUNTS)
    stems = store.current("stems", STEMS_SCHEMA, ["term_id", "stem"], version)
    return (both.join(n_category, "category").join(n_term.join(stems, "term_id"), "term_id")
            .select("category", "term_id", "stem", "n_both", "n_category", "n_term", jaccard().cast("float").alias("jaccard")))
