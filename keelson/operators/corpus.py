"""Labelled document corpus: line parsing, document-set counts and Jaccard relevance.

Inputs are line tables (file, line_no, line) as read by
``keelson.sources.tables``: category assignments ``<category> <doc> <flag>``,
sparse vectors ``<doc> <term>:<weight> ...`` and the stem dictionary
``<stem> <term> <idf>``. Fields are maximal runs of non-white-space; lines
with fewer than two fields are malformed and skipped (see
``malformed_lines``).

Scale notes. Document sets are de-duplicated by grouped aggregates on the
whole pair, so no single document, however large, lands in one task; the
document joins are shuffle joins that AQE splits when a document is skewed,
and both branches that read the same pairs reuse one shuffle. The category x
term fan-out is aggregated with map-side combine, which absorbs terms that
occur in almost every document; the small size tables are joined after
aggregation and left to AQE, which broadcasts them only when their measured
size allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.parsing import WHITE_SPACE, first_field, line_fields, token_term, token_terms, token_weight, trim_space
from keelson.plans.storage import checkpointed

TOPIC_QRELS = "topic_qrels"
TERM_VECTORS = "term_vectors"
STEM_DICT = "stem_dict"
#: Pairs of terms that a task has room to count, pairs that are added in one go, and terms described in one row.
PAIR_CELLS, PAIRS_AT_ONCE, TERMS_PER_ROW = 1 << 26, 1 << 21, 1 << 14
#: Blocks of common terms for each core.
BLOCKS_PER_CORE = 4


# ----------------------------------------------------------------- parsing

def has_two_fields(line) -> "F.Column":
    """True when a line has at least two fields: its trimmed text contains white space.

    A cheap character test on the raw line, so filtering never runs the
    tokenizer (which the projection then runs once per valid line).
    """
    t = trim_space(line)
    return F.length(F.translate(t, WHITE_SPACE, "")) < F.length(t)


def _valid_fields(lines: DataFrame) -> DataFrame:
    return (lines.filter(has_two_fields(F.col("line")))
            .select("file", "line_no", line_fields("line").alias("fields")))


def _field(i: int) -> "F.Column":
    # Valid lines always have this field; coalescing marks the column non-nullable,
    # so joins infer no extra NULL filters and branches over the same pairs stay
    # identical (their shuffles are then computed once and reused).
    return F.coalesce(F.col("fields")[i], F.lit(""))


def parse_topic_assignments(qrels: DataFrame) -> DataFrame:
    """One (doc_id, category) row per line with two or more fields; the flag is ignored."""
    return _valid_fields(qrels).select("file", "line_no", _field(1).alias("doc_id"), _field(0).alias("category"))


def _term_tokens(vectors: DataFrame, with_position: bool) -> DataFrame:
    terms = F.slice("fields", 2, F.size("fields") - 1)
    exploded = F.posexplode(terms).alias("pos", "token") if with_position else F.explode(terms).alias("token")
    return _valid_fields(vectors).select("file", "line_no", _field(0).alias("doc_id"), exploded)


def parse_term_vectors(vectors: DataFrame) -> DataFrame:
    """One (doc_id, term_id) row per term token of a line with two or more fields.

    ``position`` numbers the line's term tokens from 1; the term id is the
    token's text before its first ':' and the weight is dropped.
    """
    return _term_tokens(vectors, True).select(
        "file", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "doc_id",
        F.coalesce(token_term("token"), F.lit("")).alias("term_id"))


def weighted_term_tokens(vectors: DataFrame) -> DataFrame:
    """(doc_id, term_id, weight) per term token; a missing or unreadable weight is 0."""
    return _term_tokens(vectors, False).select(
        "doc_id", F.coalesce(token_term("token"), F.lit("")).alias("term_id"),
        token_weight("token").alias("weight"))


def parse_stem_dictionary(stems: DataFrame) -> DataFrame:
    """One (term_id, stem) row per dictionary line with two or more fields."""
    return _valid_fields(stems).select("file", "line_no", _field(1).alias("term_id"), _field(0).alias("stem"))


def parsed_or_null(lines: DataFrame, **places: int) -> DataFrame:
    """The fields of every line at the given places, named so; all NULL for a malformed line."""
    fields = F.when(has_two_fields(F.col("line")), line_fields("line")).alias("fields")
    return lines.select(fields).select(*[F.col("fields")[place].alias(name) for name, place in places.items()])


def vector_lines(vectors: DataFrame) -> DataFrame:
    """(file, line_no, doc_id, n_tokens) per vector line with two or more fields."""
    return _valid_fields(vectors).select("file", "line_no", _field(0).alias("doc_id"),
                                         (F.size("fields") - 1).alias("n_tokens"))


def malformed_in(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines with fewer than two fields of each named line table, with the reason.

    reason is 'blank' for a line without fields and 'one_field' otherwise.
    """
    parts = []
    for name, lines in tables.items():
        bad = lines.filter(~has_two_fields(F.col("line")))
        parts.append(bad.select(
            F.lit(name).alias("source_table"), "file", "line_no", "line",
            F.when(F.length(trim_space("line")) == 0, F.lit("blank")).otherwise(F.lit("one_field"))
            .alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def malformed_lines(qrels: DataFrame, vectors: DataFrame, stems: DataFrame) -> DataFrame:
    """Corpus lines of the three inputs that have fewer than two fields."""
    return malformed_in({TOPIC_QRELS: qrels, TERM_VECTORS: vectors, STEM_DICT: stems})


# ----------------------------------------------------------- document sets

def doc_categories(qrels: DataFrame) -> DataFrame:
    """Distinct (doc_id, category) pairs.

    De-duplicated by a grouped aggregate on the whole pair (map-side combine,
    shuffle on both fields), so even a document with a huge share of the rows
    is spread over many tasks; the joins on doc_id that follow are ordinary
    shuffle joins whose skewed partitions AQE splits.
    """
    return parse_topic_assignments(qrels).select("doc_id", "category").distinct()


def doc_terms(vectors: DataFrame) -> DataFrame:
    """Distinct (doc_id, term_id) pairs, de-duplicated like ``doc_categories``."""
    return parse_term_vectors(vectors).select("doc_id", "term_id").distinct()


def stem_pairs(stems: DataFrame) -> DataFrame:
    """Distinct (term_id, stem) pairs of the dictionary."""
    return parse_stem_dictionary(stems).select("term_id", "stem").distinct()


def docs_per_category(qrels: DataFrame) -> DataFrame:
    """Distinct documents assigned to each category."""
    return doc_categories(qrels).groupBy("category").agg(F.count("*").alias("n_docs"))


def docs_per_term(vectors: DataFrame) -> DataFrame:
    """Distinct documents with at least one token of each term id."""
    return doc_terms(vectors).groupBy("term_id").agg(F.count("*").alias("n_docs"))


def _cooccurrence(dc: DataFrame, dt: DataFrame) -> DataFrame:
    return dc.join(dt, "doc_id").groupBy("category", "term_id").agg(F.count("*").alias("n_both"))


def store_term_lists(vectors: DataFrame) -> DataFrame:
    """(doc_id, terms) per vector line: its document and distinct terms, both NULL for a malformed line.

    The lines are parsed once and the lists stored, so whatever is asked of them later never
    reads the text again. Input of few large splits is dealt out to all cores on the way.
    """
    spark, line = vectors.sparkSession, F.col("line")
    terms = token_terms(line)
    valid = has_two_fields(line)
    lists = vectors.select(F.when(valid, first_field(line)).alias("doc_id"),
                           F.when(valid, F.array_distinct(F.slice(terms, 2, F.size(terms)))).alias("terms"))
    cores = spark.sparkContext.defaultParallelism
    return checkpointed(spark, lists.repartition(cores) if vectors.rdd.getNumPartitions() < cores else lists)


def doc_term_lists(stored: DataFrame) -> DataFrame:
    """(doc_id, terms) from ``store_term_lists``: every term of a document is in exactly one of its rows.

    Nearly all documents have one line, which gives one row, so documents are shuffled
    and not their tokens. Only the terms of documents with several lines are
    de-duplicated one by one, however many lines such a document has.
    """
    lists = stored.filter("doc_id is not null")
    several = lists.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    merged = (lists.join(several, "doc_id", "left_semi").select("doc_id", F.explode("terms").alias("term")).distinct()
              .select("doc_id", F.array("term").alias("terms")))
    return lists.join(several, "doc_id", "left_anti").unionByName(merged)


def _category_term_counts(dc: DataFrame, lists: DataFrame) -> DataFrame:
    return (lists.join(dc, "doc_id").select("category", F.explode("terms").alias("term_id"))
            .groupBy("category", "term_id").agg(F.count("*").alias("n_both")))


def category_term_cooccurrence(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Documents having both the category and a token of the term, per pair sharing one."""
    return _category_term_counts(doc_categories(qrels), doc_term_lists(store_term_lists(vectors)))


def jaccard(n_both: str = "n_both", n_a: str = "n_category", n_b: str = "n_term"):
    """|A and B| / (|A| + |B| - |A and B|) as a double; NULL for a zero denominator."""
    return F.try_divide(F.col(n_both), F.col(n_a) + F.col(n_b) - F.col(n_both))


def term_category_relevance(qrels: DataFrame, vectors: DataFrame, stems: DataFrame) -> DataFrame:
    """Jaccard index of the document sets of each category and term, labelled by stem.

    Sizes come from the whole inputs, so a document missing from the other
    input still enlarges the union. Ids without a stem give no row; an id
    with two stems gives two.
    """
    return relevance_of_lists(doc_categories(qrels), store_term_lists(vectors), stem_pairs(stems))


def relevance_of_lists(dc: DataFrame, stored: DataFrame, stems: DataFrame) -> DataFrame:
    """``term_category_relevance`` from distinct (doc_id, category), stored term lists and distinct (term_id, stem)."""
    lists = doc_term_lists(stored)
    n_category = dc.groupBy("category").agg(F.count("*").alias("n_category"))
    n_term = (lists.select(F.explode("terms").alias("term_id")).groupBy("term_id").agg(F.count("*").alias("n_term")))
    return (_category_term_counts(dc, lists).join(n_category, "category").join(n_term, "term_id").join(stems, "term_id")
            .select("category", "term_id", "stem", "n_both", "n_category", "n_term",
                    jaccard().cast("float").alias("jaccard")))


def relevance_lines(relevance: DataFrame, sep: str = " ; ") -> DataFrame:
    """'<category> ; <stem> ; <score>' per relevance row, the score printed as a JVM float."""
    from keelson.functions.formatting import relevance_line
    return relevance.select(relevance_line("category", "stem", "jaccard", sep).alias("line"))


def term_category_relevance_bag(qrels: DataFrame, vectors: DataFrame, stems: DataFrame) -> DataFrame:
    """Relevance with line and token counts instead of distinct documents.

    Nothing is de-duplicated: n_category counts assignment lines, n_term counts
    tokens, n_both sums (lines of C on d) x (tokens of T on d) over documents,
    and every valid dictionary line gives its own row. Scores can leave [0, 1];
    a zero denominator gives NULL.
    """
    dc = parse_topic_assignments(qrels).groupBy("doc_id", "category").agg(F.count("*").alias("c"))
    dt = parse_term_vectors(vectors).groupBy("doc_id", "term_id").agg(F.count("*").alias("t"))
    n_category = dc.groupBy("category").agg(F.sum("c").alias("n_category"))
    n_term = dt.groupBy("term_id").agg(F.sum("t").alias("n_term"))
    both = (dc.join(dt, "doc_id").groupBy("category", "term_id")
            .agg(F.sum(F.col("c") * F.col("t")).alias("n_both")))
    dictionary = parse_stem_dictionary(stems).select("term_id", "stem")
    return (both.join(n_category, "category").join(n_term.join(dictionary, "term_id"), "term_id")
            .select("category", "term_id", "stem", "n_both", "n_category", "n_term",
                    jaccard().cast("float").alias("jaccard")))


# ------------------------------------------------------------- rankings

def _top_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """First k rows per group in the given order, numbered 1..k.

    Spark plans ``row_number() <= k`` with a partial per-partition group limit
    before the shuffle, so a large group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_stems_per_category(relevance: DataFrame, k: int = 10) -> DataFrame:
    """The k most relevant (stem, term) rows per category."""
    top = _top_per_group(relevance, ["category"],
                         [F.desc("jaccard"), F.asc("stem"), F.asc("term_id")], k)
    return top.select("category", "rank", "term_id", "stem", "jaccard")


def top_categories_per_stem(relevance: DataFrame, k: int = 3) -> DataFrame:
    """The k most relevant categories per dictionary (term_id, stem)."""
    top = _top_per_group(relevance, ["term_id", "stem"], [F.desc("jaccard"), F.asc("category")], k)
    return top.select("term_id", "stem", "rank", "category", "jaccard")


# ----------------------------------------------------------- related sets

def _category_pairs(dc: DataFrame) -> DataFrame:
    """(category_a, category_b, n_both, n_a, n_b) of every two categories sharing a document."""
    sizes = dc.groupBy("category").agg(F.count("*").alias("n"))
    a = dc.withColumnRenamed("category", "category_a")
    b = dc.withColumnRenamed("category", "category_b")
    both = (a.join(b, "doc_id").filter(F.col("category_a") < F.col("category_b"))
            .groupBy("category_a", "category_b").agg(F.count("*").alias("n_both")))
    sa = sizes.select(F.col("category").alias("category_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("category").alias("category_b"), F.col("n").alias("n_b"))
    return both.join(sa, "category_a").join(sb, "category_b")


def category_similarity(qrels: DataFrame) -> DataFrame:
    """Jaccard index of the document sets of every two categories sharing a document."""
    return _category_pairs(doc_categories(qrels)).select(
        "category_a", "category_b", "n_both", jaccard("n_both", "n_a", "n_b").alias("jaccard"))


def category_pair_lift(qrels: DataFrame) -> DataFrame:
    """How much more often two categories are assigned together than if they were independent.

    expected_both is the number of shared documents under independence, and
    lift the actual number over it; 1 means independence.
    """
    dc = doc_categories(qrels)
    documents = dc.select("doc_id").distinct().agg(F.count("*")).scalar()
    pairs = _category_pairs(dc).withColumn("expected_both", F.col("n_a") * F.col("n_b") / documents)
    return pairs.select("category_a", "category_b", "n_both", "expected_both",
                        (F.col("n_both") / F.col("expected_both")).alias("lift"))


def _most_related(known: int, k: int):
    """A function that finds the ``k`` most related terms for each term of a block, from ``first`` up to ``end``.

    It gets every document that has one of these terms, and in rows with ``n`` the size and place of all terms that these have.
    """
    def related(block: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, end = (v.as_py() for v in block)
        both, n, place = np.zeros((end - first) * known, np.int32), np.zeros(known, np.int64), np.zeros(known, np.int64)
        for batch in batches:
            of_terms = pc.is_valid(batch["n"])
            told = batch.filter(of_terms)
            at = told["terms"].flatten().to_numpy()
            n[at], place[at] = told["n"].flatten().to_numpy(), told["places"].flatten().to_numpy()
            _add_pairs(both, batch.filter(pc.invert(of_terms))["terms"], first, end, known)
        out = []
        for term, counts in enumerate(both.reshape(-1, known), first):
            counts[term] = 0
            other = np.flatnonzero(counts)
            score = counts[other] / (n[term] + n[other] - counts[other])
            if len(other) > k:
                good = score >= np.partition(score, -k)[-k]
                other, score = other[good], score[good]
            best = np.lexsort((place[other], -score))[:k]
            out.append((np.full(len(best), term), np.arange(1, len(best) + 1), other[best], counts[other[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64()))],
                              ["term", "rank", "related", "n_both", "jaccard"])

    return related


def _add_pairs(both: np.ndarray, lists: pa.Array, first: int, end: int, known: int) -> None:
    """Counts each term from ``first`` up to ``end`` together with every term of the same list."""
    terms, size = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    own = np.flatnonzero((terms >= first) & (terms < end))
    start, size = (np.repeat(c, size)[own] for c in (np.cumsum(size) - size, size))
    row = (terms[own].astype(np.int64) - first) * known
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // PAIRS_AT_ONCE, prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(own)]):
        part = size[low:high]
        at = np.arange(part.sum()) + np.repeat(start[low:high] - np.cumsum(part) + part, part)
        np.add.at(both, np.repeat(row[low:high], part) + terms[at], both.dtype.type(1))


def related_terms(vectors: DataFrame, stems: DataFrame, k: int = 10) -> DataFrame:
    """Per term, the k terms whose document sets have the highest Jaccard index with its own.

    Ties go to the smaller term id. Each term is labelled with its smallest stem, NULL if it has none.
    Terms are dealt out in blocks, and documents go to the blocks of their terms. There, pairs are counted in a table of
    fixed size, so pairs, far more than the input has tokens, never leave a task. The more documents
    have a term, the fewer others are in its block.
    """
    spark = vectors.sparkSession
    found = checkpointed(spark, doc_terms(vectors))
    placed = checkpointed(spark, found.groupBy("term_id").agg(F.count("*").alias("n")).orderBy("term_id")
                          .select(F.monotonically_increasing_id().alias("place"), "term_id", "n"))
    # Numbers without gaps, from the most common term on.
    numbered = placed.orderBy(F.desc("n"), "place").rdd.zipWithIndex().map(lambda row: (row[1], *row[0]))
    numbered = checkpointed(spark, spark.createDataFrame(numbered, "term bigint, place bigint, term_id string, n bigint"))
    known, tokens = numbered.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    share = tokens / (BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism)
    width = F.greatest(F.lit(1.0), F.least(share / F.col("n"), F.lit(PAIR_CELLS / max(known, 1))))
    width = F.pow(F.lit(2.0), F.floor(F.log2(width))).cast("bigint")
    block = Window.partitionBy("width", F.floor(F.col("term") / F.col("width")))
    terms = checkpointed(spark, numbered.withColumn("width", width).select(
        F.col("term").cast("int"), "place", "term_id", "n",
        F.struct(F.min("term").over(block).alias("first"), (F.max("term").over(block) + 1).alias("end")).alias("block")))

    lists = (found.join(terms.select("term_id", "term", "block"), "term_id").groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("term", "block"))).alias("all")))
    lists = checkpointed(spark, lists.select(F.array_distinct("all.block").alias("blocks"), F.col("all.term").alias("terms")))
    sent = lists.select(F.explode("blocks").alias("block"), "terms",
                        *(F.lit(None).cast("array<bigint>").alias(c) for c in ("n", "places")))
    part = F.floor(F.col("term") / TERMS_PER_ROW)
    told = (terms.groupBy(part.alias("part")).agg(F.collect_list(F.struct("term", "n", "place")).alias("all"))
            .select("part", F.col("all.term").alias("terms"), F.col("all.n").alias("n"), F.col("all.place").alias("places")))
    parts = F.array_distinct(F.transform("terms", lambda term: F.floor(term / TERMS_PER_ROW)))
    needed = lists.select("blocks", F.explode(parts).alias("part")).select(F.explode("blocks").alias("block"), "part").distinct()
    sent = sent.unionByName(needed.join(told, "part").drop("part"))
    top = (sent.select("block.first", "block.end", "terms", "n", "places").groupBy("first", "end")
           .applyInArrow(_most_related(known, k), "term int, rank int, related int, n_both bigint, jaccard double"))
    smallest = parse_stem_dictionary(stems).groupBy("term_id").agg(F.min("stem").alias("stem"))
    named = terms.join(smallest, "term_id", "left").select("term", "term_id", "stem")
    return (top.join(named, "term")
            .join(named.toDF("related", "related_term_id", "related_stem"), "related")
            .select("term_id", "rank", "stem", "related_term_id", "related_stem", "n_both", "jaccard"))


def category_stem_jaccard(qrels: DataFrame, vectors: DataFrame, stems: DataFrame) -> DataFrame:
    """Jaccard index of categories and stems, a stem's documents merged over its term ids."""
    dc = doc_categories(qrels)
    tokens = doc_term_lists(store_term_lists(vectors)).select("doc_id", F.explode("terms").alias("term_id"))
    # Merged per document, so that no task keeps a table of all pairs of documents and stems.
    ds = checkpointed(vectors.sparkSession, tokens.join(stem_pairs(stems), "term_id").groupBy("doc_id").agg(F.collect_set("stem").alias("stems")))
    n_category = dc.groupBy("category").agg(F.count("*").alias("n_category"))
    n_stem = ds.select(F.explode("stems").alias("stem")).groupBy("stem").agg(F.count("*").alias("n_stem"))
    both = (dc.join(ds, "doc_id").select("category", F.explode("stems").alias("stem"))
            .groupBy("category", "stem").agg(F.count("*").alias("n_both")))
    return (both.join(n_category, "category").join(n_stem, "stem")
            .select("category", "stem", "n_both", "n_category", "n_stem",
                    jaccard("n_both", "n_category", "n_stem").alias("jaccard")))


# ------------------------------------------------------------- profiles

def category_profile(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per category: documents, documents with a vector, distinct terms, mean distinct terms."""
    dc = doc_categories(qrels)
    dt = doc_terms(vectors)
    terms_per_doc = dt.groupBy("doc_id").agg(F.count("*").alias("n_doc_terms"))
    with_vector = dc.join(terms_per_doc, "doc_id").groupBy("category").agg(
        F.count("*").alias("n_docs_with_vector"), F.avg("n_doc_terms").alias("avg_terms_per_doc"))
    n_terms = _cooccurrence(dc, dt).groupBy("category").agg(F.count("*").alias("n_terms"))
    n_docs = dc.groupBy("category").agg(F.count("*").alias("n_docs"))
    return (n_docs.join(with_vector, "category", "left").join(n_terms, "category", "left")
            .select("category", "n_docs",
                    F.coalesce("n_docs_with_vector", F.lit(0)).alias("n_docs_with_vector"),
                    F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "avg_terms_per_doc"))


def document_term_counts(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per document with tokens: vector lines, tokens, distinct terms and categories."""
    per_doc_lines = vector_lines(vectors).groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.sum("n_tokens").alias("n_tokens"))
    n_terms = doc_terms(vectors).groupBy("doc_id").agg(F.count("*").alias("n_terms"))
    n_categories = doc_categories(qrels).groupBy("doc_id").agg(F.count("*").alias("n_categories"))
    return (per_doc_lines.join(n_terms, "doc_id").join(n_categories, "doc_id", "left")
            .select("doc_id", "n_lines", "n_tokens", "n_terms",
                    F.coalesce("n_categories", F.lit(0)).alias("n_categories")))


def doc_term_weights(vectors: DataFrame) -> DataFrame:
    """w(d, T): the largest weight of term T over all tokens of document d.

    Nearly all documents have one line that names each term once, so their tokens are the
    result as they are. Only the tokens of other documents are shuffled and grouped.
    """
    terms = token_terms("line")
    lines = vectors.filter(has_two_fields(F.col("line"))).select(
        F.coalesce(first_field("line"), F.lit("")).alias("doc_id"),
        (F.size(F.array_distinct(F.slice(terms, 2, F.size(terms)))) < F.size(terms) - 1).alias("repeats"))
    several = lines.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("repeats").alias("repeats")).filter("n > 1 or repeats").select("doc_id")
    several = checkpointed(vectors.sparkSession, several)
    named = vectors.withColumn("_doc", F.coalesce(first_field("line"), F.lit("")))
    once = weighted_term_tokens(named.join(several, F.col("_doc") == several["doc_id"], "left_anti"))
    others = weighted_term_tokens(named.join(several, F.col("_doc") == several["doc_id"], "left_semi"))
    return once.withColumnRenamed("weight", "w").unionByName(others.groupBy("doc_id", "term_id").agg(F.max("weight").alias("w")))


def category_weighted_terms(qrels: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the k term ids with the largest summed document weight (> 0)."""
    sums = (doc_categories(qrels).join(doc_term_weights(vectors), "doc_id")
            .groupBy("category", "term_id").agg(F.sum("w").alias("weight_sum"))
            .filter(F.col("weight_sum") > 0))
    top = _top_per_group(sums, ["category"], [F.desc("weight_sum"), F.asc("term_id")], k)
    return top.select("category", "rank", "term_id", "weight_sum")


def unknown_term_ids(vectors: DataFrame, stems: DataFrame) -> DataFrame:
    """Term ids used in vectors but defined by no dictionary line, with their use."""
    tokens = parse_term_vectors(vectors).select("doc_id", "term_id")
    known = parse_stem_dictionary(stems).select("term_id")
    return (tokens.join(known, "term_id", "left_anti").groupBy("term_id")
            .agg(F.count_distinct("doc_id").alias("n_docs"), F.count("*").alias("n_tokens")))


def orphan_documents(qrels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Documents with categories but no vector, or a vector but no category."""
    cats = parse_topic_assignments(qrels).groupBy("doc_id").agg(F.count("*").alias("n_cat_lines"))
    vec = vector_lines(vectors).groupBy("doc_id").agg(F.count("*").alias("n_vec_lines"))
    both = cats.join(vec, "doc_id", "full_outer")
    return (both.filter(F.col("n_cat_lines").isNull() | F.col("n_vec_lines").isNull())
            .select("doc_id",
                    F.when(F.col("n_vec_lines").isNull(), F.lit("category_only"))
                    .otherwise(F.lit("vector_only")).alias("side"),
                    F.coalesce("n_cat_lines", "n_vec_lines").alias("n_lines")))


def stem_dictionary_conflicts(stems: DataFrame) -> DataFrame:
    """Term ids with two or more stems, and stems with two or more term ids."""
    pairs = stem_pairs(stems)

    def conflicts(kind: str, key: str, other: str) -> DataFrame:
        return (pairs.groupBy(key).agg(F.array_sort(F.collect_list(other)).alias("others"))
                .filter(F.size("others") >= 2)
                .select(F.lit(kind).alias("kind"), F.col(key).alias("value"),
                        F.size("others").cast("bigint").alias("n"), "others"))

    return conflicts("term_id", "term_id", "stem").unionByName(conflicts("stem", "stem", "term_id"))


# ---------------------------------------------------------- estimations

def approx_distinct_terms_per_category(qrels: DataFrame, vectors: DataFrame, lg_k: int = 12) -> DataFrame:
    """Exact documents and estimated distinct terms per category.

    Each document's terms are summarised once in an HLL sketch; the join to
    categories then carries one sketch per (document, category) instead of one
    row per term, and sketches are unioned per category with partial merging.
    """
    sketches = (parse_term_vectors(vectors).select("doc_id", "term_id")
                .groupBy("doc_id").agg(F.hll_sketch_agg("term_id", lg_k).alias("sketch")))
    dc = doc_categories(qrels)
    est = (dc.join(sketches, "doc_id").groupBy("category")
           .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_terms_est")))
    n_docs = dc.groupBy("category").agg(F.count("*").alias("n_docs"))
    return (n_docs.join(est, "category", "left")
            .select("category", "n_docs", F.coalesce("n_terms_est", F.lit(0)).cast("bigint")
                    .alias("n_terms_est")))


def approx_term_category_jaccard(qrels: DataFrame, vectors: DataFrame, stems: DataFrame,
                                 min_jaccard: float = 0.2) -> DataFrame:
    """Term-category scores for every pair that can reach ``min_jaccard``.

    J(C, T) <= min(|C|, |T|) / max(|C|, |T|), so a pair whose document-set
    sizes differ by more than a factor 1 / min_jaccard cannot reach the
    threshold. Sizes are attached to both sides before the document join and
    the size-ratio test runs inside the join, so the category x term fan-out
    (dominated by rare terms in large categories) is never aggregated for
    those pairs. Every returned score is exact.
    """
    dc = doc_categories(qrels)
    dt = doc_terms(vectors)
    n_category = dc.groupBy("category").agg(F.count("*").alias("n_category"))
    n_term = dt.groupBy("term_id").agg(F.count("*").alias("n_term"))
    lo = F.lit(min_jaccard)
    left = dc.join(n_category, "category")
    right = dt.join(n_term, "term_id")
    cond = ((left["doc_id"] == right["doc_id"])
            & (right["n_term"] >= lo * left["n_category"])
            & (left["n_category"] >= lo * right["n_term"]))
    both = (left.join(right, cond).groupBy("category", "term_id", "n_category", "n_term")
            .agg(F.count("*").alias("n_both")))
    return (both.join(stem_pairs(stems), "term_id")
            .select("category", "term_id", "stem", jaccard().alias("jaccard_est")))
