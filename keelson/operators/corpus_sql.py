"""DuckDB SQL that states what the corpus queries return.

Independent restatements used by the tests. Each string reads the raw line
tables ``topic_qrels``, ``term_vectors`` and ``stem_dict`` and parses them
with the field rule of ``keelson.operators.corpus``.
"""

from __future__ import annotations

_FIELDS = r"regexp_extract_all(line, '\S+')"

QRELS = (
    "qrels AS (SELECT file, line_no, f[2] AS doc_id, f[1] AS category FROM "
    "(SELECT file, line_no, " + _FIELDS + " AS f FROM topic_qrels) WHERE len(f) >= 2)"
)
VECTORS = (
    "vectors AS (SELECT file, line_no, CAST(i - 1 AS INTEGER) AS position, f[1] AS doc_id, "
    "split_part(f[i], ':', 1) AS term_id, f[i] AS token FROM "
    "(SELECT file, line_no, f, unnest(range(2, len(f) + 1)) AS i FROM "
    "(SELECT file, line_no, " + _FIELDS + " AS f FROM term_vectors) WHERE len(f) >= 2))"
)
STEMS = (
    "stems AS (SELECT file, line_no, f[2] AS term_id, f[1] AS stem FROM "
    "(SELECT file, line_no, " + _FIELDS + " AS f FROM stem_dict) WHERE len(f) >= 2)"
)
SETS = (
    "dc AS (SELECT DISTINCT doc_id, category FROM qrels), "
    "dt AS (SELECT DISTINCT doc_id, term_id FROM vectors), "
    "sp AS (SELECT DISTINCT term_id, stem FROM stems), "
    "nc AS (SELECT category, count(*) AS n_category FROM dc GROUP BY category), "
    "nt AS (SELECT term_id, count(*) AS n_term FROM dt GROUP BY term_id), "
    "co AS (SELECT category, term_id, count(*) AS n_both FROM dc JOIN dt USING (doc_id) GROUP BY ALL)"
)
WITH_CORPUS = "WITH " + QRELS + ", " + VECTORS + ", " + STEMS + ", " + SETS + " "

PARSE_TOPIC_ASSIGNMENTS_SQL = WITH_CORPUS + "SELECT file, line_no, doc_id, category FROM qrels"

PARSE_TERM_VECTORS_SQL = WITH_CORPUS + "SELECT file, line_no, position, doc_id, term_id FROM vectors"

PARSE_STEM_DICTIONARY_SQL = WITH_CORPUS + "SELECT file, line_no, term_id, stem FROM stems"

CORPUS_MALFORMED_LINES_SQL = (
    "SELECT * FROM (SELECT 'topic_qrels' AS source_table, file, line_no, line, "
    "CASE WHEN len(" + _FIELDS + ") = 0 THEN 'blank' ELSE 'one_field' END AS reason "
    "FROM topic_qrels WHERE len(" + _FIELDS + ") < 2 "
    "UNION ALL SELECT 'term_vectors', file, line_no, line, "
    "CASE WHEN len(" + _FIELDS + ") = 0 THEN 'blank' ELSE 'one_field' END "
    "FROM term_vectors WHERE len(" + _FIELDS + ") < 2 "
    "UNION ALL SELECT 'stem_dict', file, line_no, line, "
    "CASE WHEN len(" + _FIELDS + ") = 0 THEN 'blank' ELSE 'one_field' END "
    "FROM stem_dict WHERE len(" + _FIELDS + ") < 2)"
)

DOCS_PER_CATEGORY_SQL = WITH_CORPUS + "SELECT category, n_category AS n_docs FROM nc"

DOCS_PER_TERM_SQL = WITH_CORPUS + "SELECT term_id, n_term AS n_docs FROM nt"

CATEGORY_TERM_COOCCURRENCE_SQL = WITH_CORPUS + "SELECT category, term_id, n_both FROM co"

TERM_CATEGORY_RELEVANCE_SQL = WITH_CORPUS + (
    "SELECT category, term_id, stem, n_both, n_category, n_term, "
    "CAST(n_both / (n_category + n_term - n_both) AS FLOAT) AS jaccard "
    "FROM co JOIN nc USING (category) JOIN nt USING (term_id) JOIN sp USING (term_id)"
)

TERM_CATEGORY_RELEVANCE_BAG_SQL = WITH_CORPUS + (
    ", bc AS (SELECT doc_id, category, count(*) AS c FROM qrels GROUP BY ALL), "
    "bt AS (SELECT doc_id, term_id, count(*) AS t FROM vectors GROUP BY ALL), "
    "bb AS (SELECT category, term_id, sum(c * t) AS n_both FROM bc JOIN bt USING (doc_id) GROUP BY ALL), "
    "bnc AS (SELECT category, sum(c) AS n_category FROM bc GROUP BY ALL), "
    "bnt AS (SELECT term_id, sum(t) AS n_term FROM bt GROUP BY ALL) "
    "SELECT category, term_id, stem, CAST(n_both AS BIGINT) AS n_both, CAST(n_category AS BIGINT) AS n_category, "
    "CAST(n_term AS BIGINT) AS n_term, "
    "CAST(CASE WHEN n_category + n_term - n_both <> 0 THEN n_both / (n_category + n_term - n_both) END AS FLOAT) "
    "AS jaccard FROM bb JOIN bnc USING (category) JOIN bnt USING (term_id) JOIN stems USING (term_id)"
)

TOP_STEMS_PER_CATEGORY_SQL = "SELECT category, rank, term_id, stem, jaccard FROM (" + (
    "SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY jaccard DESC, stem, term_id) AS INTEGER) "
    "AS rank FROM (" + TERM_CATEGORY_RELEVANCE_SQL + ")) WHERE rank <= 10"
)

TOP_CATEGORIES_PER_STEM_SQL = "SELECT term_id, stem, rank, category, jaccard FROM (" + (
    "SELECT *, CAST(row_number() OVER (PARTITION BY term_id, stem ORDER BY jaccard DESC, category) AS INTEGER) "
    "AS rank FROM (" + TERM_CATEGORY_RELEVANCE_SQL + ")) WHERE rank <= 3"
)

RELEVANCE_REPORT_LINES_SQL = (
    "SELECT category || ' ; ' || stem || ' ; ' || CAST(jaccard AS VARCHAR) AS line FROM ("
    + TERM_CATEGORY_RELEVANCE_SQL + ")"
)

CATEGORY_SIMILARITY_SQL = WITH_CORPUS + (
    "SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_both, "
    "count(*) / (any_value(na.n_category) + any_value(nb.n_category) - count(*)) AS jaccard "
    "FROM dc a JOIN dc b ON a.doc_id = b.doc_id AND a.category < b.category "
    "JOIN nc na ON na.category = a.category JOIN nc nb ON nb.category = b.category GROUP BY 1, 2"
)

RELATED_TERMS_SQL = WITH_CORPUS + (
    ", tb AS (SELECT a.term_id AS t, b.term_id AS u, count(*) AS n_both "
    "FROM dt a JOIN dt b ON a.doc_id = b.doc_id AND a.term_id <> b.term_id GROUP BY 1, 2), "
    "tj AS (SELECT t, u, n_both, n_both / (a.n_term + b.n_term - n_both) AS jaccard "
    "FROM tb JOIN nt a ON a.term_id = t JOIN nt b ON b.term_id = u), "
    "tr AS (SELECT *, CAST(row_number() OVER (PARTITION BY t ORDER BY jaccard DESC, u) AS INTEGER) AS rank FROM tj), "
    "ms AS (SELECT term_id, min(stem) AS stem FROM sp GROUP BY term_id) "
    "SELECT t AS term_id, rank, a.stem AS stem, u AS related_term_id, b.stem AS related_stem, n_both, jaccard "
    "FROM tr LEFT JOIN ms a ON a.term_id = t LEFT JOIN ms b ON b.term_id = u WHERE rank <= 10"
)

CATEGORY_STEM_JACCARD_SQL = WITH_CORPUS + (
    ", ds AS (SELECT DISTINCT doc_id, stem FROM dt JOIN sp USING (term_id)), "
    "ns AS (SELECT stem, count(*) AS n_stem FROM ds GROUP BY stem), "
    "cs AS (SELECT category, stem, count(*) AS n_both FROM dc JOIN ds USING (doc_id) GROUP BY ALL) "
    "SELECT category, stem, n_both, n_category, n_stem, n_both / (n_category + n_stem - n_both) AS jaccard "
    "FROM cs JOIN nc USING (category) JOIN ns USING (stem)"
)

CATEGORY_PROFILE_SQL = WITH_CORPUS + (
    ", tpd AS (SELECT doc_id, count(*) AS k FROM dt GROUP BY doc_id), "
    "wv AS (SELECT category, count(*) AS n_docs_with_vector, avg(k) AS avg_terms_per_doc "
    "FROM dc JOIN tpd USING (doc_id) GROUP BY category), "
    "terms AS (SELECT category, count(*) AS n_terms FROM co GROUP BY category) "
    "SELECT category, n_category AS n_docs, coalesce(n_docs_with_vector, 0) AS n_docs_with_vector, "
    "coalesce(n_terms, 0) AS n_terms, avg_terms_per_doc "
    "FROM nc LEFT JOIN wv USING (category) LEFT JOIN terms USING (category)"
)

DOCUMENT_TERM_COUNTS_SQL = WITH_CORPUS + (
    ", lines AS (SELECT doc_id, count(DISTINCT (file, line_no)) AS n_lines, count(*) AS n_tokens "
    "FROM vectors GROUP BY doc_id), "
    "terms AS (SELECT doc_id, count(*) AS n_terms FROM dt GROUP BY doc_id), "
    "cats AS (SELECT doc_id, count(*) AS n_categories FROM dc GROUP BY doc_id) "
    "SELECT doc_id, n_lines, n_tokens, n_terms, coalesce(n_categories, 0) AS n_categories "
    "FROM lines JOIN terms USING (doc_id) LEFT JOIN cats USING (doc_id)"
)

_WEIGHT = (
    "coalesce(CASE WHEN strpos(token, ':') > 0 AND regexp_matches(regexp_replace("
    "substr(token, strpos(token, ':') + 1), '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(substr(token, strpos(token, ':') + 1) AS DOUBLE) END, 0)"
)

CATEGORY_WEIGHTED_TERMS_SQL = WITH_CORPUS + (
    ", w AS (SELECT doc_id, term_id, max(" + _WEIGHT + ") AS w FROM vectors GROUP BY ALL), "
    "s AS (SELECT category, term_id, sum(w) AS weight_sum FROM dc JOIN w USING (doc_id) GROUP BY ALL "
    "HAVING sum(w) > 0) "
    "SELECT category, rank, term_id, weight_sum FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY category ORDER BY weight_sum DESC, term_id) AS INTEGER) AS rank FROM s) WHERE rank <= 10"
)

UNKNOWN_TERM_IDS_SQL = WITH_CORPUS + (
    "SELECT term_id, count(DISTINCT doc_id) AS n_docs, count(*) AS n_tokens FROM vectors "
    "WHERE term_id NOT IN (SELECT term_id FROM stems) GROUP BY term_id"
)

ORPHAN_DOCUMENTS_SQL = WITH_CORPUS + (
    ", cl AS (SELECT doc_id, count(*) AS n FROM qrels GROUP BY doc_id), "
    "vl AS (SELECT doc_id, count(DISTINCT (file, line_no)) AS n FROM vectors GROUP BY doc_id) "
    "SELECT doc_id, 'category_only' AS side, n AS n_lines FROM cl WHERE doc_id NOT IN (SELECT doc_id FROM vl) "
    "UNION ALL SELECT doc_id, 'vector_only', n FROM vl WHERE doc_id NOT IN (SELECT doc_id FROM cl)"
)

STEM_DICTIONARY_CONFLICTS_SQL = WITH_CORPUS + (
    "SELECT 'term_id' AS kind, term_id AS value, count(*) AS n, list_sort(list(stem)) AS others "
    "FROM sp GROUP BY term_id HAVING count(*) >= 2 "
    "UNION ALL SELECT 'stem', stem, count(*), list_sort(list(term_id)) FROM sp GROUP BY stem HAVING count(*) >= 2"
)

SIMILAR_DOCUMENTS_SQL = WITH_CORPUS + (
    ", z AS (SELECT doc_id, count(*) AS n FROM dt GROUP BY doc_id), "
    "b AS (SELECT x.doc_id AS doc_a, y.doc_id AS doc_b, count(*) AS n_both FROM dt x JOIN dt y USING (term_id) "
    "WHERE x.doc_id < y.doc_id GROUP BY ALL) "
    "SELECT doc_a, doc_b, n_both, n_both / (za.n + zb.n - n_both) AS jaccard FROM b JOIN z za ON doc_a = za.doc_id "
    "JOIN z zb ON doc_b = zb.doc_id WHERE 2 * n_both >= za.n + zb.n - n_both"
)

SEARCH_DOCUMENTS_SQL = WITH_CORPUS + (
    ", top AS (SELECT DISTINCT category, term_id FROM (" + TOP_STEMS_PER_CATEGORY_SQL + ")), "
    "w AS (SELECT doc_id, term_id, CAST(max(" + _WEIGHT + ") AS DECIMAL(28,18)) AS w FROM vectors GROUP BY ALL), "
    "s AS (SELECT category, doc_id, sum(w) AS score, CAST(count(*) FILTER (w > 0) AS INTEGER) AS n_terms "
    "FROM top JOIN w USING (term_id) GROUP BY ALL HAVING sum(w) > 0) "
    "SELECT category, rank, doc_id, CAST(score AS DOUBLE) AS score, n_terms, "
    "(category, doc_id) IN (SELECT (category, doc_id) FROM dc) AS assigned FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY category ORDER BY score DESC, doc_id) AS INTEGER) AS rank FROM s) WHERE rank <= 10"
)
