"""Batch merges, incremental relevance and streaming jobs on small made-up inputs."""

from __future__ import annotations

import os

from examples import CATEGORY_LINES, RELEVANCE_LINES, STEM_LINES, VECTOR_LINES, line_table, positions
from keelson.operators import corpus, reports
from keelson.plans.batches import (
    append_reports_dedup, merge_station_day_counts, stored_reports, stored_station_day_counts,
)
from keelson.plans.incremental_relevance import merge_corpus_files, stored_malformed_lines, stored_relevance
from keelson.plans.state import WHOLE_AFTER, VersionedStore
from keelson.sources.tables import REPORT_COLUMNS
from keelson.streaming import reports as report_stream
from keelson.streaming.corpus import start_term_category_relevance


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _counts(raw):
    return _rows(reports.station_daily_traffic(raw))


def test_upsert_counts_are_idempotent(spark, scratch):
    raw, _ = positions(spark, scratch)
    a, b = raw.limit(4), raw.subtract(raw.limit(4))
    root = os.path.join(scratch, "counts")
    assert merge_station_day_counts(spark, root, "a", a)
    assert not merge_station_day_counts(spark, root, "a", a)
    assert merge_station_day_counts(spark, root, "b", b)
    assert not merge_station_day_counts(spark, root, "b", b)
    assert _rows(stored_station_day_counts(spark, root)) == _counts(raw)


def test_append_skips_seen_rows(spark, scratch):
    raw, _ = positions(spark, scratch)
    doubled = raw.unionByName(raw)
    root = os.path.join(scratch, "reports")
    append_reports_dedup(spark, root, "one", doubled)
    append_reports_dedup(spark, root, "two", raw)
    append_reports_dedup(spark, root, "one", doubled)
    stored = stored_reports(spark, root)
    assert stored.count() == raw.distinct().count()
    assert _rows(stored) == _rows(reports.type_reports(raw.distinct()))


def test_uncommitted_merge_is_redone(spark, scratch):
    raw, _ = positions(spark, scratch)
    root = os.path.join(scratch, "counts")
    store = VersionedStore(spark, root)
    # A merge that wrote its snapshot but died before committing.
    store.replace("counts", 1, raw.select("station").limit(1))
    assert merge_station_day_counts(spark, root, "all", raw)
    assert _rows(stored_station_day_counts(spark, root)) == _counts(raw)


def test_small_batches_write_few_rows(spark, scratch):
    schema, keys, expected = "a string, b int, n bigint", ["a", "b"], {}
    store = VersionedStore(spark, os.path.join(scratch, "store"))
    written = {}
    for version in range(1, 2 * WHOLE_AFTER + 3):
        rows = [(None if version % 3 else "x", version % 7, version), ("y", None, -version)] if version > 1 else [("z", i, 0) for i in range(50)]
        expected |= {r[:2]: r[2] for r in rows}
        store.upsert("t", version, spark.createDataFrame(rows, schema).coalesce(1), keys)
        store.commit(version, str(version))
        written[version] = spark.read.parquet(f"{store.root}/t/v={version}").count()
        if version % 15 == 1:
            assert {tuple(r)[:2]: r["n"] for r in store.current("t", schema, keys).collect()} == expected
    assert [v for v, n in written.items() if n > 2] == [1, 1 + WHOLE_AFTER, 1 + 2 * WHOLE_AFTER]
    assert len(store._keyed("t", schema, version).select("v").distinct().collect()) == 2  # older ones aren't read


def test_a_new_dictionary_relabels_all_rows(spark, scratch):
    root, qrels = os.path.join(scratch, "relevance"), line_table(spark, CATEGORY_LINES, "q.qrels")
    merge_corpus_files(spark, root, "1", qrels, line_table(spark, VECTOR_LINES[:3], "a.dat"), line_table(spark, ["old 1 0.5"], "s"))
    merge_corpus_files(spark, root, "2", qrels, line_table(spark, VECTOR_LINES[3:], "b.dat"), line_table(spark, STEM_LINES, "s"))
    assert {r[0] for r in corpus.relevance_lines(stored_relevance(spark, root)).collect()} == RELEVANCE_LINES


def test_incremental_relevance_any_order(spark, scratch):
    q1 = line_table(spark, CATEGORY_LINES[:4], "topics_a.qrels")
    q2 = line_table(spark, CATEGORY_LINES[4:] + [""], "topics_b.qrels")
    v1 = line_table(spark, VECTOR_LINES[:3], "vectors_a.dat")
    v2 = line_table(spark, VECTOR_LINES[3:] + ["7"], "vectors_b.dat")
    stems = line_table(spark, STEM_LINES, "stems.txt")
    empty = q1.filter("false")
    root = os.path.join(scratch, "relevance")
    for batch_id, q, v in (("1", q2, empty), ("2", empty, v1), ("3", q1, v2), ("2-again", empty, v1)):
        merge_corpus_files(spark, root, batch_id, q, v, stems)
    stored = stored_relevance(spark, root)
    assert {r[0] for r in corpus.relevance_lines(stored).collect()} == RELEVANCE_LINES
    full = corpus.term_category_relevance(q1.unionByName(q2), v1.unionByName(v2), stems)
    assert _rows(stored) == _rows(full)
    assert stored_malformed_lines(spark, root).count() == 2


def test_stream_counts_survive_restart(spark, scratch):
    raw, _ = positions(spark, scratch)
    landing, ckpt, store = (os.path.join(scratch, n) for n in ("landing", "ckpt", "store"))
    raw.limit(5).write.mode("append").parquet(landing)
    report_stream.start_station_day_counts(spark, landing, store, ckpt).awaitTermination()
    raw.subtract(raw.limit(5)).write.mode("append").parquet(landing)
    report_stream.start_station_day_counts(spark, landing, store, ckpt).awaitTermination()
    # A third run with nothing new must not double anything.
    report_stream.start_station_day_counts(spark, landing, store, ckpt).awaitTermination()
    got = report_stream.published(spark, store, "station_day_counts", report_stream.STATION_DAY_SCHEMA)
    assert _rows(got) == _counts(raw)
    speed = os.path.join(scratch, "speed")
    report_stream.start_two_station_speed(spark, landing, speed, os.path.join(scratch, "ck2")).awaitTermination()
    expected = reports.two_station_same_day_speed(raw).first()[0]
    assert abs(report_stream.two_station_speed_result(spark, speed).first()[0] - expected) < 1e-9


def test_new_files_under_a_used_batch_id_are_merged(spark, scratch):
    qrels = line_table(spark, CATEGORY_LINES, "topics.qrels")
    v1, v2 = line_table(spark, VECTOR_LINES[:3], "a.dat"), line_table(spark, VECTOR_LINES[3:], "b.dat")
    stems, root = line_table(spark, STEM_LINES, "stems.txt"), os.path.join(scratch, "relevance")
    assert merge_corpus_files(spark, root, "daily", qrels, v1, stems)
    assert merge_corpus_files(spark, root, "daily", qrels, v2, stems)
    assert not merge_corpus_files(spark, root, "daily", qrels, v2, stems)
    assert {r[0] for r in corpus.relevance_lines(stored_relevance(spark, root)).collect()} == RELEVANCE_LINES


def test_stream_resumes_after_a_crash_before_the_commit(spark, scratch):
    raw, _ = positions(spark, scratch)
    landing, ckpt, store = (os.path.join(scratch, n) for n in ("landing", "ckpt", "store"))
    raw.write.parquet(landing)
    report_stream.start_station_day_counts(spark, landing, store, ckpt).awaitTermination()
    # As if the run had died after storing its totals: Spark doesn't know yet that batch 0 is done.
    for name in os.listdir(os.path.join(ckpt, "commits")):
        os.remove(os.path.join(ckpt, "commits", name))
    report_stream.start_station_day_counts(spark, landing, store, ckpt).awaitTermination()
    # A new checkpoint on the old store starts from the first file again.
    report_stream.start_station_day_counts(spark, landing, store, ckpt + "-2").awaitTermination()
    got = report_stream.published(spark, store, "station_day_counts", report_stream.STATION_DAY_SCHEMA)
    assert _rows(got) == _counts(raw)


def test_new_corpus_stream_on_an_old_store_loses_nothing(spark, scratch):
    stems, store = line_table(spark, STEM_LINES, "stems.txt"), os.path.join(scratch, "store")
    for i, part in enumerate((VECTOR_LINES[:3], VECTOR_LINES[3:])):
        q, v = (os.path.join(scratch, f"{n}{i}") for n in ("qrels", "vectors"))
        line_table(spark, CATEGORY_LINES, f"topics{i}.qrels").write.parquet(q)
        line_table(spark, part, f"{i}.dat").write.parquet(v)
        start_term_category_relevance(spark, q, v, stems, store, os.path.join(scratch, f"c{i}")).awaitTermination()
    assert {r[0] for r in corpus.relevance_lines(stored_relevance(spark, store)).collect()} == RELEVANCE_LINES


def test_streamed_csv_is_read_by_column_name(spark, scratch):
    raw, path = positions(spark, scratch)
    expected = _rows(reports.type_reports(raw))
    landing = os.path.join(scratch, "reordered")
    raw.select(*reversed(raw.columns)).write.option("header", True).csv(landing)
    seven = os.path.join(scratch, "seven")
    os.mkdir(seven)
    os.link(path, os.path.join(seven, "log.csv"))
    for i, source in enumerate((landing, seven)):
        out = os.path.join(scratch, f"typed{i}")
        report_stream.start_ingest(spark, source, out, os.path.join(scratch, f"k{i}"), "csv").awaitTermination()
        assert _rows(spark.read.parquet(out).select(*reports.type_reports(raw).columns)) == expected


def test_latest_positions_do_not_depend_on_arrival(spark, scratch):
    """Invented reports: a newer one arrives first, then an older one, and two of the same time."""
    def rows(*given):
        return spark.createDataFrame([(f"2024-04-15 {t}", s, m, x, "50.0", "1", "1", "1", "0") for t, s, m, x in given],
                                     ", ".join(f"{c} string" for c in REPORT_COLUMNS))

    def start():
        report_stream.start_latest_positions(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
        found = report_stream.published(spark, f"{scratch}/store", "latest_positions", report_stream.LATEST_POSITIONS_SCHEMA)
        return sorted((r["mmsi"], f"{r['ts']:%T}", r["station"], r["lon"]) for r in found.collect())

    rows(("09:00:00", "8", "1", "2.0"), ("09:00:00", None, "1", "1.0"), ("09:30:00", "8", "1", "181")).write.parquet(f"{scratch}/in")
    assert start() == [("1", "09:00:00", "8", 2.0)]
    rows(("08:00:00", "7", "1", "3.0"), ("07:00:00", "7", "2", "3.0")).write.mode("append").parquet(f"{scratch}/in")
    assert start() == [("1", "09:00:00", "8", 2.0), ("2", "07:00:00", "7", 3.0)]
    rows(("09:00:00", "10", "1", "4.0")).write.mode("append").parquet(f"{scratch}/in")
    assert start() == [("1", "09:00:00", "10", 4.0), ("2", "07:00:00", "7", 3.0)]
