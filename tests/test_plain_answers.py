"""Grouped queries against plain Python over whole tables that hold NULLs, repeats and unreadable values."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import fmean

import duckdb
import numpy as np
import pytest

from compare import close, diff_summary, normalized, spark_rows
from keelson.plans import corpus_tables, vessel_log
from keelson.sources.tables import REPORT_COLUMNS

SPACE = " \t\n\r\f\v"


class Report:
    """One report, its fields read as the log's rules say."""

    def __init__(self, *raw):
        self.raw = raw
        self.time, self.station, self.mmsi, *numbers, self.status = raw
        self.lon, self.lat, self.speed, self.course, self.heading = map(self.number, numbers)
        text = (self.time or "").strip(SPACE)
        day = re.match(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?=[ T]|$)", text)
        clock = re.fullmatch(r".{10}[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?", text)
        try:
            self.date = day and date.fromisoformat(day[1])
        except ValueError:
            self.date = None
        self.ts = None
        if self.date and clock and int(clock[1]) < 24 and int(clock[2]) < 60 and int(clock[3]) < 60:
            self.ts = datetime(*self.date.timetuple()[:3], *map(int, clock.groups()[:3]), int((clock[4] or "0")[:6].ljust(6, "0")))
        self.number_of_station = int(self.station) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", self.station or "") else None

    @staticmethod
    def number(text):
        text = (text or "").strip(SPACE)
        return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None

    def gap(self):
        wrap = lambda x: x % 360 if x >= 361 else x
        return None if None in (self.heading, self.course) else abs(wrap(self.heading) - wrap(self.course))


def known(values):
    return [v for v in values if v is not None]


def mean(values):
    return fmean(values) if values else None


def groups(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        found[tuple(getattr(r, k) for k in keys)].append(r)
    return found.items()


def different(rows, name):
    return len(set(known(getattr(r, name) for r in rows)))


def profile(rows):
    codes, fails = {"speedoverground": 102.3, "courseoverground": 360, "heading": 511}, {
        "timestamp": lambda r: r.date is None, "station": lambda r: r.number_of_station is None, "mmsi": lambda r: False,
        "status": lambda r: not re.fullmatch(r"\s*[+-]?[0-9]+\s*", r.status)}
    for i, name in enumerate(REPORT_COLUMNS):
        values = [r.raw[i] for r in rows]
        bad = fails.get(name, lambda r: Report.number(r.raw[i]) is None)
        yield (name, len(rows), values.count(None), sum(bad(r) for r in rows if r.raw[i] is not None),
               sum(Report.number(v) == codes.get(name, "none") for v in values), len(set(known(values))))


def pair_speeds(rows):
    sums = defaultdict(lambda: [0, 0, 0.0])
    for (mmsi, day), own in groups(rows, "mmsi", "date"):
        if mmsi is None or day is None:
            continue
        by_station = dict((k[0], v) for k, v in groups(own, "number_of_station") if k[0] is not None)
        for a, b in combinations(sorted(by_station), 2):
            x, y = (known(r.speed for r in by_station[s]) for s in (a, b))
            total = sums[a, b]
            total[0] += len(by_station[a]) * len(by_station[b])
            total[1] += len(x) * len(y)
            total[2] += (sum(x) * len(y) + sum(y) * len(x)) / 2
    return [(*pair, n, s / m if m else None) for pair, (n, m, s) in sums.items()]


def receptions(rows):
    heard = Counter()
    for (mmsi, ts), own in groups(rows, "mmsi", "ts"):
        if mmsi is not None and ts is not None:
            heard.update(combinations(sorted(set(known(r.station for r in own))), 2))
    return [(*pair, n) for pair, n in heard.items()]


def first_last(rows):
    for (mmsi,), own in groups(rows, "mmsi"):
        times = known(r.ts for r in own)
        ends = [x for at in ((min(times), max(times)) if times else (None, None))
                for x in (at, min(known(r.station for r in own if at and r.ts == at), default=None))]
        if mmsi is not None:
            yield mmsi, len(own), *ends


VESSELS = {
    "ais_column_profile": profile,
    "duplicate_reports_by_station": lambda rows: [(*k, len(g), n := len({r.raw for r in g}), len(g) - n) for k, g in groups(rows, "station")],
    "station_pair_same_day_speed": pair_speeds,
    "cross_station_receptions": receptions,
    "heading_course_gap_by_station_day": lambda rows: [
        (*k, len(x := known(r.gap() for r in g)), mean(x)) for k, g in groups(rows, "station", "date")],
    "daily_active_vessels": lambda rows: [(*k, len(g), different(g, "mmsi"), different(g, "station")) for k, g in groups(rows, "date")],
    "daily_status_mix": lambda rows: [(*k, len(g), different(g, "mmsi")) for k, g in groups(rows, "date", "status") if k[0]],
    "station_day_share": lambda rows: [(*k, len(g), len(g) / sum(r.date == k[0] for r in rows)) for k, g in groups(rows, "date", "station") if k[0]],
    "not_available_rates_by_station": lambda rows: [
        (*k, len(g), sum(r.speed == 102.3 for r in g), sum(r.course == 360 for r in g), sum(r.heading == 511 for r in g),
         sum(None in (r.speed, r.course, r.heading) for r in g)) for k, g in groups(rows, "station")],
    "vessel_daily_activity": lambda rows: [
        (*k, len(g), different(g, "station"), mean(x := known(r.speed for r in g)), max(x, default=None))
        for k, g in groups(rows, "mmsi", "date") if None not in k],
    "hourly_station_traffic": lambda rows: [
        (station, hour, len(own), different(own, "mmsi")) for (station,), g in groups([r for r in rows if r.ts], "station")
        for hour in {r.ts.replace(minute=0, second=0, microsecond=0) for r in g}
        for own in [[r for r in g if timedelta(0) <= r.ts - hour < timedelta(hours=1)]]],
    "speed_by_status": lambda rows: [
        (*k, len(g), len(x := known(r.speed for r in g)), mean(x), min(x, default=None), max(x, default=None)) for k, g in groups(rows, "status")],
    "vessel_first_last_seen": first_last,
}


def _read(folder, table, columns):
    return duckdb.sql(f"SELECT {', '.join(columns)} FROM '{os.path.join(folder, table)}.parquet'").fetchall()


def _same(got, expected):
    a, b = normalized(got), normalized(expected)
    assert a and close(a, b), diff_summary(a, b)


@pytest.fixture(scope="module")
def log(odd):
    return [Report(*row) for row in _read(odd, "ais_reports", [f'"{c}"' for c in REPORT_COLUMNS])]


@pytest.mark.parametrize("name", VESSELS)
def test_vessel_query(spark, odd, log, name):
    _same(spark_rows(getattr(vessel_log, name)(spark, odd))[1], VESSELS[name](log))


class Corpus:
    """The three line tables as lists of fields and as sets."""

    def __init__(self, folder):
        split = lambda table: [f for (line,) in _read(folder, table, ["line"]) if len(f := re.findall(r"[^ \t\n\r\f\v]+", line)) > 1]
        self.assigned, self.vectors, self.stems = map(split, ("topic_qrels", "term_vectors", "stem_dict"))
        self.docs, self.terms, self.ids, self.named = (defaultdict(set) for _ in range(4))
        self.weights = defaultdict(float)
        for category, doc, *_ in self.assigned:
            self.docs[category].add(doc)
        for doc, *tokens in self.vectors:
            for token in tokens:
                term, _, weight = token.partition(":")
                self.terms[term].add(doc)
                self.weights[doc, term] = max(self.weights[doc, term], Report.number(weight) or 0.0)
        for stem, term, *_ in self.stems:
            self.ids[stem].add(term)
            self.named[term].add(stem)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def top_categories(c):
    for term, stems in c.named.items():
        scores = sorted((-np.float32(jaccard(docs, c.terms[term])), name) for name, docs in c.docs.items() if docs & c.terms[term]) if term in c.terms else []
        yield from ((term, stem, i + 1, name, -float(score)) for stem in stems for i, (score, name) in enumerate(scores[:3]))


def category_stems(c):
    for stem, ids in c.ids.items():
        own = set().union(*(c.terms[i] for i in ids if i in c.terms))
        yield from ((name, stem, len(docs & own), len(docs), len(own), jaccard(docs, own)) for name, docs in c.docs.items() if docs & own)


def document_counts(c):
    lines = defaultdict(list)
    for doc, *tokens in c.vectors:
        lines[doc].append([t.partition(":")[0] for t in tokens])
    for doc, own in lines.items():
        yield doc, len(own), sum(map(len, own)), len(set().union(*own)), sum(doc in docs for docs in c.docs.values())


def weighted_terms(c):
    of_doc = defaultdict(list)
    for (doc, term), w in c.weights.items():
        of_doc[doc].append((term, w))
    for name, docs in c.docs.items():
        sums = defaultdict(float)
        for doc in sorted(docs):
            for term, w in of_doc.get(doc, ()):
                sums[term] += w
        best = sorted((-round(w, 9), term) for term, w in sums.items() if w > 0)[:10]
        yield from ((name, i + 1, term, -w) for i, (w, term) in enumerate(best))


def orphans(c):
    assigned, vectors = Counter(f[1] for f in c.assigned), Counter(f[0] for f in c.vectors)
    yield from ((d, "category_only", n) for d, n in assigned.items() if d not in vectors)
    yield from ((d, "vector_only", n) for d, n in vectors.items() if d not in assigned)


CORPUS = {
    "top_categories_per_stem": top_categories,
    "category_similarity": lambda c: [(a, b, len(c.docs[a] & c.docs[b]), jaccard(c.docs[a], c.docs[b]))
                                      for a, b in combinations(sorted(c.docs), 2) if c.docs[a] & c.docs[b]],
    "category_stem_jaccard": category_stems,
    "document_term_counts": document_counts,
    "category_weighted_terms": weighted_terms,
    "unknown_term_ids": lambda c: [(t, len(docs), sum(x.partition(":")[0] == t for _, *f in c.vectors for x in f))
                                   for t, docs in c.terms.items() if t not in c.named],
    "orphan_documents": orphans,
    "stem_dictionary_conflicts": lambda c: [(kind, value, len(others), sorted(others)) for kind, table in (("term_id", c.named), ("stem", c.ids))
                                            for value, others in table.items() if len(others) > 1],
}


@pytest.fixture(scope="module")
def corpus(odd):
    return Corpus(odd)


@pytest.mark.parametrize("name", CORPUS)
def test_corpus_query(spark, odd, corpus, name):
    _same(spark_rows(getattr(corpus_tables, name)(spark, odd))[1], CORPUS[name](corpus))
