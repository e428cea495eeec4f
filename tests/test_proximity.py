"""Anchorages and shared ids against comparing every two positions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from math import cos, radians

import numpy as np
import pytest

from compare import close, spark_rows
from keelson.operators.reports import type_reports
from keelson.plans import vessel_log
from keelson.sources.tables import REPORT_COLUMNS, read_reports

START = datetime(2031, 5, 8)


def within(places, limit, times=None):
    """For the number of a place, the numbers of all places within ``limit`` metres, and within half an hour if times are given."""
    lon, lat = np.radians(np.array(places, dtype=float).reshape(-1, 2)).T
    seconds = np.array([(t - START).total_seconds() for t in times or ()])

    def around(i):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        near = 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(h, 1))) <= limit
        return set(np.flatnonzero(near & (abs(seconds - seconds[i]) <= 1800) if times else near))
    return around


def log(spark, rows):
    """Invented reports of (seconds, vessel, lon, lat, speed), each sent twice."""
    texts = [(str(START + timedelta(seconds=t)), "1", m, f"{x:.5f}", f"{y:.5f}", str(v), "1", "1", "0") for t, m, x, y, v in rows]
    odd = [(None, None, None, None, None, None, None, None, None), ("x", "1", "v1", "181", "95", "0", "", "", "")]
    return spark.createDataFrame(texts * 2 + odd, ", ".join(f"{c} string" for c in REPORT_COLUMNS))


def placed(raw):
    return [r for r in type_reports(raw).collect()
            if r.mmsi is not None and None not in (r.lon, r.lat) and abs(r.lon) <= 180 and abs(r.lat) <= 90]


def joined(left, around):
    """Groups of numbers that are near each other, directly or through others."""
    left = set(left)
    while left:
        group, todo = [], [left.pop()]
        while todo:
            group.append(todo.pop())
            found = around(group[-1]) & left
            left -= found
            todo += found
        yield group


def anchorages(rows):
    rest = sorted({(r.mmsi, r.lon, r.lat) for r in rows if r.speedoverground is not None and r.speedoverground < 0.5})
    around = within([r[1:] for r in rest], 500)
    dense = [i for i in range(len(rest)) if len({rest[j][0] for j in around(i)}) >= 3]
    for group in joined(dense, around):
        g = [rest[i] for i in group]
        yield (*min(p[1:] for p in g), len({p[0] for p in g}), len(g), *(float(np.mean([p[i] for p in g])) for i in (1, 2)))


def shared(rows):
    ids = defaultdict(set)
    for r in rows:
        if r.ts is not None:
            ids[r.mmsi].add((r.ts, r.lon, r.lat))
    for mmsi, points in ids.items():
        points = sorted(points)
        groups = joined(range(len(points)), within([p[1:] for p in points], 50_000, [p[0] for p in points]))
        tracks = [(points[min(g)], points[max(g)][0], len(g)) for g in groups]
        tracks = [t for t in tracks if t[0][0] < t[1]]
        for i, (first, end, n) in enumerate(tracks):
            if any(first[0] <= e and f[0] <= end for j, (f, e, _) in enumerate(tracks) if i != j):
                yield mmsi, first[0], end, *first[1:], n


def same(df, expected):
    rows, expected = sorted(spark_rows(df)[1]), sorted(expected)
    assert close(rows, expected)
    return len(expected)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whole_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = placed(read_reports(spark, path))
    assert same(vessel_log.vessel_anchorages(spark, path), anchorages(rows)) > 0
    same(vessel_log.shared_vessel_ids(spark, path), shared(rows))
