"""Metrics and incident analytics against pandas computations over the same rows."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from pipewatch.operators import incidents as I
from pipewatch.operators import metrics as M
from pipewatch.operators.graph import Graph, upstream_neighbors

ERRORS = {"ERROR", "FATAL", "SEVERE", "CRITICAL"}


def _events(spark, root):
    ev = spark.read.parquet(f"{root}/event_docs.parquet")
    p = ev.toPandas()
    p["event_time"] = [brute.event_time(d, c) for d, c in zip(p.date, p.errorcode)]
    lvl = p.loglevel.str.strip().str.upper().replace({"ERR": "ERROR", "WARNING": "WARN"})
    p["is_error"] = lvl.isin(ERRORS)
    return ev, p


def _utc(ts):
    return pd.Timestamp(ts).tz_convert("UTC").tz_localize(None) if pd.Timestamp(ts).tzinfo \
        else pd.Timestamp(ts)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hourly_windows(spark, which, request):
    root = request.getfixturevalue(which)
    ev, p = _events(spark, root)
    p = p[p.event_time.notna() & p.component.notna()].copy()
    p["h"] = pd.to_datetime(p.event_time).dt.floor("h")
    want = {(r.component, r.h): (r.events, r.errors) for r in
            p.groupby(["component", "h"]).agg(events=("doc_id", "size"),
                                              errors=("is_error", "sum")).reset_index()
            .itertuples()}
    got = {(r.component, pd.Timestamp(r.window_start)): (r.events, r.errors)
           for r in M.error_rate_windows(ev).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_bursts_and_sliding_windows(spark, which, request):
    root = request.getfixturevalue(which)
    ev, p = _events(spark, root)
    p = p[p.event_time.notna() & p.component.notna() & p.is_error]
    want = set()
    sliding = {}
    for comp, grp in p.groupby("component"):
        times = sorted(pd.to_datetime(grp.event_time))
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev < pd.Timedelta(minutes=5):
                n += 1
            else:
                want.add((comp, start, prev, n))
                start, n = t, 1
            prev = t
        want.add((comp, start, prev, n))
        for t in times:
            base = t.floor("15min")
            for k in range(4):
                ws = base - pd.Timedelta(minutes=15 * k)
                sliding[(comp, ws)] = sliding.get((comp, ws), 0) + 1
    got = {(r.component, pd.Timestamp(r.burst_start), pd.Timestamp(r.last_error), r.errors)
           for r in M.error_bursts(ev).collect()}
    assert got == want
    got_sliding = {(r.component, pd.Timestamp(r.window_start)): r.errors
                   for r in M.sliding_error_windows(ev).collect()}
    assert got_sliding == sliding


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lag_percentiles_nearest_rank(spark, which, request):
    root = request.getfixturevalue(which)
    ev, p = _events(spark, root)
    p = p[p.event_time.notna() & p.component.notna() & p.indexed_at.notna()].copy()
    p["delay"] = [(_utc(i) - pd.Timestamp(e)).total_seconds()
                  for i, e in zip(p.indexed_at, p.event_time)]
    got = {r.component: r for r in M.ingest_lag_stats(ev).collect()}
    approx = {r.component: r for r in M.approx_ingest_lag_quantiles(ev).collect()}
    assert set(got) == set(p.component)
    for comp, grp in p.groupby("component"):
        d = sorted(grp.delay)
        n = len(d)
        row = got[comp]
        assert row.n == n
        assert row.p50 == pytest.approx(d[max(math.ceil(0.5 * n), 1) - 1])
        assert row.p95 == pytest.approx(d[max(math.ceil(0.95 * n), 1) - 1])
        assert row.max == pytest.approx(d[-1])
        for q, v in ((0.5, approx[comp].p50), (0.9, approx[comp].p90), (0.99, approx[comp].p99)):
            ranks = [i + 1 for i, x in enumerate(d) if x == pytest.approx(v)]
            target = math.ceil(q * n)
            assert any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks)


def test_correlated_incidents_brute_force(spark, odd):
    inc = spark.read.parquet(f"{odd}/incident_docs.parquet")
    g = Graph(spark.read.parquet(f"{odd}/graph_vertices.parquet"),
              spark.read.parquet(f"{odd}/graph_edges.parquet"))
    up = {(r.component, r.predecessor) for r in upstream_neighbors(g).collect()}
    rows = inc.toPandas()
    rows = rows[rows.component.notna()]
    times = {r.incident_id: dt.datetime.strptime(r.date, "%Y-%m-%d %H:%M:%S")
             for r in rows.itertuples()}
    want = set()
    for a in rows.itertuples():
        for b in rows.itertuples():
            if b.component == a.component or (a.component, b.component) not in up:
                continue
            gap = (times[a.incident_id] - times[b.incident_id]).total_seconds()
            if 0 <= gap <= 3600:
                want.add((a.incident_id, b.incident_id, int(gap)))
    got = {(r.incident_id, r.upstream_incident_id, r.gap_seconds)
           for r in I.correlated_incidents(inc, upstream_neighbors(g)).collect()}
    assert got == want


@pytest.mark.parametrize("block_hours", [1, 24 * 7])
def test_time_between_incidents(spark, odd, block_hours):
    inc = spark.read.parquet(f"{odd}/incident_docs.parquet")
    rows = inc.toPandas()
    rows = rows[rows.component.notna()]
    got = {r.component: r for r in I.time_between_incidents(inc, block_hours).collect()}
    for comp, grp in rows.groupby("component"):
        ts = sorted(dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S") for d in grp.date)
        if len(ts) < 2:
            assert comp not in got
            continue
        gaps = [(b - a).total_seconds() / 3600 for a, b in zip(ts, ts[1:])]
        assert got[comp].incidents == len(ts)
        assert got[comp].mean_gap_hours == pytest.approx(sum(gaps) / len(gaps))
        assert got[comp].max_gap_hours == pytest.approx(max(gaps))


def test_anomalies_against_pandas(spark):
    # Made-up events for the test: a quiet day, then a spike of errors in one hour.
    rows = []
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    for h in range(30):
        n = 9 if h == 28 else 1
        for i in range(n):
            t = base + dt.timedelta(hours=h, minutes=i)
            rows.append((f"e{h}-{i}", "c1", t.strftime("%Y-%m-%d %H:%M:%S"), "000", "ERROR"))
    ev = spark.createDataFrame(rows, "doc_id string, component string, date string, "
                                     "errorcode string, loglevel string")
    ev = ev.withColumn("partofincident", F.lit(None).cast("string")) \
        .withColumn("tags", F.lit(None).cast("array<string>"))
    got = [(r.hour, r.errors) for r in M.error_rate_anomalies(ev).collect()]
    assert got == [(base + dt.timedelta(hours=28), 9)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_incident_timeline_brute_force(spark, which, request):
    root = request.getfixturevalue(which)
    ev, p = _events(spark, root)
    inc = spark.read.parquet(f"{root}/incident_docs.parquet")
    g = Graph(spark.read.parquet(f"{root}/graph_vertices.parquet"),
              spark.read.parquet(f"{root}/graph_edges.parquet"))
    up = {}
    for r in upstream_neighbors(g).collect():
        if r.predecessor != r.component:
            up.setdefault(r.component, set()).add(r.predecessor)
    p = p[p.event_time.notna() & p.component.notna() & p.is_error].copy()
    p["h"] = pd.to_datetime(p.event_time).dt.floor("h")
    per_hour = p.groupby(["component", "h"]).size().to_dict()
    want = set()
    for r in inc.toPandas().itertuples():
        raised = brute.event_time(r.date, None)
        if r.component is None or raised is None:
            continue
        h0 = pd.Timestamp(raised).floor("h")
        for off in range(-6, 2):
            h = h0 + pd.Timedelta(hours=off)
            neighbours = up.get(r.component, set())
            want.add((r.incident_id, r.component, off, h,
                      per_hour.get((r.component, h), 0),
                      sum(per_hour.get((n, h), 0) for n in neighbours), len(neighbours)))
    rows = I.incident_timeline(inc, ev, upstream_neighbors(g)).collect()
    got = {(r.incident_id, r.component, r.offset_hours, pd.Timestamp(r.hour_start),
            r.component_errors, r.upstream_errors, r.upstream_components) for r in rows}
    assert len(rows) == len(got)
    assert got == want
