"""Outages, service levels, uncovered errors and index checks against plain-Python versions."""

import datetime as dt
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import duckdb
import pytest
from brute import event_time, has_token

from conftest import data_dir
from pipewatch.functions import text as T
from pipewatch.operators.coverage import reconcile_index
from pipewatch.plans import detection, incidents, logs, pipeline

ERRORS = {"ERROR", "ERR", "FATAL", "SEVERE", "CRITICAL"}


def rows(root, table):
    found = duckdb.sql(f"select * from '{root}/{table}.parquet'")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


def utc(stamp):
    return None if stamp is None else stamp.replace(tzinfo=None)


def result(frame):
    """Rows as a sorted list of tuples; Spark's timestamps are UTC here."""
    return sorted((tuple(utc(v) if isinstance(v, dt.datetime) else tuple(v) if isinstance(v, list) else v for v in r)
                   for r in frame.collect()), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def graph(root):
    names = {v["vertex_id"]: v for v in rows(root, "graph_vertices")}
    edges = {(e["src"], e["rel"], e["dst"]) for e in rows(root, "graph_edges") if e["src"] in names and e["dst"] in names}
    pipe = {k: v["name"] for k, v in names.items() if v["label"] == "DataPipeline"}
    below = defaultdict(set)
    for a, _, b in edges:
        if a in pipe and b in pipe:
            below[pipe[a]].add(pipe[b])
    owners = defaultdict(set)
    for a, rel, b in edges:
        if rel == "OWNS" and b in pipe:
            owners[pipe[b]].add(names[a]["name"])
    return set(pipe.values()), below, owners


def is_error(event):
    return (event["loglevel"] or "").upper().strip(" ") in ERRORS


def test_cascades(spark, root, graph):
    _, below, _ = graph
    inc = [(r["incident_id"], r["component"], event_time(r["date"], None)) for r in rows(root, "incident_docs")]
    group = list(range(len(inc)))
    window = dt.timedelta(hours=200)  # wide enough for chains of links
    for i, (_, a, t) in enumerate(inc):
        for j, (_, b, u) in enumerate(inc):
            if a and b and t and u and dt.timedelta(0) <= u - t <= window and (a == b or b in below[a]):
                old, new = group[j], group[i]
                group = [new if x == old else x for x in group]
    members = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(inc[i])
    want = []
    for own in members.values():
        first = min(own, key=lambda r: (r[2], r[0]))
        facts = (first[0], len(own), len({c for _, c, _ in own if c}), min(t for *_, t in own), max(t for *_, t in own))
        want += [(r[0], *facts) for r in own]
    assert result(incidents.incident_cascades(spark, root, window_hours=200)) == sorted(want, key=repr)
    assert max(len(own) for own in members.values()) > 2


def test_stakeholders(spark, root, graph):
    names, below, owners = graph
    want = []
    for r in rows(root, "incident_docs"):
        if r["component"] not in names:
            continue
        hops, edge = {r["component"]: 0}, [r["component"]]
        while edge:
            edge = [b for a in edge for b in below[a] if hops.setdefault(b, hops[a] + 1) == hops[a] + 1 and b not in edge]
            edge = list(dict.fromkeys(b for b in edge if hops[b] == max(hops.values())))
        own = defaultdict(list)
        for c, n in hops.items():
            for o in owners[c]:
                own[o].append(n)
        want += [(r["incident_id"], o, min(n) == 0, min(n), len(n)) for o, n in own.items()]
    assert result(incidents.affected_stakeholders(spark, root)) == sorted(want, key=repr)


def test_propagation(spark, root, graph):
    names, below, _ = graph
    hours = defaultdict(set)
    for e in rows(root, "event_docs"):
        t = event_time(e["date"], e["errorcode"])
        if e["component"] is not None and t and is_error(e):
            hours[e["component"]].add(t.replace(minute=0, second=0, microsecond=0))
    every = [h for own in hours.values() for h in own]
    span = (max(every) - min(every)) / dt.timedelta(hours=1) + 1
    want = {}
    for up in names:
        for down in below[up] - {up}:
            if hours[up]:
                n = sum(h + dt.timedelta(hours=1) in hours[down] for h in hours[up])
                lift = n / len(hours[up]) / (len(hours[down]) / span) if hours[down] else None
                want[down, up] = len(hours[up]), len(hours[down]), n, lift
    found = {(r[0], r[1]): tuple(r[2:]) for r in incidents.error_propagation(spark, root).collect()}
    assert found.keys() == want.keys()
    for key, (*counts, lift) in want.items():
        assert found[key][:3] == tuple(counts) and (found[key][3] == lift or math.isclose(found[key][3], lift))


def test_service_levels(spark, root):
    limits = defaultdict(dict)
    for o in rows(root, "service_objectives"):
        own = limits[o["component"], o["indicator"]]
        known = [x for x in (own.get(o["valid_from"]), o["limit_value"]) if x is not None]
        own[o["valid_from"]] = min(known, default=None)
    series = defaultdict(dict)
    for s in rows(root, "indicator_samples"):
        if s["value"] is not None and not math.isnan(s["value"]):
            series[s["component"], s["indicator"]][s["measured_at"]] = s["value"]
    raised = [(r["component"], event_time(r["date"], None)) for r in rows(root, "incident_docs")]
    want = []
    for key, own in series.items():
        valid, run = sorted(limits[key]), []
        for t in [*sorted(own), None]:
            at = bisect_right(valid, t) if t else 0
            limit = limits[key][valid[at - 1]] if at else None
            if t and limit is not None and own[t] > limit:
                run.append(t)
            elif run:
                n = sum(c == key[0] and utc(run[0]) <= u <= utc(run[-1]) + dt.timedelta(hours=6) for c, u in raised)
                want.append((*key, utc(run[0]), utc(run[-1]), len(run), max(own[x] for x in run), n))
                run = []
    assert want and result(incidents.service_level_breaches(spark, root)) == sorted(want, key=repr)


def rule_of(event, message, rules):
    """The first rule that the event passes."""
    for r in rules:
        if (event["component"] is not None and r["component"] in (None, event["component"]) and has_token(event["loglevel"], r["level_term"])
                and (r["message_term"] is None or has_token(message, r["message_term"])) and (r["substring"] is None or r["substring"] in message)):
            return r
    return None


def test_uncovered_errors_and_endpoints(spark, root):
    rules = rows(root, "detection_rules")
    docs = {e["doc_id"]: e for e in rows(root, "event_docs")}
    errors = [e for e in docs.values() if is_error(e)]
    texts = spark.createDataFrame([(e["doc_id"], e["syslog_message"]) for e in errors], "doc_id string, text string")
    template = {r[0]: r[1] for r in texts.select("doc_id", T.message_template(texts["text"])).collect()}
    held = defaultdict(set)
    for i in rows(root, "incident_docs"):
        for e in i["events"] or []:
            held[e].add(i["incident_id"])
    kinds, hosts = defaultdict(list), defaultdict(list)
    for e in errors:
        kinds[template[e["doc_id"]]].append(e)
        named = re.findall(r"(?<![A-Za-z0-9.-])((?:[A-Za-z0-9-]+\.){2,}[A-Za-z0-9-]+):[0-9]", e["message"])
        for host in {h.lower() for h in named}:
            hosts[host].append(e)

    def facts(own):
        times = [t for t in (event_time(e["date"], e["errorcode"]) for e in own) if t]
        return len({e["component"] for e in own} - {None}), min(times, default=None), max(times, default=None)

    free = {t: [e for e in own if not rule_of(e, e["message"], rules)] for t, own in kinds.items()}
    want = [(t, len(own), len(kinds[t]), *facts(own), min(e["doc_id"] for e in own)) for t, own in free.items() if own]
    assert result(detection.uncovered_errors(spark, root)) == sorted(want, key=repr)
    want = [(h, len(own), *facts(own), len(set().union(*(held[e["doc_id"]] for e in own)))) for h, own in hosts.items()]
    assert want and result(detection.failing_endpoints(spark, root)) == sorted(want, key=repr)


def test_index_check_and_whole_pipeline(spark, root):
    events = [r.asDict() for r in logs.ingest_logs(spark, root).collect()]
    assert events
    expected, indexed = defaultdict(list), defaultdict(list)
    for e in events:
        expected[e["source"], e["message"]].append(e["line_no"])
    for d in rows(root, "file_docs"):
        indexed[f"{d['host']}:{d['path']}", d["message"]].append(d["doc_id"])
    want = []
    for key in expected.keys() | indexed.keys():
        n, m = len(expected[key]), len(indexed[key])
        if n != m:
            kind = "missing" if not m else "unexpected" if not n else "too_few" if m < n else "too_many"
            want.append((*key, kind, min(expected[key], default=None), n, m, tuple(sorted(indexed[key]))))
    assert result(logs.reconcile_index(spark, root)) == sorted(want, key=repr)

    rules = sorted((r for r in rows(root, "detection_rules") if r["cap"] > 0), key=lambda r: (r["priority"], r["rule_id"]))
    hits = defaultdict(list)
    for e in events:
        rule = rule_of(e, e["message"], rules)
        if rule:
            hits[rule["rule_id"], e["component"], rule["cap"]].append(e)
    want = []
    for (rule, component, cap), own in hits.items():
        own.sort(key=lambda e: (e["event_time"] is None, e["event_time"], e["source"], e["line_no"]))
        want += [(rule, component, i // cap, tuple(sorted(e["event_id"] for e in own[i : i + cap]))) for i in range(0, len(own), cap)]
    found = pipeline.logs_to_incidents(spark, root)
    assert result(found.select("rule_id", "component", "chunk", "event_ids")) == sorted(want, key=repr)
    assert found.select("incident_id").distinct().count() == len(want)


def test_kinds_of_index_differences(spark):
    # Made-up records and documents.
    events = spark.createDataFrame([("h:p", 1, "a"), ("h:p", 4, "a"), ("h:p", 2, "b"), ("h:p", 3, "c")], "source string, line_no long, message string")
    docs = spark.createDataFrame([("1", "h", "p", "a"), ("3", "h", "p", "b"), ("2", "h", "p", "b"), ("4", "h", "p", "B"), ("5", "h", "p", "c")],
                                 "doc_id string, host string, path string, message string")
    found = {r["message"]: tuple(r)[2:] for r in reconcile_index(events, docs).collect()}
    assert found == {"a": ("too_few", 1, 2, 1, ["1"]), "b": ("too_many", 2, 1, 2, ["2", "3"]), "B": ("unexpected", None, 0, 1, ["4"])}
    assert {r["kind"] for r in reconcile_index(events, docs.limit(0)).collect()} == {"missing"}
