"""Reports on events, incidents and log lines against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import mean, pstdev

import pytest
from brute import event_time, has_token
from test_outages import is_error, result, rows, utc

from conftest import data_dir
from pipewatch.operators.metrics import error_rate_anomalies
from pipewatch.plans import detection, incidents
from pipewatch.plans import graph as graphs

LEVELS = {"ERR": "ERROR", "WARNING": "WARN"}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def events(root):
    return rows(root, "event_docs")


@pytest.fixture(scope="module")
def stored(root):
    """Stored incidents, with the distinct ids that each one lists."""
    return [i | {"ids": {e for e in i["events"] or [] if e is not None}} for i in rows(root, "incident_docs")]


@pytest.fixture(scope="module")
def listed(stored):
    return set().union(*(i["ids"] for i in stored))


def when(event):
    return event_time(event["date"], event["errorcode"])


def level(event):
    raw = event["loglevel"]
    return None if raw is None else LEVELS.get(raw.upper().strip(" "), raw.upper().strip(" "))


def full_date(text):
    return "20" + text if text and text[2:3] == "-" else text


def ordered(found):
    return sorted(found, key=repr)


def test_read_event_docs(spark, root, events):
    assert result(detection.read_event_docs(spark, root)) == ordered(
        (e["doc_id"], e["component"], full_date(e["date"]), when(e), level(e), e["partofincident"] == "YES",
         "_parsefailure" in "".join(e["tags"] or "")) for e in events)


def test_confirmed_hits_and_top_components(spark, root, events, listed):
    hits = [e for e in events if has_token(e["loglevel"], "error") and has_token(e["message"], "hdfs") and "HDFS" in e["message"]
            and e["partofincident"] != "YES" and e["doc_id"] not in listed]
    found = detection.confirm_hits(spark, root).collect()
    assert Counter((r["doc_id"], r["component"], r["errorcode"]) for r in found) == Counter((e["doc_id"], e["component"], e["errorcode"]) for e in hits)
    assert all(r["doc_id"] in r["evidence"] and (r["errorcode"] or "") in r["evidence"] for r in found)
    counts = Counter(e["component"] for e in hits if e["component"] is not None)
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert result(detection.top_error_components(spark, root)) == ordered((n, *x) for n, x in enumerate(top, 1))


def test_claims_against_flags(spark, root, events, stored, listed):
    wrong = [(e["doc_id"], e["component"], "list_only" if e["doc_id"] in listed else "flag_only")
             for e in events if (e["partofincident"] == "YES") != (e["doc_id"] in listed)]
    missing = [(k, None, "missing_event") for k in listed - {e["doc_id"] for e in events}]
    assert result(detection.claim_flag_mismatches(spark, root)) == ordered(wrong + missing)
    holders = defaultdict(set)
    for i in stored:
        for e in i["ids"]:
            holders[e].add(i["incident_id"])
    assert result(detection.claim_conflicts(spark, root)) == ordered((e, tuple(sorted(h)), len(h)) for e, h in holders.items() if len(h) > 1)


def test_copies(spark, root, events, stored):
    groups = defaultdict(list)
    for e in events:
        groups[tuple(e[c] for c in ("component", "path", "message", "date", "errorcode"))].append(e)
    first = {k: min(g, key=lambda e: (e["indexed_at"], e["doc_id"]))["doc_id"] for k, g in groups.items()}
    assert result(detection.duplicate_event_docs(spark, root)) == ordered(
        (first[k], tuple(sorted(e["doc_id"] for e in g)), len(g)) for k, g in groups.items() if len(g) > 1)
    same = defaultdict(list)
    for i in stored:
        same[repr([v for c, v in i.items() if c not in ("incident_id", "ids")])].append(i["incident_id"])
    assert result(detection.duplicate_incidents(spark, root)) == ordered((min(g), tuple(sorted(g)), len(g)) for g in same.values() if len(g) > 1)


def test_events_and_spans_of_incidents(spark, root, events, stored):
    by_id = {e["doc_id"]: e for e in events}
    details = {(i["incident_id"], k) for i in stored for k in i["ids"]}
    assert result(incidents.incident_events(spark, root)) == ordered(
        (i, k, True, by_id[k]["component"], when(by_id[k]), by_id[k]["loglevel"], by_id[k]["errorcode"]) if k in by_id
        else (i, k, False, None, None, None, None) for i, k in details)
    spans = []
    for i in stored:
        own = [by_id[k] for k in i["ids"] if k in by_id]
        times = [when(e) for e in own if when(e)]
        span = (min(times), max(times), (max(times) - min(times)).total_seconds()) if times else (None,) * 3
        spans.append((i["incident_id"], len(i["ids"]), len(own), *span))
    assert result(incidents.incident_spans(spark, root)) == ordered(spans)


def test_weekly_load_of_owners(spark, root, stored):
    owner = {r["component"]: r["owner"] for r in graphs.component_profiles(spark, root).collect()}
    load = defaultdict(lambda: [0, 0])
    for i in stored:
        day = event_time(i["date"], None).date()
        own = load[owner.get(i["component"]), day - dt.timedelta(days=day.weekday())]
        own[0] += 1
        own[1] += len(i["ids"])
    found = [(r["owner"], r["week"], r["incidents"], r["events"]) for r in incidents.owner_incident_load(spark, root).collect()]
    assert ordered(found) == ordered((*k, *v) for k, v in load.items())


def test_errors_on_each_host(spark, root, events):
    vertices = {v["vertex_id"]: v for v in rows(root, "graph_vertices")}
    placed = defaultdict(set)
    for e in rows(root, "graph_edges"):
        a, b = vertices.get(e["src"]), vertices.get(e["dst"])
        if a and b and e["rel"] == "HOSTEDON" and a["label"] == "DataPipeline" and b["label"] == "Infrastructure":
            placed[b["name"]].add(a["name"])
    errors = Counter(e["component"] for e in events if is_error(e))
    assert result(graphs.infrastructure_error_counts(spark, root)) == ordered((h, len(c), sum(errors[x] for x in c)) for h, c in placed.items())


def test_hours_with_many_errors(spark, root, events):
    """Lower limits than usual, so that small tables have such hours."""
    hours = defaultdict(Counter)
    for e in events:
        if e["component"] is not None and when(e):
            hours[e["component"]][int((when(e) - dt.datetime(1970, 1, 1)).total_seconds()) // 3600] += is_error(e)
    flagged = {}
    for component, errors in hours.items():
        for hour, n in errors.items():
            base = [errors.get(h, 0) for h in range(hour - 24, hour)]
            if hour - 24 >= min(errors) and n >= 1 and n > mean(base) + pstdev(base):
                flagged[component, dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour)] = (n, mean(base), pstdev(base))
    found = error_rate_anomalies(spark.read.parquet(f"{root}/event_docs.parquet"), sigmas=1.0, min_errors=1).collect()
    assert flagged and len(found) == len(flagged)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(flagged[r["component"], utc(r["hour"])])
