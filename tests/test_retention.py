"""Stored tables under retries, stops and upkeep, against plain-Python versions."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from brute import event_time
from pyspark.sql import functions as F
from test_outages import rows, utc

from pipewatch.operators.events import INCIDENT_FIELDS, repaired_incidents, typed_events
from pipewatch.operators.graph import Graph
from pipewatch.plans.retention import expire_events, repair_incidents
from pipewatch.sources.sinks import write_events


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def fails_midway(df):
    """The same rows, but the task that reads the last one fails."""
    broken = F.raise_error(F.lit("stopped for the test"))
    return df.withColumn("incident_id", F.when(F.col("incident_id") == "c", broken.cast("string")).otherwise(F.col("incident_id")))


def test_old_events_go_unless_they_are_evidence(spark, odd):
    path, cutoff = new_folder(), dt.datetime(2026, 3, 17, 12)
    events, incidents = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("event_docs", "incident_docs"))
    write_events(typed_events(events), path)
    held = {e for i in rows(odd, "incident_docs") for e in i["events"] or []}

    def left(limit):
        ages = [(e["doc_id"], event_time(e["date"], e["errorcode"]) or utc(e["indexed_at"])) for e in rows(odd, "event_docs")]
        return Counter((k, k in held) for k, t in ages if k in held or t >= limit)

    for limit, expected in ((cutoff, cutoff), (cutoff, cutoff), (cutoff - dt.timedelta(days=3), cutoff), (dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 1))):
        found = expire_events(spark, path, incidents, limit)
        assert Counter((r["doc_id"], r["evidence"]) for r in found.collect()) == left(expected)


def test_repaired_incidents_list_each_event_once(spark, odd):
    stored = rows(odd, "incident_docs")
    first = {}
    for i in sorted(stored, key=lambda i: i["incident_id"]):
        first.setdefault(repr([i[c] for c in INCIDENT_FIELDS]), i)
    lists = {}
    for i in sorted(first.values(), key=lambda i: (i["date"], i["incident_id"])):
        own = {e for e in i["events"] or [] if e is not None}.difference(*lists.values())
        if own:
            lists[i["incident_id"]] = own
    found = repair_incidents(spark, odd).collect()
    assert {r["incident_id"]: r["event_ids"] for r in found} == {k: sorted(v) for k, v in lists.items()}
    incidents = repaired_incidents(spark.read.parquet(f"{odd}/incident_docs.parquet"))
    assert sorted(incidents.collect()) == sorted(repaired_incidents(incidents).collect())
