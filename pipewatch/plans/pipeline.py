"""The whole way from shipped log lines to classified incidents, as one job.

The job writes three tables below its folder: ``events``, ``graph`` (versions with their
component profiles) and ``incidents`` (by run).  Classification reads the profiles of one
stored graph version and notes its number, so an incident can be traced to the graph it
was judged by.  A run that is repeated replaces its own incidents only.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.operators.incidents import DEFAULT_DETECTED_AT, classify, with_incident_id
from pipewatch.operators.logs import ingest
from pipewatch.operators.rules import Rule, first_rule, load_rules
from pipewatch.operators.sequence import ordered_rank
from pipewatch.plans.common import graph, tables
from pipewatch.session import fresh_work_dir
from pipewatch.sources.graph_store import StoredGraph, store_graph
from pipewatch.sources.sinks import read_events, read_run, write_events, write_incidents

COLUMNS = ["rule_id", "component", "chunk", "event_ids", "n_events", "first_event", "last_event",
           "owner", "phase", "functional_area", "asset_state", "predecessor", "successor", "effect",
           "cause", "incident_id"]


def incidents_of_events(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every event that passes a rule, in exactly one group: per rule and component, oldest
    first, cut after the rule's ``cap`` events.  An event goes to the first rule it passes;
    rules that may hold no event are left out."""
    hits = first_rule(events, [r for r in rules if r.cap > 0]).select(
        "rule_id", "cap", "component", "event_id", "event_time", "source", "line_no")
    order = [F.col("event_time").asc_nulls_last(), F.col("source").asc(), F.col("line_no").asc()]
    ranked = ordered_rank(hits, ["rule_id", "component"], order)
    chunk = F.floor((F.col("rank") - 1) / F.col("cap")).cast("int").alias("chunk")
    return ranked.groupBy("rule_id", "component", chunk).agg(
        F.array_sort(F.collect_list("event_id")).alias("event_ids"), F.count(F.lit(1)).alias("n_events"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def process_logs(spark: SparkSession, lines: DataFrame, stored: StoredGraph, rules: Sequence[Rule], path: str,
                 run_id: int, detected_at: _dt.datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """Store the lines' events, detect and classify their incidents, and store those as run
    ``run_id``; returns the run's incidents as stored."""
    events = ingest(lines)
    write_events(events, f"{path}/events")
    groups = incidents_of_events(read_events(spark, f"{path}/events", events.schema), rules)
    found = with_incident_id(classify(groups, stored.profiles, rules, detected_at), run_id)
    found = found.select(*COLUMNS, "detected_at", F.lit(stored.version).alias("graph_version"))
    write_incidents(found, f"{path}/incidents", run_id)
    return read_run(spark, f"{path}/incidents", run_id, found.schema)


def logs_to_incidents(spark: SparkSession, root: str) -> DataFrame:
    """From shipped lines to classified incidents, for every rule, in a new folder."""
    t = tables(spark, root)
    path = fresh_work_dir(spark, "logs-to-incidents")
    stored = store_graph(graph(t), f"{path}/graph")
    return process_logs(spark, t.log_lines, stored, load_rules(t.detection_rules), path, 1).select(*COLUMNS)
