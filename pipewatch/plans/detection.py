"""Detection jobs: the storage rule's steps one by one, whole runs that write
incidents, the backlog drain and the multi-rule run, plus claim bookkeeping."""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.operators import detection as D
from pipewatch.operators import events as E
from pipewatch.operators.coverage import failing_endpoints as endpoints
from pipewatch.operators.coverage import uncovered_errors as uncovered
from pipewatch.operators.graph import Graph, profiles
from pipewatch.operators.incidents import (DEFAULT_DETECTED_AT, INCIDENT_COLUMNS, classify,
                                           with_incident_id)
from pipewatch.operators.rules import STORAGE_RULE, Rule, load_rules
from pipewatch.plans.common import graph, storage_rule, tables
from pipewatch.session import fresh_work_dir
from pipewatch.sources.sinks import claims_before, read_incidents, read_run, write_incidents

# ----------------------------------------------------------------------------------
# Claims and events


def read_event_docs(spark: SparkSession, root: str) -> DataFrame:
    """Stored events with typed columns."""
    return E.read_event_docs(tables(spark, root).event_docs)


def unclaimed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that no incident holds, by flag or by listing."""
    t = tables(spark, root)
    return E.unclaimed(t.event_docs.select("doc_id", "partofincident"), t.incident_docs) \
        .select("doc_id")


def claims_from_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Which events each stored incident holds."""
    return E.incident_claims(tables(spark, root).incident_docs)


def mark_claimed_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event marked with whether (and by how many incidents) it is claimed."""
    t = tables(spark, root)
    return E.mark_claimed(t.event_docs, t.incident_docs)


def claim_flag_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Flags that disagree with incident listings, and listed ids with no event."""
    t = tables(spark, root)
    return E.claim_flag_mismatches(t.event_docs, t.incident_docs)


def claim_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Events claimed by more than one incident."""
    return E.claim_conflicts(tables(spark, root).incident_docs)


def duplicate_event_docs(spark: SparkSession, root: str) -> DataFrame:
    """Records indexed more than once."""
    return E.duplicate_event_docs(tables(spark, root).event_docs)


def duplicate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents stored more than once."""
    return E.duplicate_incidents(tables(spark, root).incident_docs)


# ----------------------------------------------------------------------------------
# Search


def token_match_events(spark: SparkSession, root: str, term: str = "hdfs",
                       field: str = "message") -> DataFrame:
    """Events whose ``field`` holds ``term`` as a whole word, ignoring case."""
    ev = tables(spark, root).event_docs
    return D.search(ev, [(field, term)]).select("doc_id", "component")


def search_events(spark: SparkSession, root: str,
                  must: Sequence[tuple[str, str]] = (("loglevel", "error"), ("message", "hdfs")),
                  must_not: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Events matching all ``must`` and none of the ``must_not`` (field, word) pairs."""
    return D.search(tables(spark, root).event_docs, must, must_not).select("doc_id")


# ----------------------------------------------------------------------------------
# The storage rule step by step


def candidate_events(spark: SparkSession, root: str) -> DataFrame:
    """The storage rule's search: error level, the word hdfs, unclaimed."""
    t = tables(spark, root)
    return D.candidates(t.event_docs, t.incident_docs, STORAGE_RULE).select(
        "doc_id", "component", "event_time", "errorcode")


def confirm_hits(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose message holds the exact text HDFS, with evidence."""
    t = tables(spark, root)
    hits = D.confirm(D.candidates(t.event_docs, t.incident_docs, STORAGE_RULE),
                     STORAGE_RULE.substring)
    return hits.select("doc_id", "component", "errorcode", "evidence")


def _capped(t, rule: Rule, k: int) -> DataFrame:
    return D.cap_hits(D.passing_events(t.event_docs, t.incident_docs, rule), k)


def cap_hits(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The oldest ``k`` confirmed unclaimed hits per component."""
    out = _capped(tables(spark, root), STORAGE_RULE, k)
    return out.select("component", F.col("rank").cast("int").alias("rank"), "doc_id",
                      "event_time")


def group_hits(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Each component's capped hits as one list of event ids."""
    out = D.group_hits(_capped(tables(spark, root), STORAGE_RULE, k))
    return out.select("component", "event_ids", "n_events", "first_event_time",
                      "last_event_time")


def classify_incidents(spark: SparkSession, root: str,
                       detected_at: _dt.datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """Hit groups with their component profile, effect, cause and detection time."""
    t = tables(spark, root)
    rule = storage_rule(t)
    groups = D.group_hits(_capped(t, rule, rule.cap))
    out = classify(groups, profiles(graph(t)), rule, detected_at)
    return out.select("component", "n_events", "owner", "phase", "functional_area",
                      "asset_state", "predecessor", "successor", "effect", "cause",
                      "detected_at", "date")


def rule_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether the storage rule fires for each watched component."""
    t = tables(spark, root)
    return D.rule_status(t.event_docs, t.incident_docs, STORAGE_RULE)


def top_error_components(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The components with most storage-rule hits."""
    t = tables(spark, root)
    out = D.top_components(t.event_docs, t.incident_docs, STORAGE_RULE, n)
    return out.select(F.col("rank").cast("int").alias("rank"), "component", "hits")


def rule_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per rule, the events left after each stage."""
    t = tables(spark, root)
    return D.rule_funnel(t.event_docs, t.incident_docs, load_rules(t.detection_rules))


def uncovered_errors(spark: SparkSession, root: str) -> DataFrame:
    """The kinds of errors that no rule catches, to decide which rule to write next."""
    t = tables(spark, root)
    return uncovered(t.event_docs, load_rules(t.detection_rules))


def failing_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Remote hosts that errors name."""
    t = tables(spark, root)
    return endpoints(t.event_docs, t.incident_docs)


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per rule and event day: what the rule matches over all stored events, the
    incidents a daily run would raise, and the share the stored incidents hold."""
    t = tables(spark, root)
    return D.rule_backtest(t.event_docs, t.incident_docs, load_rules(t.detection_rules))


# ----------------------------------------------------------------------------------
# Whole runs


def run_rule(spark: SparkSession, event_docs: DataFrame, incident_docs: DataFrame, g: Graph,
             rule: Rule, incidents_path: str, run_id: int,
             detected_at: _dt.datetime = DEFAULT_DETECTED_AT,
             confirm: str = "before_cap") -> DataFrame:
    """One run of ``rule``: claim up to ``cap`` new hits per component and write one
    classified incident each into partition ``run_id`` of ``incidents_path``.

    Claims are the stored incidents' listings, the in-place flags and the incidents
    of earlier runs in the table; the write replaces the run's own partition only, so
    a retry of the run leaves the table as it was.  Returns the run's incidents.

    ``confirm="after_cap"`` applies the exact-text test after the cap, as the original
    rule did: an incident then lists only the confirmed hits among the first ``cap``
    word matches (possibly none), and unconfirmed matches stay unclaimed, so they are
    capped again by every later run."""
    prior = claims_before(spark, incidents_path, run_id)
    if confirm == "before_cap":
        hits = D.passing_events(event_docs, incident_docs, rule, extra_claims=prior)
        groups = D.group_hits(D.cap_hits(hits, rule.cap))
    elif confirm == "after_cap":
        words_only = dataclasses.replace(rule, substring=None)
        hits = D.passing_events(event_docs, incident_docs, words_only, extra_claims=prior)
        capped = D.cap_hits(hits, rule.cap)
        if rule.substring is not None:
            capped = capped.withColumn(
                "doc_id", F.when(F.col("message").contains(rule.substring), F.col("doc_id")))
        groups = D.group_hits(capped)
    else:
        raise ValueError(f"confirm must be 'before_cap' or 'after_cap', not {confirm!r}")
    incidents = with_incident_id(classify(groups, profiles(g), rule, detected_at), run_id)
    incidents = incidents.select(*INCIDENT_COLUMNS)
    write_incidents(incidents, incidents_path, run_id)
    return read_run(spark, incidents_path, run_id, incidents.schema)


def drain_rule(spark: SparkSession, event_docs: DataFrame, incident_docs: DataFrame, g: Graph,
               rule: Rule, incidents_path: str, run_id: int,
               detected_at: _dt.datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """The whole backlog in one run: every passing hit, cut per component into chunks
    of ``cap`` oldest first, one incident per chunk, all written as run ``run_id``.
    Equal to repeating :func:`run_rule` until nothing is left."""
    prior = claims_before(spark, incidents_path, run_id)
    hits = D.passing_events(event_docs, incident_docs, rule, extra_claims=prior)
    chunks = D.chunk_hits(hits, rule.cap)
    groups = D.group_hits(chunks, by=("component", "chunk"))
    incidents = with_incident_id(classify(groups, profiles(g), rule, detected_at), run_id)
    incidents = incidents.select(*INCIDENT_COLUMNS, "chunk")
    write_incidents(incidents, incidents_path, run_id)
    return read_run(spark, incidents_path, run_id, incidents.schema)


def detect_incidents(spark: SparkSession, root: str,
                     detected_at: _dt.datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """One run of the storage rule, written as run 1 of a new incident table."""
    t = tables(spark, root)
    path = fresh_work_dir(spark, "incidents") + "/incidents"
    out = run_rule(spark, t.event_docs, t.incident_docs, graph(t), storage_rule(t), path, 1,
                   detected_at)
    return out.select(*INCIDENT_COLUMNS)


def detect_backlog(spark: SparkSession, root: str,
                   detected_at: _dt.datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """The whole backlog of the storage rule in one run, in chunks per component."""
    t = tables(spark, root)
    path = fresh_work_dir(spark, "backlog") + "/incidents"
    out = drain_rule(spark, t.event_docs, t.incident_docs, graph(t), storage_rule(t), path, 1,
                     detected_at)
    return out.select(*INCIDENT_COLUMNS, F.col("chunk").cast("int").alias("chunk"))


def detect_multi_rule(spark: SparkSession, root: str,
                      detected_at: _dt.datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """Every rule in one scan; each event goes to the first rule (by priority, then id)
    it passes, and each (rule, component) claims up to the rule's cap."""
    t = tables(spark, root)
    rules = load_rules(t.detection_rules)
    assigned = D.assign_rules(t.event_docs, t.incident_docs, rules)
    groups = D.group_hits(D.cap_per_rule(assigned, rules), by=("rule_id", "component"))
    incidents = with_incident_id(classify(groups, profiles(graph(t)), rules, detected_at), 1)
    return incidents.select(*INCIDENT_COLUMNS)


def write_incidents_twice(spark: SparkSession, root: str) -> DataFrame:
    """Run 1 of the storage rule written twice (a retry), then run 2; the incident
    table read back holds each run once."""
    t = tables(spark, root)
    g, rule = graph(t), storage_rule(t)
    path = fresh_work_dir(spark, "runs") + "/incidents"
    runs = [run_rule(spark, t.event_docs, t.incident_docs, g, rule, path, run_id)
            for run_id in (1, 1, 2)]
    table = read_incidents(spark, path)
    if table is None:  # no run found anything
        table = runs[-1].withColumn("run_id", F.lit(2).cast("long"))
    return table.select("incident_id", "run_id", "component", "event_ids", "n_events")


# Reference SQL (DuckDB, tables as views under their names) for the claim queries.
CLAIM_PAIRS_SQL = """
SELECT DISTINCT e.doc_id, i.incident_id
FROM incident_docs i, UNNEST(i.events) AS e(doc_id)
WHERE e.doc_id IS NOT NULL
"""

UNCLAIMED_EVENTS_SQL = """
SELECT d.doc_id FROM event_docs d
WHERE coalesce(d.partofincident = 'YES', false) = false
  AND d.doc_id NOT IN (SELECT e.doc_id FROM incident_docs i, UNNEST(i.events) AS e(doc_id)
                       WHERE e.doc_id IS NOT NULL)
"""

CLAIM_MARKS_SQL = """
WITH c AS (SELECT e.doc_id, count(DISTINCT i.incident_id) AS n
           FROM incident_docs i, UNNEST(i.events) AS e(doc_id)
           WHERE e.doc_id IS NOT NULL GROUP BY 1)
SELECT d.doc_id, c.n IS NOT NULL AS listed,
       coalesce(d.partofincident = 'YES', false) AS flagged,
       c.n IS NOT NULL OR coalesce(d.partofincident = 'YES', false) AS part_of_incident,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_incidents
FROM event_docs d LEFT JOIN c USING (doc_id)
"""
