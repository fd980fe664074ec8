"""Analytics over stored incidents: summaries, drill-down, spans, cadence,
correlation along the pipeline, owner load and drift from the current graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewatch.operators import incidents as I
from pipewatch.operators import outages as O
from pipewatch.operators.graph import profiles, upstream_neighbors
from pipewatch.plans.common import graph, tables


def incident_summary(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and claimed events per day, owner and component."""
    return I.incident_summary(tables(spark, root).incident_docs)


def incident_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per claimed event of each incident, with the event's details."""
    t = tables(spark, root)
    return I.incident_events(t.incident_docs, t.event_docs)


def incident_spans(spark: SparkSession, root: str) -> DataFrame:
    """First and last event time of each incident."""
    t = tables(spark, root)
    return I.incident_spans(t.incident_docs, t.event_docs)


def time_between_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Mean and largest gap between consecutive incidents of a component."""
    return I.time_between_incidents(tables(spark, root).incident_docs)


def correlated_incidents(spark: SparkSession, root: str, window_minutes: int = 60) -> DataFrame:
    """Incidents paired with upstream incidents raised shortly before them."""
    t = tables(spark, root)
    return I.correlated_incidents(t.incident_docs, upstream_neighbors(graph(t)), window_minutes)


def root_cause_candidates(spark: SparkSession, root: str, window_minutes: int = 60) -> DataFrame:
    """For each incident, the upstream incident most likely to have caused it."""
    t = tables(spark, root)
    corr = I.correlated_incidents(t.incident_docs, upstream_neighbors(graph(t)), window_minutes)
    return I.root_cause_candidates(corr, t.incident_docs)


def incident_timeline(spark: SparkSession, root: str, hours_before: int = 6,
                      hours_after: int = 1) -> DataFrame:
    """Hourly errors of each incident's component and its upstream neighbours around
    the time the incident was raised."""
    t = tables(spark, root)
    return I.incident_timeline(t.incident_docs, t.event_docs, upstream_neighbors(graph(t)),
                               hours_before, hours_after)


def owner_incident_load(spark: SparkSession, root: str) -> DataFrame:
    """Weekly incident and event load per current owner."""
    t = tables(spark, root)
    return I.owner_incident_load(t.incident_docs, profiles(graph(t)))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored classifications that differ from the current profile."""
    t = tables(spark, root)
    return I.profile_drift(t.incident_docs, profiles(graph(t)))


def incident_cascades(spark: SparkSession, root: str, window_hours: float = 6) -> DataFrame:
    """Incidents that spread through connected components, grouped into outages."""
    t = tables(spark, root)
    return O.incident_cascades(t.incident_docs, upstream_neighbors(graph(t)), window_hours)


def affected_stakeholders(spark: SparkSession, root: str) -> DataFrame:
    """Whom to notify of each incident: owners of the failing component and of all below it."""
    t = tables(spark, root)
    return O.affected_stakeholders(t.incident_docs, graph(t))


def error_propagation(spark: SparkSession, root: str) -> DataFrame:
    """How often errors of a component follow those of its upstream neighbours."""
    t = tables(spark, root)
    return O.error_propagation(t.event_docs, upstream_neighbors(graph(t)))


def service_level_breaches(spark: SparkSession, root: str, hours_after: float = 6) -> DataFrame:
    """When components broke their service level objectives, and the incidents raised for it."""
    t = tables(spark, root)
    return O.service_level_breaches(t.indicator_samples, t.service_objectives, t.incident_docs, hours_after)


# Reference SQL (DuckDB) for the dashboard summary.
INCIDENT_SUMMARY_SQL = """
SELECT CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, owner, component,
       count(*) AS incidents,
       count(*) FILTER (WHERE events IS NULL OR len(events) = 0) AS empty_incidents,
       CAST(sum(coalesce(len(list_distinct(list_filter(events, lambda x: x IS NOT NULL))), 0))
            AS BIGINT) AS events
FROM incident_docs GROUP BY ALL
"""


# Reference SQL (DuckDB) for the incident timeline: times parsed as UTC text (a two-digit
# year gains '20', malformed text gives no time), errors counted per component and hour,
# upstream neighbours as pipeline-to-pipeline edges between different components.
INCIDENT_TIMELINE_SQL = """
WITH ev AS (
  SELECT component, errorcode, upper(trim(loglevel)) AS lvl,
         CASE WHEN regexp_matches(date, '^\\d{2}-\\d{2}-\\d{2}[ T]') THEN '20' || date
              ELSE date END AS txt
  FROM event_docs),
errs AS (
  SELECT component,
         date_trunc('hour', TRY_CAST(substr(txt, 1, 10) || ' ' || substr(txt, 12, 8) AS TIMESTAMP)
                            + to_milliseconds(coalesce(TRY_CAST(errorcode AS BIGINT), 0))) AS hour
  FROM ev
  WHERE component IS NOT NULL
    AND regexp_matches(txt, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
    AND lvl IN ('ERROR', 'ERR', 'FATAL', 'SEVERE', 'CRITICAL')),
hourly AS (SELECT component, hour, count(*) AS errors FROM errs
           WHERE hour IS NOT NULL GROUP BY component, hour),
pipe AS (SELECT vertex_id, name FROM graph_vertices WHERE label = 'DataPipeline'),
up AS (SELECT DISTINCT d.name AS component, s.name AS predecessor
       FROM graph_edges e JOIN pipe s ON e.src = s.vertex_id JOIN pipe d ON e.dst = d.vertex_id
       WHERE s.name <> d.name),
raised AS (
  SELECT incident_id, component,
         CASE WHEN regexp_matches(date, '^\\d{2}-\\d{2}-\\d{2}[ T]') THEN '20' || date
              ELSE date END AS txt
  FROM incident_docs),
inc AS (
  SELECT DISTINCT incident_id, component,
         date_trunc('hour', TRY_CAST(substr(txt, 1, 10) || ' ' || substr(txt, 12, 8)
                                     AS TIMESTAMP)) AS h0
  FROM raised
  WHERE component IS NOT NULL
    AND regexp_matches(txt, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')),
frame AS (
  SELECT incident_id, component, off AS offset_hours, h0 + to_hours(off) AS hour
  FROM inc, range(-6, 2) AS r(off)
  WHERE h0 IS NOT NULL)
SELECT f.incident_id, f.component, f.offset_hours, f.hour AS hour_start,
       coalesce(o.errors, 0) AS component_errors,
       CAST(coalesce((SELECT sum(h.errors) FROM up u JOIN hourly h
                      ON h.component = u.predecessor AND h.hour = f.hour
                      WHERE u.component = f.component), 0) AS BIGINT) AS upstream_errors,
       (SELECT count(*) FROM up u WHERE u.component = f.component) AS upstream_components
FROM frame f LEFT JOIN hourly o ON o.component = f.component AND o.hour = f.hour
"""
