"""Incidents: classification of hit groups, and analytics over stored incidents.

An incident is one group of hits of one rule and component.  It is classified by
joining the component's graph profile, and stamped with the rule's effect and
cause and the detection time.  ``incident_id`` hashes rule, component, run and
chunk, so a re-run produces the same ids.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.functions.time import (seconds_between, timestamp_literal, utc_day, utc_text,
                                      utc_timestamp)
from pipewatch.operators.events import incident_claims, typed_events
from pipewatch.operators.graph import PROFILE_COLUMNS
from pipewatch.operators.metrics import HOUR_MICROS, hourly_errors
from pipewatch.operators.sequence import running_value
from pipewatch.operators.rules import Rule, rules_table

DEFAULT_DETECTED_AT = _dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

INCIDENT_COLUMNS = ["rule_id", "component", "event_ids", "n_events", "owner", "phase",
                    "functional_area", "asset_state", "predecessor", "successor", "effect",
                    "cause", "detected_at", "date", "incident_id"]

# Stored incident columns and the profile columns they were copied from.
STORED_PROFILE_FIELDS = (("owner", "owner"), ("phase", "phase"),
                         ("functionalarea", "functional_area"), ("assetstate", "asset_state"),
                         ("predeccessor", "predecessor"), ("sucessor", "successor"))


def classify(groups: DataFrame, profiles: DataFrame, rules: Sequence[Rule] | Rule,
             detected_at: _dt.datetime = DEFAULT_DETECTED_AT) -> DataFrame:
    """Attach the component profile (null when the component has none), the rule's
    effect and cause, ``detected_at`` and its UTC text ``date``.  ``groups`` carries
    ``rule_id`` or a single rule is given."""
    rule_list = [rules] if isinstance(rules, Rule) else list(rules)
    if "rule_id" not in groups.columns:
        if len(rule_list) != 1:
            raise ValueError("groups without rule_id need exactly one rule")
        groups = groups.withColumn("rule_id", F.lit(rule_list[0].rule_id))
    texts = rules_table(groups.sparkSession, rule_list).select("rule_id", "effect", "cause")
    ts = timestamp_literal(detected_at)
    prof = profiles.select(*PROFILE_COLUMNS)
    return (groups.join(prof, "component", "left")
            .join(F.broadcast(texts), "rule_id", "left")
            .withColumn("detected_at", ts).withColumn("date", utc_text(ts)))


def incident_id(rule_id, component, run_id, chunk):
    return F.sha2(F.concat_ws("|", rule_id, component, run_id.cast("string"),
                              chunk.cast("string")), 256)


def with_incident_id(incidents: DataFrame, run_id: int) -> DataFrame:
    chunk = F.col("chunk") if "chunk" in incidents.columns else F.lit(0)
    return incidents.withColumn("incident_id",
                                incident_id(F.col("rule_id"), F.col("component"),
                                            F.lit(run_id), chunk))


# ----------------------------------------------------------------------------------
# Analytics over stored incidents


def incident_time(incident_docs: DataFrame) -> DataFrame:
    return incident_docs.withColumn("incident_time", utc_timestamp(F.col("date")))


def _distinct_events() -> Column:
    """Distinct ids an incident lists; 0 for a null list, whose ``size`` depends on the session."""
    ids = F.array_distinct(F.filter("events", lambda x: x.isNotNull()))
    return F.when(F.col("events").isNull(), 0).otherwise(F.size(ids))


def incident_summary(incident_docs: DataFrame) -> DataFrame:
    """Incidents, empty incidents and distinct claimed events per day, owner, component."""
    staged = (incident_time(incident_docs)
              .withColumn("day", utc_day(F.col("incident_time")))
              .withColumn("_n", _distinct_events())
              .withColumn("_empty", F.coalesce(F.size("events") <= 0, F.lit(True))))
    return (staged.groupBy("day", "owner", "component")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if("_empty").alias("empty_incidents"),
                 F.sum("_n").cast("long").alias("events")))


def incident_events(incident_docs: DataFrame, event_docs: DataFrame) -> DataFrame:
    """One row per (incident, listed event) with the event's details, ``found`` false
    when the event is not stored.  Twice-indexed copies share no id, so each listed id
    matches at most one stored row."""
    claims = incident_claims(incident_docs)
    ev = typed_events(event_docs).select("doc_id", "component", "event_time", "loglevel",
                                         "errorcode", F.lit(True).alias("found"))
    out = claims.join(ev, "doc_id", "left")
    return out.select("incident_id", "doc_id", F.coalesce("found", F.lit(False)).alias("found"),
                      "component", "event_time", "loglevel", "errorcode")


def incident_spans(incident_docs: DataFrame, event_docs: DataFrame) -> DataFrame:
    """Per stored incident: listed and found events, and their first and last time."""
    per = (incident_events(incident_docs, event_docs).groupBy("incident_id")
           .agg(F.count(F.lit(1)).alias("listed"), F.count_if("found").alias("found"),
                F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")))
    out = incident_docs.select("incident_id").join(per, "incident_id", "left")
    return out.select("incident_id",
                      F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
                      F.coalesce("found", F.lit(0)).cast("long").alias("found"),
                      "first_event", "last_event",
                      seconds_between(F.col("last_event"), F.col("first_event"))
                      .alias("span_seconds"))


def time_between_incidents(incident_docs: DataFrame, block_hours: int = 24 * 7) -> DataFrame:
    """Per component with two or more incidents: count, mean and largest gap in hours
    between consecutive incident times (incidents without a readable time count, but
    have no gap).

    Each incident's predecessor is the latest earlier time of its component, found
    within fixed blocks of ``block_hours`` and carried across blocks through a small
    per-block table, so no task sorts all incidents of a busy component.
    """
    staged = incident_time(incident_docs).filter(F.col("component").isNotNull())
    counts = staged.groupBy("component").agg(F.count(F.lit(1)).alias("incidents"))
    timed = (staged.filter(F.col("incident_time").isNotNull())
             .select("component", F.unix_micros("incident_time").alias("_t")))
    prev = running_value(timed, ["component"], "_t", F.col("_t"), "_prev", how="max",
                         inclusive=False, block_size=block_hours * HOUR_MICROS)
    gaps = (prev.select("component", ((F.col("_t") - F.col("_prev")) / HOUR_MICROS)
                        .alias("_gap"))
            .groupBy("component")
            .agg(F.avg("_gap").alias("mean_gap_hours"), F.max("_gap").alias("max_gap_hours")))
    return (counts.filter(F.col("incidents") >= 2).join(gaps, "component", "left")
            .select("component", "incidents", "mean_gap_hours", "max_gap_hours"))


def correlated_incidents(incident_docs: DataFrame, upstream: DataFrame,
                         window_minutes: int = 60) -> DataFrame:
    """Pairs (a, b) where b's component is a direct upstream neighbour of a's (not a's
    own) and b was raised at most ``window_minutes`` before a, or at the same time.

    Joined on the component pair and an hour bucket of time, so each incident only
    meets incidents of its neighbours in the same or the previous bucket."""
    width = window_minutes * 60 * 1_000_000
    inc = (incident_time(incident_docs).filter(F.col("component").isNotNull()
                                               & F.col("incident_time").isNotNull())
           .select("incident_id", "component", "incident_time",
                   F.floor(F.unix_micros("incident_time") / width).alias("_bucket")))
    edges = upstream.filter(F.col("predecessor") != F.col("component"))
    a = inc.join(edges, "component")
    a = a.withColumn("_b", F.explode(F.array(F.col("_bucket"), F.col("_bucket") - 1)))
    b = inc.select(F.col("incident_id").alias("upstream_incident_id"),
                   F.col("component").alias("predecessor"),
                   F.col("incident_time").alias("_bt"), F.col("_bucket").alias("_b"))
    pairs = a.join(b, ["predecessor", "_b"])
    gap = (F.unix_micros("incident_time") - F.unix_micros("_bt"))
    pairs = pairs.filter((gap >= 0) & (gap <= width))
    return pairs.select("incident_id", "upstream_incident_id", "component",
                        F.col("predecessor").alias("upstream_component"),
                        (gap / 1_000_000).cast("long").alias("gap_seconds"))


def incident_timeline(incident_docs: DataFrame, event_docs: DataFrame, upstream: DataFrame,
                      hours_before: int = 6, hours_after: int = 1) -> DataFrame:
    """Per stored incident, the hours around its run time (``hours_before`` before to
    ``hours_after`` after the hour it was raised in): errors of its own component and,
    summed, of its direct upstream neighbours, for triage along the pipeline.

    Events are first reduced to error counts per component and hour, so a busy
    component adds one row per hour.  Each incident then becomes one row per hour for
    itself and per upstream neighbour, and a single join with the hourly counts and a
    single aggregation give the timeline.  Hours without errors count 0.
    """
    hourly = hourly_errors(event_docs).withColumnRenamed("component", "_target")
    inc = (incident_time(incident_docs)
           .filter(F.col("component").isNotNull() & F.col("incident_time").isNotNull())
           .select("incident_id", "component",
                   F.floor(F.unix_micros("incident_time") / HOUR_MICROS).cast("long")
                   .alias("_h0"))
           .dropDuplicates())
    frame = (inc.withColumn("offset_hours",
                            F.explode(F.sequence(F.lit(-hours_before), F.lit(hours_after))))
             .withColumn("hour", F.col("_h0") + F.col("offset_hours")))
    # Each component's upstream neighbours as one list: bounded by the graph's degree,
    # not by the data, and joined once so every incident is read a single time.
    neighbours = (upstream.filter(F.col("predecessor") != F.col("component"))
                  .groupBy("component")
                  .agg(F.array_sort(F.collect_set("predecessor")).alias("_nb")))
    self_target = F.array(F.struct(F.col("component").alias("t"), F.lit(False).alias("up")))
    up_targets = F.transform(F.coalesce("_nb", F.array().cast("array<string>")),
                             lambda n: F.struct(n.alias("t"), F.lit(True).alias("up")))
    targets = (frame.join(neighbours, "component", "left")
               .select("incident_id", "component", "offset_hours", "hour",
                       F.explode(F.concat(self_target, up_targets)).alias("_x"))
               .select("incident_id", "component", "offset_hours", "hour",
                       F.col("_x.t").alias("_target"), F.col("_x.up").alias("_up")))
    counted = (targets.join(hourly, ["_target", "hour"], "left")
               .withColumn("errors", F.coalesce("errors", F.lit(0))))
    out = (counted.groupBy("incident_id", "component", "offset_hours", "hour")
           .agg(F.sum(F.when(~F.col("_up"), F.col("errors")).otherwise(0)).alias("own"),
                F.sum(F.when(F.col("_up"), F.col("errors")).otherwise(0)).alias("upstream"),
                F.count_if("_up").alias("upstream_components")))
    return out.select("incident_id", "component", "offset_hours",
                      F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour_start"),
                      F.col("own").cast("long").alias("component_errors"),
                      F.col("upstream").cast("long").alias("upstream_errors"),
                      F.col("upstream_components").cast("long").alias("upstream_components"))


def root_cause_candidates(correlated: DataFrame, incident_docs: DataFrame) -> DataFrame:
    """For each incident with correlated upstream incidents, the most likely cause: the
    upstream incident closest before it; ties go to the one holding more events, then
    to the smaller id.  ``candidates`` tells how many upstream incidents qualified."""
    sizes = incident_docs.select(
        F.col("incident_id").alias("upstream_incident_id"),
        F.coalesce(F.size(F.array_distinct("events")), F.lit(0)).alias("_events"))
    ranked = correlated.join(sizes, "upstream_incident_id", "left")
    w = Window.partitionBy("incident_id").orderBy(F.col("gap_seconds").asc(),
                                                  F.col("_events").desc(),
                                                  F.col("upstream_incident_id").asc())
    cnt = Window.partitionBy("incident_id")
    return (ranked.withColumn("_r", F.row_number().over(w))
            .withColumn("candidates", F.count(F.lit(1)).over(cnt))
            .filter(F.col("_r") == 1)
            .select("incident_id", "component", "upstream_incident_id", "upstream_component",
                    "gap_seconds", F.col("_events").cast("long").alias("upstream_events"),
                    F.col("candidates").cast("long").alias("candidates")))


def owner_incident_load(incident_docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Weekly (Monday, UTC) incidents and distinct claimed events per current owner."""
    owners = profiles.select("component", F.col("owner").alias("_owner"))
    staged = (incident_time(incident_docs).drop("owner")
              .join(owners, "component", "left")
              .withColumn("week", F.trunc(utc_day(F.col("incident_time")), "week"))
              .withColumn("_n", _distinct_events()))
    return (staged.groupBy(F.col("_owner").alias("owner"), "week")
            .agg(F.count(F.lit(1)).alias("incidents"), F.sum("_n").cast("long").alias("events")))


def profile_drift(incident_docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """(incident, field) pairs where the stored classification differs from the current
    graph profile; null against a value differs, two nulls do not."""
    cur = profiles.select("component", *[F.col(c).alias(f"_cur_{c}") for _, c in
                                         STORED_PROFILE_FIELDS])
    joined = incident_docs.filter(F.col("component").isNotNull()).join(cur, "component")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(stored).alias("field"), F.col(stored).alias("stored"),
                 F.col(f"_cur_{current}").alias("current"))
        for stored, current in STORED_PROFILE_FIELDS]))
    long = joined.select("incident_id", "component", pairs.alias("p")).select(
        "incident_id", "component", "p.field", "p.stored", "p.current")
    return long.filter(~F.col("stored").eqNullSafe(F.col("current")))
