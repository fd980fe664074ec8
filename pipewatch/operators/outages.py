"""How failures spread: incidents that belong to one outage, the people they concern,
errors that follow errors upstream, and broken service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.operators.graph import Graph, owner_candidates, reachability
from pipewatch.operators.groups import connected_groups
from pipewatch.operators.incidents import incident_time
from pipewatch.operators.metrics import HOUR_MICROS, hourly_errors
from pipewatch.operators.sequence import running_value
from pipewatch.session import saved_once

#: Time scans are cut into pieces of two weeks, so that no task holds all rows of a busy component.
SCAN_MICROS = 14 * 24 * HOUR_MICROS


def incident_cascades(incident_docs: DataFrame, upstream: DataFrame, window_hours: float = 6) -> DataFrame:
    """Each incident with its cascade: incidents joined by links, directly or through others.

    Two incidents are linked if at most ``window_hours`` lie between them and they have the
    same component, or the earlier one's is a direct upstream neighbour of the other's.  The
    earliest incident names the cascade; incidents without a component or a time stand alone.

    No pair of incidents is listed.  A component's incidents are cut into runs where the gap
    is too long, and an incident needs a link only to the nearest one before it upstream:
    all others in reach belong to the same run as that one.
    """
    width = int(window_hours * HOUR_MICROS)
    inc = incident_time(incident_docs).select("incident_id", "component", "incident_time",
                                              F.unix_micros("incident_time").alias("_t"))
    moments = inc.filter("component is not null and _t is not null").select("component", "_t").distinct()
    gaps = running_value(moments, ["component"], "_t", F.col("_t"), "_before", how="max",
                         inclusive=False, block_size=SCAN_MICROS)
    starts = F.when(F.col("_before").isNull() | (F.col("_t") - F.col("_before") > width), F.col("_t"))
    runs = running_value(gaps, ["component"], "_t", starts, "_run", how="max", block_size=SCAN_MICROS)
    runs = saved_once(runs.select("component", "_t", "_run"), "incident-runs")

    edges = upstream.filter("component != predecessor")
    # On each connection, upstream incidents (even places) and downstream ones (odd places) in one sequence.
    above = runs.withColumnRenamed("component", "predecessor").join(edges, "predecessor")
    below = runs.join(edges, "component")
    cols = ["predecessor", "component", "_t", "_run"]
    met = (above.select(*cols, F.lit(0).alias("_side")).unionByName(below.select(*cols, F.lit(1).alias("_side")))
           .withColumn("_place", 2 * F.col("_t") + F.col("_side")))
    near = running_value(met, ["predecessor", "component"], "_place",
                         F.when(F.col("_side") == 0, F.struct("_t", "_run")), "_near", how="max",
                         block_size=2 * SCAN_MICROS)
    links = (near.filter((F.col("_side") == 1) & (F.col("_near._t") >= F.col("_t") - width))
             .select(F.struct("component", "_run").alias("a"),
                     F.struct(F.col("predecessor").alias("component"), F.col("_near._run").alias("_run")).alias("b"))
             .distinct())
    groups = connected_groups(links).select("node.*", "label")

    own = F.struct("component", "_run")
    placed = (inc.join(runs, ["component", "_t"], "left").join(groups, ["component", "_run"], "left")
              .withColumn("_label", F.coalesce("label", F.when(F.col("_run").isNotNull(), own)))
              # A key that is never null: the first run of the cascade, or the incident itself.
              .withColumn("_key", F.coalesce(F.concat(F.lit("run "), F.col("_label._run").cast("string"), F.lit(" "), F.col("_label.component")),
                                             F.concat(F.lit("incident "), "incident_id"))))
    whole = placed.groupBy("_key").agg(
        F.min_by("incident_id", F.struct("_t", "incident_id")).alias("cascade_id"),
        F.count(F.lit(1)).alias("incidents"), F.count_distinct("component").alias("components"),
        F.min("incident_time").alias("started"), F.max("incident_time").alias("ended"))
    return placed.select("incident_id", "_key").join(whole, "_key").drop("_key")


def affected_stakeholders(incident_docs: DataFrame, g: Graph) -> DataFrame:
    """Per incident, the owners of its component and of all components downstream of it:
    how many of these each one owns, the shortest way to one of them, and whether the failing
    component is among them.

    Ways are followed only from components that have incidents, once for each of them.
    """
    failing = (g.components().join(incident_docs.select("component").distinct(), "component", "left_semi"))
    names = g.components()
    reached = reachability(g, failing.select("vertex_id")).unionByName(
        failing.select(F.col("vertex_id").alias("anc"), F.col("vertex_id").alias("node"), F.lit(0).alias("hops")))
    affected = (reached.join(names.select(F.col("vertex_id").alias("node"), "component"), "node")
                .join(names.select(F.col("vertex_id").alias("anc"), F.col("component").alias("failing")), "anc")
                .groupBy("failing", "component").agg(F.min("hops").alias("hops")))
    owners = owner_candidates(g).select("component", F.col("value").alias("stakeholder")).distinct()
    concerned = affected.join(owners, "component").groupBy("failing", "stakeholder").agg(
        F.min("hops").cast("int").alias("hops"), F.count(F.lit(1)).alias("components"))
    return (incident_docs.select("incident_id", F.col("component").alias("failing")).join(concerned, "failing")
            .select("incident_id", "stakeholder", (F.col("hops") == 0).alias("responsible"), "hops", "components"))


def error_propagation(event_docs: DataFrame, upstream: DataFrame) -> DataFrame:
    """Per connection, how many of the upstream component's hours with errors are followed by
    an hour with errors downstream, and how much more often than by chance (``lift``).

    Events are counted by component and hour first; connections only meet these hours.
    """
    hours = saved_once(hourly_errors(event_docs).select("component", "hour"), "error-hours")
    counts = hours.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    span = hours.agg(F.max("hour") - F.min("hour") + 1).head()[0]
    edges = upstream.filter("component != predecessor")
    followed = (hours.select(F.col("component").alias("predecessor"), (F.col("hour") + 1).alias("hour"))
                .join(edges, "predecessor").join(hours, ["component", "hour"])
                .groupBy("component", "predecessor").agg(F.count(F.lit(1)).alias("followed")))
    out = (edges.join(counts.select(F.col("component").alias("predecessor"), F.col("n").alias("upstream_hours")), "predecessor")
           .join(counts.withColumnRenamed("n", "downstream_hours"), "component", "left")
           .join(followed, ["component", "predecessor"], "left").fillna(0, ["downstream_hours", "followed"]))
    chance = F.nullif("downstream_hours", F.lit(0)) / F.lit(span)
    return out.select("component", "predecessor", "upstream_hours", "downstream_hours", "followed",
                      (F.col("followed") / F.col("upstream_hours") / chance).alias("lift"))


def service_level_breaches(samples: DataFrame, objectives: DataFrame, incident_docs: DataFrame,
                           hours_after: float = 6) -> DataFrame:
    """Runs of measurements of one component and indicator that all exceed the limit valid at
    their time, with the component's incidents from a run's start to ``hours_after`` its end.

    Repeated samples count once; failed ones (null or NaN) are left out.  A limit holds until
    the next entry; of entries from the same moment the smallest limit counts.
    """
    key = ["component", "indicator"]
    limits = (objectives.groupBy(*key, F.unix_micros("valid_from").alias("_t"))
              .agg(F.min("limit_value").alias("limit")))
    measured = (samples.filter("value is not null and not isnan(value)")
                .groupBy(*key, F.unix_micros("measured_at").alias("_t")).agg(F.max("value").alias("value")))
    # Limits and measurements in one sequence; a limit comes before a measurement of the same moment.
    both = (limits.select(*key, "_t", "limit", F.lit(None).cast("double").alias("value"), (2 * F.col("_t")).alias("_place"))
            .unionByName(measured.select(*key, "_t", F.lit(None).cast("double").alias("limit"), "value",
                                         (2 * F.col("_t") + 1).alias("_place"))))
    judged = (running_value(both, key, "_place", F.when(F.col("value").isNull(), F.struct("_t", "limit")), "_valid",
                            how="max", block_size=2 * SCAN_MICROS).filter("value is not null")
              .select(*key, "_t", "value", F.coalesce(F.col("value") > F.col("_valid.limit"), F.lit(False)).alias("_over")))
    # Measurements of one run have the same last good one before them.
    runs = running_value(judged, key, "_t", F.when(~F.col("_over"), F.col("_t")), "_good", how="max", block_size=SCAN_MICROS)
    breaches = (runs.filter("_over").groupBy(*key, "_good")
                .agg(F.min("_t").alias("_from"), F.max("_t").alias("_to"), F.count(F.lit(1)).alias("samples"),
                     F.max("value").alias("worst")).drop("_good"))
    # Incidents meet only the breaches of their own day.
    last = F.col("_to") + int(hours_after * HOUR_MICROS)
    day = 24 * HOUR_MICROS
    days = breaches.select("component", "indicator", "_from", last.alias("_last"), F.explode(
        F.sequence(F.floor(F.col("_from") / day), F.floor(last / day))).alias("_day"))
    raised = incident_time(incident_docs).select("component", F.unix_micros("incident_time").alias("_at"))
    raised = raised.withColumn("_day", F.floor(F.col("_at") / day))
    answered = (days.join(raised, ["component", "_day"]).filter("_at between _from and _last")
                .groupBy(*key, "_from").agg(F.count(F.lit(1)).alias("incidents")))
    return breaches.join(answered, [*key, "_from"], "left").select(
        *key, F.timestamp_micros("_from").alias("started"), F.timestamp_micros("_to").alias("ended"), "samples", "worst",
        F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"))
