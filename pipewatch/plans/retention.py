"""Upkeep of the stored events and incidents: retention, and repair after stopped runs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.operators.events import listed_ids, repaired_incidents
from pipewatch.plans.common import tables
from pipewatch.session import fresh_work_dir
from pipewatch.sources import sinks


def expire_events(spark: SparkSession, events_path: str, incident_docs: DataFrame,
                  cutoff: _dt.datetime) -> DataFrame:
    """Remove the events before ``cutoff`` from the event table, but keep those that an incident
    lists, whatever their age.  Returns what is left and whether it is such evidence."""
    evidence = listed_ids(incident_docs)
    sinks.expire_events(spark, events_path, evidence, cutoff)
    left = sinks.read_events(spark, events_path).join(evidence.withColumn("_held", F.lit(True)), "doc_id", "left")
    return left.select("doc_id", "component", "event_time", F.col("_held").isNotNull().alias("evidence"))


def repair_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Store the incidents anew so that each event belongs to one of them, and the events with
    marks that say just that; returns the incidents.

    An event that was marked by a run which never wrote its incident is free again."""
    t = tables(spark, root)
    path = fresh_work_dir(spark, "repair")
    repaired_incidents(t.incident_docs).write.parquet(f"{path}/incidents")
    kept = spark.read.parquet(f"{path}/incidents")
    marks = listed_ids(kept).withColumn("_mark", F.lit("YES"))
    (t.event_docs.join(marks, "doc_id", "left").withColumn("partofincident", F.col("_mark"))
     .select(*t.event_docs.columns).write.parquet(f"{path}/events"))
    return kept.select("incident_id", "component", "date", F.col("events").alias("event_ids"),
                       F.size("events").cast("long").alias("n_events"))
