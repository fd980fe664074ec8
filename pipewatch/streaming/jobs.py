"""Continuous jobs: ingest, record assembly, fan-out to two sinks, and detection.

Each takes a streaming DataFrame (any source: files, a message bus), a work folder
for its tables and a checkpoint folder for Structured Streaming's progress.  All
writes happen in ``foreachBatch`` into partitions keyed by the batch id, so a batch
replayed after a failure overwrites its own output and nothing is written twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.operators import detection as D
from pipewatch.operators import logs as L
from pipewatch.operators.graph import Graph, profiles
from pipewatch.operators.incidents import (DEFAULT_DETECTED_AT, INCIDENT_COLUMNS, classify,
                                           with_incident_id)
from pipewatch.operators.rules import Rule
from pipewatch.sources.sinks import claims_before, read_incidents, write_incidents
from pipewatch.streaming.records import RecordStore, run_stream

IDLE_SECONDS = 600.0


def records_to_events(records: DataFrame) -> DataFrame:
    """The stored-event form of assembled records: fields, INFO dropped, stable ids."""
    return L.with_event_id(L.drop_levels(L.extract_fields(records))).select(*L.EVENT_COLUMNS)


def ingest_stream(spark: SparkSession, lines: DataFrame, work: str, checkpoint: str,
                  flush_at_end: bool = True, extra_sinks: tuple[str, ...] = ()) -> RecordStore:
    """Keep the event table under ``work`` current from a stream of log lines."""
    store = RecordStore(spark, f"{work}/events", transform=records_to_events,
                        extra_sinks=extra_sinks)
    run_stream(store, lines, checkpoint, flush_at_end=flush_at_end)
    return store


def assemble_stream(spark: SparkSession, lines: DataFrame, work: str, checkpoint: str,
                    idle_seconds: float = IDLE_SECONDS, flush_at_end: bool = True) -> RecordStore:
    """Assemble records from a stream of lines; a record is emitted when its file's next
    header arrives or its file has been idle for ``idle_seconds`` of shipping time."""
    store = RecordStore(spark, f"{work}/records", idle_seconds=idle_seconds)
    run_stream(store, lines, checkpoint, flush_at_end=flush_at_end)
    return store


def fan_out_stream(spark: SparkSession, lines: DataFrame, work: str, checkpoint: str,
                   flush_at_end: bool = True) -> tuple[DataFrame, DataFrame]:
    """Ingest a stream into the event table and a second sink; each batch's rows are
    computed once, cached, and written to both.  Returns the two tables read back."""
    second = f"{work}/second_sink"
    store = ingest_stream(spark, lines, work, checkpoint, flush_at_end, extra_sinks=(second,))
    return store.view(), store.view(second)


def detect_stream(spark: SparkSession, events: DataFrame, incident_docs: DataFrame, g: Graph,
                  rule: Rule, incidents_path: str, checkpoint: str,
                  detected_at: _dt.datetime = DEFAULT_DETECTED_AT,
                  available_now: bool = True) -> None:
    """Each micro-batch of stored events is one run: its passing events not claimed by
    stored incidents or by earlier batches are cut per component into incidents of at
    most ``cap`` events and written as run ``batch_id``.  No watermark: a late event is
    claimed by the next batch.  Profiles are derived once per start."""
    prof = profiles(g).persist()

    def run(batch: DataFrame, batch_id: int) -> None:
        prior = claims_before(spark, incidents_path, batch_id)
        hits = D.passing_events(batch, incident_docs, rule, extra_claims=prior)
        chunks = D.chunk_hits(hits, rule.cap)
        groups = D.group_hits(chunks, by=("component", "chunk"))
        inc = with_incident_id(classify(groups, prof, rule, detected_at), batch_id)
        write_incidents(inc.select(*INCIDENT_COLUMNS, "chunk"), incidents_path, batch_id)

    writer = (events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()
    prof.unpersist()


def incidents_by_component(spark: SparkSession, incidents_path: str) -> DataFrame:
    """All events each component's incidents claimed over the whole stream."""
    table = read_incidents(spark, incidents_path)
    if table is None:
        return spark.createDataFrame([], "rule_id string, component string, event_ids array<string>, "
                                         "n_events long")
    claimed = table.select("rule_id", "component", F.explode("event_ids").alias("doc_id"))
    return (claimed.groupBy("rule_id", "component")
            .agg(F.array_sort(F.collect_set("doc_id")).alias("event_ids"))
            .withColumn("n_events", F.size("event_ids").cast("long")))
