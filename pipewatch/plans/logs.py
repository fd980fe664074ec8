"""Jobs over shipped log lines: cleaning, assembly, extraction, ingest and the
file-level quality checks.  Each takes a session and the folder of tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.functions.time import utc_day
from pipewatch.operators import logs as L
from pipewatch.operators.coverage import reconcile_index as _reconcile
from pipewatch.operators.graph import unknown_components as _unknown
from pipewatch.plans.common import graph, tables
from pipewatch.session import fresh_work_dir, saved_once
from pipewatch.sources.sinks import read_events, write_events


def clean_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per file line with its first and last delivery and delivery count."""
    return L.clean_lines(tables(spark, root).log_lines)


def assemble_records(spark: SparkSession, root: str) -> DataFrame:
    """Header lines joined with their continuation lines, one row per record."""
    return L.assemble_records(tables(spark, root).log_lines)


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Date, code, level and text of every record, with a parse flag."""
    recs = L.extract_fields(L.assemble_records(tables(spark, root).log_lines))
    return recs.select("source", "line_no", "date", "errorcode", "loglevel", "syslog_message",
                       "event_time", "parsed")


def drop_info_records(spark: SparkSession, root: str) -> DataFrame:
    """The records the agent stores: all but exact INFO."""
    recs = L.drop_levels(L.extract_fields(L.assemble_records(tables(spark, root).log_lines)))
    return recs.select("source", "line_no", "loglevel", "message")


def assign_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """A stable id for every record."""
    recs = L.with_event_id(L.assemble_records(tables(spark, root).log_lines))
    return recs.select("source", "line_no", "event_id")


def ingest_logs_to(spark: SparkSession, root: str, events_path: str) -> DataFrame:
    """Ingest all lines into the event table at ``events_path`` (partitioned by event
    day, re-runs replace the same partitions) and read the table back."""
    events = L.ingest(tables(spark, root).log_lines)
    write_events(events, events_path)
    return read_events(spark, events_path, events.schema).select(*L.EVENT_COLUMNS)


def ingest_logs(spark: SparkSession, root: str) -> DataFrame:
    """Shipped lines to the stored event table, written to a fresh work folder."""
    return ingest_logs_to(spark, root, fresh_work_dir(spark, "events") + "/events")


def reconcile_index(spark: SparkSession, root: str) -> DataFrame:
    """Records of the log files that the index lacks or holds too often, and texts that only
    the index has."""
    t = tables(spark, root)
    return _reconcile(L.ingest(t.log_lines), t.file_docs)


def quarantine_unparsed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that do not parse, with the reason, written to their own table."""
    out = L.quarantine_reasons(L.assemble_records(tables(spark, root).log_lines))
    path = fresh_work_dir(spark, "quarantine") + "/quarantine"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def oversized_records(spark: SparkSession, root: str, max_lines: int = 100,
                      max_chars: int = 20000) -> DataFrame:
    """Records with too many lines or too many characters."""
    return L.oversized_records(L.assemble_records(tables(spark, root).log_lines),
                               max_lines, max_chars)


def missing_line_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Line-number gaps per file."""
    return L.missing_line_ranges(tables(spark, root).log_lines)


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivery counts per file."""
    return L.redelivered_lines(tables(spark, root).log_lines)


def out_of_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Records timed before an earlier record of the same file."""
    recs = L.extract_fields(L.assemble_records(tables(spark, root).log_lines))
    return L.out_of_order_records(recs)


def late_records(spark: SparkSession, root: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Records that reached the shipper more than an hour after their time."""
    recs = L.extract_fields(L.assemble_records(tables(spark, root).log_lines,
                                               keep_arrival=True))
    return L.late_records(recs, max_delay_seconds)


def parse_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of unparsed records per component and arrival day."""
    recs = L.extract_fields(L.assemble_records(tables(spark, root).log_lines,
                                               keep_arrival=True))
    return L.parse_failure_rate(recs)


def unknown_components(spark: SparkSession, root: str) -> DataFrame:
    """Components that log but have no pipeline vertex in the graph."""
    t = tables(spark, root)
    return _unknown(t.log_lines, t.event_docs, graph(t))


def backfill_days(spark: SparkSession, lines: DataFrame, events_path: str, first_day: str,
                  last_day: str) -> None:
    """Rebuild the event-day partitions ``first_day``..``last_day`` (UTC dates, inclusive)
    of the event table from ``lines``; other days and the null day are not touched."""
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    in_days = utc_day(F.col("event_time")).between(F.lit(first), F.lit(last))
    # A record's time stands in its header: a date, and milliseconds that reach another day
    # only with more than three digits.  So only files with a header that may count are
    # assembled, from the first such header on.
    start = F.left("line", F.lit(26))
    day = F.regexp_extract(start, "^\ufeff?(\\d{4}-\\d{2}-\\d{2})[T ]\\d{2}:\\d{2}:\\d{2},", 1)
    may_count = (day != "") & (day <= last_day) & ((day >= first_day) | start.rlike(r",\d{4}"))
    starts = saved_once(lines.filter(may_count).groupBy("source").agg(F.min("line_no").alias("_from")),
                        "backfill-files")
    needed = lines.join(starts, "source").filter(F.col("line_no") >= F.col("_from")).drop("_from")
    chosen = L.ingest(needed).filter(in_days)
    write_events(chosen, events_path, [first + timedelta(days=i) for i in range((last - first).days + 1)])


# Reference SQL (DuckDB) for the per-file delivery counts.
REDELIVERY_SQL = """
WITH per_line AS (
  SELECT source, line_no, min(component) AS component, count(*) AS n_rows,
         count(DISTINCT shipped_at) AS n_times
  FROM log_lines GROUP BY source, line_no),
exact AS (
  SELECT source, sum(c - 1) AS doubled FROM (
    SELECT source, line_no, shipped_at, line, component, count(*) AS c
    FROM log_lines GROUP BY ALL) t GROUP BY source)
SELECT p.source, min(p.component) AS component, CAST(sum(p.n_rows) AS BIGINT) AS rows,
       count(*) AS lines, CAST(sum(p.n_rows) - count(*) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE p.n_times >= 2) AS resent_lines,
       CAST(min(e.doubled) AS BIGINT) AS doubled_rows
FROM per_line p JOIN exact e USING (source) GROUP BY p.source
"""

# Reference SQL (DuckDB) for components that log but have no pipeline vertex.
UNKNOWN_COMPONENTS_SQL = """
WITH l AS (SELECT component, count(*) AS lines FROM log_lines
           WHERE component IS NOT NULL GROUP BY 1),
d AS (SELECT component, count(*) AS docs FROM event_docs
      WHERE component IS NOT NULL GROUP BY 1)
SELECT component, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(docs, 0) AS BIGINT) AS docs
FROM l FULL OUTER JOIN d USING (component)
WHERE component NOT IN (SELECT name FROM graph_vertices WHERE label = 'DataPipeline')
"""
