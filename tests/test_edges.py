"""Exact boundaries, empty tables and repeated runs."""

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from pipewatch.operators.detection import rule_backtest, rule_funnel
from pipewatch.operators.metrics import error_bursts, exception_counts
from pipewatch.operators.sequence import ordered_rank
from pipewatch.plans import detection, logs
from pipewatch.sources.sinks import read_events, read_incidents, write_events, write_incidents

TABLES = ("log_lines", "event_docs", "incident_docs", "graph_vertices", "graph_edges", "detection_rules")


def docs_with(spark, template, rows):
    """Made-up events: rows of column values; the other columns are null."""
    blank = {f.name: None for f in template.schema}
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], template.schema)


def test_rank_with_other_columns_kept(spark):
    rows = spark.range(300_000).select(
        (F.col("id") % 3).alias("key"), F.xxhash64("id").alias("at"), "id", F.repeat(F.lit("x"), 20).alias("kept"))
    ranked = ordered_rank(rows, ["key"], [F.col("at").asc(), F.col("id").asc()], partitions=13)
    right = F.row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    checked = ranked.withColumn("right", right).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rank") != F.col("right")).alias("wrong")).head()
    assert (checked["rows"], checked["wrong"]) == (300_000, 0)


def test_bursts_end_after_exactly_the_gap(spark, small):
    template = spark.read.parquet(f"{small}/event_docs.parquet")
    times = ["10:00:00", "10:04:59", "10:09:59", "10:58:00", "11:02:59", "11:07:59"]
    rows = [{"doc_id": str(i), "component": "c", "loglevel": "ERROR", "date": f"2026-03-02 {t}",
             "errorcode": "000", "message": "m", "indexed_at": dt.datetime(2026, 3, 3)}
            for i, t in enumerate(times)]
    found = error_bursts(docs_with(spark, template, rows)).orderBy("burst_start").collect()
    assert [r["errors"] for r in found] == [2, 1, 2, 1]


def test_exceptions_without_a_prefix_to_their_name(spark, small):
    template = spark.read.parquet(f"{small}/event_docs.parquet")
    trace = "x\njava.lang.Exception: a\nCaused by: java.lang.Error\norg.x.IOException: b\n  Exception"
    found = exception_counts(docs_with(spark, template, [{"doc_id": "1", "component": "c", "message": trace}]))
    assert {r["exception"] for r in found.collect()} == {"java.lang.Exception", "java.lang.Error", "org.x.IOException"}


def test_runs_over_empty_tables_return_no_rows(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    jobs = (logs.ingest_logs, detection.detect_incidents, detection.detect_backlog,
            detection.write_incidents_twice, detection.rule_funnel, detection.rule_backtest)
    assert [job(spark, folder).count() for job in jobs] == [0] * len(jobs)


def test_no_rules_give_no_rows(spark, small):
    events, incidents = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("event_docs", "incident_docs"))
    assert rule_funnel(events, incidents, []).count() == rule_backtest(events, incidents, []).count() == 0


def test_a_retry_without_incidents_clears_its_run(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/incidents"
    rows = spark.createDataFrame([("a", ["1"])], "incident_id string, event_ids array<string>")
    write_incidents(rows, path, 1)
    write_incidents(rows, path, 2)
    write_incidents(rows.limit(0), path, 2)
    assert [r["run_id"] for r in read_incidents(spark, path).collect()] == [1]


def test_backfill_clears_days_without_lines(spark, small):
    lines = spark.read.parquet(f"{small}/log_lines.parquet")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    from pipewatch.operators.logs import ingest

    write_events(ingest(lines), path)
    before = read_events(spark, path).groupBy("event_day").count().collect()
    logs.backfill_days(spark, lines.limit(0), path, "2026-03-05", "2026-03-07")
    after = {r["event_day"]: r["count"] for r in read_events(spark, path).groupBy("event_day").count().collect()}
    chosen = {dt.date(2026, 3, d) for d in (5, 6, 7)}
    assert after == {r["event_day"]: r["count"] for r in before if r["event_day"] not in chosen}
    assert len(after) < len(before)
