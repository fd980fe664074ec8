"""Log shaping: assembly against a DuckDB window query, field extraction on a small
hand-written log, and the file-level checks."""

import datetime as dt
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from pipewatch.operators import logs as L
from pipewatch.plans.logs import backfill_days
from pipewatch.sources.sinks import read_events, write_events

T0 = dt.datetime(2026, 3, 5, 10, 0, 0, tzinfo=dt.timezone.utc)

# A made-up log file for the test: headers, continuation lines, copies, dirty lines.
HAND_LOG = [
    (1, "\ufeff    at orphan.Frame.run(Frame.java:1)"),
    (2, "2024-03-05 10:00:00,001 INFO [main] flow started\r"),
    (3, "2024-03-05 10:00:01,250 ERROR [worker-1] write to HDFS failed"),
    (4, "java.net.ConnectException: Connection refused"),
    (5, "    at example.Writer.flush(Writer.java:42)"),
    (6, "2024-03-05 10:00:02,007 WARNING [worker-1] HDFS is slow"),
    (7, "2024-03-05T10:00:03,500 ERROR [worker-2] T separator"),
    (8, "2024-03-05 10:00:04,010 ??? [worker-2] odd level"),
    (9, "2024-03-05 10:00:05,999 info [worker-3] lower-case info"),
    (10, "2024-03-05 10:00:06,000 INFORMATION [main] not a level"),
    (11, "2024-03-05 10:00:07,123 ERROR [worker-4]  padded body  "),
    (12, ""),
]


def _lines(spark, rows, source="host-a:/var/log/app.log", copies=()):
    data = [(source, "comp-a", n, text, T0 + dt.timedelta(seconds=n)) for n, text in rows]
    data += [(source, "comp-a", n, text, T0 + dt.timedelta(hours=5))
             for n, text in rows if n in copies]
    return spark.createDataFrame(
        data, "source string, component string, line_no long, line string, "
              "shipped_at timestamp")


def test_hand_log_records_and_fields(spark):
    lines = _lines(spark, list(reversed(HAND_LOG)), copies=(3, 4, 11))
    recs = {r.line_no: r for r in L.extract_fields(L.assemble_records(lines)).collect()}
    assert sorted(recs) == [1, 2, 3, 6, 7, 8, 9, 10, 11]
    assert recs[1].message == "    at orphan.Frame.run(Frame.java:1)" and not recs[1].parsed
    assert recs[2].message == "2024-03-05 10:00:00,001 INFO [main] flow started"
    assert recs[3].n_lines == 3 and recs[3].loglevel == "ERROR"
    assert recs[3].syslog_message.endswith("(Writer.java:42)")
    assert recs[6].n_lines == 1
    assert recs[7].parsed is False  # a T-separated header starts a record but does not parse
    assert recs[6].loglevel == "WARNING" and recs[6].errorcode == "007"
    assert recs[8].parsed is False and recs[8].loglevel is None
    assert recs[9].loglevel == "info"
    assert recs[10].parsed is False
    assert recs[11].syslog_message == "[worker-4]  padded body  \n"
    assert recs[11].n_lines == 2
    assert recs[3].event_time == dt.datetime(2024, 3, 5, 10, 0, 1, 250000)
    kept = {r.line_no for r in L.drop_levels(L.extract_fields(L.assemble_records(lines)))
            .collect()}
    assert kept == {1, 3, 6, 7, 8, 9, 10, 11}


def test_quarantine_reasons(spark):
    lines = _lines(spark, HAND_LOG)
    got = {r.line_no: r.reason for r in L.quarantine_reasons(L.assemble_records(lines)).collect()}
    assert got == {1: "no_header", 7: "bad_timestamp", 8: "bad_level", 10: "bad_level"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_assembly_matches_window_query(spark, which, request):
    root = request.getfixturevalue(which)
    got = L.assemble_records(spark.read.parquet(f"{root}/log_lines.parquet"), block_size=5)
    got = got.toPandas()
    want = duckdb.sql(f"""
        with l as (select source, line_no, min(line) line
                   from '{root}/log_lines.parquet' group by 1, 2),
        c as (select *, regexp_replace(line, '\\r$', '') l1 from l),
        c2 as (select *, case when line_no = 1 then regexp_replace(l1, '^' || chr(65279), '')
                              else l1 end l2 from c),
        h as (select *, regexp_matches(l2, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}},')
                        hd from c2),
        s as (select *, sum(case when hd then 1 else 0 end)
                        over (partition by source order by line_no) g from h)
        select source, min(line_no) line_no, count(*) n_lines,
               string_agg(l2, chr(10) order by line_no) message from s group by source, g
    """).df()
    merged = got.merge(want, on=["source", "line_no"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.n_lines_x == merged.n_lines_y).all()
    assert (merged.message_x == merged.message_y).all()


def test_event_ids_do_not_depend_on_partitioning(spark, small):
    lines = spark.read.parquet(f"{small}/log_lines.parquet")
    a = {(r.source, r.line_no): r.event_id for r in L.ingest(lines).collect()}
    b = {(r.source, r.line_no): r.event_id
         for r in L.ingest(lines.repartition(7).union(lines.limit(50)), block_size=3).collect()}
    assert a == b
    assert len(set(a.values())) == len(a)


def test_missing_ranges_and_redelivery(spark):
    rows = [(n, f"2024-03-05 10:00:{n:02d},000 ERROR x") for n in (2, 3, 7, 8, 12)]
    lines = _lines(spark, rows, copies=(3,))
    lines = lines.unionByName(lines.filter("line_no = 8"))
    gaps = sorted((r.first_missing, r.last_missing, r.n_missing)
                  for r in L.missing_line_ranges(lines, block_size=4).collect())
    assert gaps == [(1, 1, 1), (4, 6, 3), (9, 11, 3)]
    red = L.redelivered_lines(lines).collect()[0]
    assert (red.rows, red.lines, red.extra_rows, red.resent_lines, red.doubled_rows) == \
        (7, 5, 2, 1, 1)


def test_out_of_order_records(spark):
    rows = [(1, "2024-03-05 10:00:05,000 ERROR a"), (2, "2024-03-05 10:00:01,000 ERROR b"),
            (3, "2024-03-05 10:00:09,000 ERROR c"), (4, "2024-03-05 10:00:06,000 ERROR d"),
            (5, "2024-03-05 10:00:09,000 ERROR e")]
    recs = L.extract_fields(L.assemble_records(_lines(spark, rows), block_size=2))
    got = sorted((r.line_no, r.prior_max.second) for r in
                 L.out_of_order_records(recs, block_size=2).collect())
    assert got == [(2, 5), (4, 9)]


def test_records_are_assembled_once_to_find_their_order(spark, small):
    events = spark.read.parquet(f"{small}/log_lines.parquet").select("source", "line_no", F.col("shipped_at").alias("event_time"))
    found = L.out_of_order_records(events)
    assert found.inputFiles() and not set(found.inputFiles()) & set(events.inputFiles())


def test_backfill_assembles_only_files_with_records_of_the_days(spark, monkeypatch):
    # Made-up log lines for the test; the code of file c reaches into the next day.
    rows = [("a", 1, "2026-03-09 10:00:00,000 ERROR before"), ("a", 2, "2026-03-10 10:00:00,000 ERROR in"),
            ("a", 3, "  at f(A.java:1)"), ("b", 1, "2026-03-12 10:00:00,000 ERROR after"),
            ("c", 1, "2026-03-09 23:59:59,5000 ERROR late code")]
    lines = spark.createDataFrame([(s, "comp", n, text) for s, n, text in rows],
                                  "source string, component string, line_no long, line string"
                                  ).withColumn("shipped_at", F.current_timestamp())
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    write_events(L.ingest(lines), path)
    before = sorted(map(str, read_events(spark, path).collect()))
    seen, real = [], L.ingest
    monkeypatch.setattr(L, "ingest", lambda part: seen.extend(
        (r.source, r.line_no) for r in part.collect()) or real(part))
    backfill_days(spark, lines, path, "2026-03-10", "2026-03-11")
    assert sorted(seen) == [("a", 2), ("a", 3), ("c", 1)]
    assert sorted(map(str, read_events(spark, path).collect())) == before


def test_first_delivery_of_a_line_decides_where_a_record_starts(spark):
    # Made-up lines for the test; line 5 is sent again later with another text.
    rows = [(1, "2026-03-02 12:00:00,000 ERROR x", 0), (2, "a", 0), (3, "b", 0), (4, "c", 0), (5, "d", 0),
            (5, "2026-03-02 12:00:09,000 ERROR y", 9), (6, "e", 0), (7, "2026-03-02 12:00:10,000 WARN z", 0),
            (8, "f", 0), (9, "g", 0)]
    lines = spark.createDataFrame([("s", "c", n, text, dt.datetime(2026, 3, 2, 12, 0, at)) for n, text, at in rows],
                                  "source string, component string, line_no long, line string, shipped_at timestamp")
    for block_size in (2, 3, 100):
        got = {(r.line_no, r.n_lines) for r in L.assemble_records(lines, block_size=block_size).collect()}
        assert got == {(1, 6), (7, 3)}
