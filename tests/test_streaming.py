"""The streaming record store against batch assembly over the same lines."""

import datetime as dt
import shutil
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.operators.logs import assemble_records
from pipewatch.streaming import records
from pipewatch.streaming.jobs import detect_stream, incidents_by_component
from pipewatch.streaming.records import RecordStore

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
SCHEMA = "source string, component string, line_no long, line string, shipped_at timestamp"


def _batch(spark, rows):
    return spark.createDataFrame(
        [(s, "comp", n, text, T0 + dt.timedelta(minutes=m)) for s, n, text, m in rows], SCHEMA)


def _records(df):
    return sorted((r.source, r.line_no, r.n_lines, r.message) for r in df.collect())


# Made-up log lines for the test, delivered in four batches.
BATCHES = [
    [("a", 1, "2026-03-02 12:00:00,000 ERROR x", 0), ("a", 2, "  at f(A.java:1)", 0),
     ("b", 2, "2026-03-02 12:00:00,000 WARN y", 0)],
    [("a", 3, "  at g(A.java:2)", 1), ("a", 4, "2026-03-02 12:01:00,000 INFO z", 1),
     ("b", 1, "orphan line before the header", 1),                     # late, before open
     ("a", 2, "  at f(A.java:1)", 1)],                                 # re-sent copy
    [("c", 1, "2026-03-02 12:02:00,000 ERROR c1", 30), ("c", 2, "Caused by: q", 30)],
    [("a", 5, "  at h(A.java:3)", 31), ("b", 3, "2026-03-02 12:31:00,000 ERROR w", 31)],
]


def test_store_matches_batch_assembly(spark):
    store = RecordStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), idle_seconds=600)
    for i, rows in enumerate(BATCHES):
        store.process(_batch(spark, rows), i)
    store.process(_batch(spark, BATCHES[3]), 3)  # replay of the last batch
    store.flush()
    all_lines = _batch(spark, [r for rows in BATCHES for r in rows])
    assert _records(store.view()) == _records(assemble_records(all_lines))


def test_flush_at_every_stop_loses_and_repeats_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(BATCHES):
        store = RecordStore(spark, path)
        store.process(_batch(spark, rows), i)
        store.flush()
        so_far = _batch(spark, [r for part in BATCHES[:i + 1] for r in part])
        assert _records(store.view()) == _records(assemble_records(so_far))


def test_late_lines_are_looked_up_in_the_steps_that_can_hold_them(spark, monkeypatch):
    # Made-up log lines for the test: one file over three batches, then a late line of the third.
    def text(n, minute):
        return [("a", n, f"2026-03-02 12:{minute:02d}:00,000 ERROR e{n}", minute), ("a", n + 1, "  at f(A.java:1)", minute)]

    batches = [text(1, 0), text(3, 1), [*text(5, 2), *text(8, 2)], [("a", 7, "  at late(A.java:9)", 9)]]
    looked_up, real = [], RecordStore._stored_lines

    def note(store, *args):
        steps, lines = real(store, *args)
        looked_up.append((steps, sorted(r.line_no for r in lines.collect())))
        return steps, lines

    monkeypatch.setattr(RecordStore, "_stored_lines", note)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(batches[:3]):
        RecordStore(spark, f"{folder}/new").process(_batch(spark, rows), i)
    # A store of an earlier version has no table of touched files.
    shutil.copytree(f"{folder}/new", f"{folder}/old", ignore=shutil.ignore_patterns("touched"))
    expected = _records(assemble_records(_batch(spark, [r for rows in batches for r in rows])))
    for name in ("new", "old"):
        store = RecordStore(spark, f"{folder}/{name}")
        store.process(_batch(spark, batches[3]), 3)
        store.flush()
        assert _records(store.view()) == expected
    assert looked_up == [([4], [5, 6, 8, 9]), ([0, 2, 4], [1, 2, 3, 4, 5, 6, 8, 9])]


def test_open_records_are_found_among_the_lines_from_the_last_header_on(spark, monkeypatch):
    # Made-up log lines for the test.  Of line 5 of file b, the copy delivered first is no header.
    rows = [("a", n, f"2026-03-02 12:00:00,000 ERROR e{n}" if n % 3 == 1 else "  at f(A.java:1)", 0) for n in range(1, 9)]
    rows += [("b", 3, "2026-03-02 12:00:00,000 WARN y", 0), ("b", 4, "  at g(A.java:2)", 0), ("b", 5, "  at h(A.java:3)", 0),
             ("b", 5, "2026-03-02 12:00:00,000 WARN z", 1)]
    searched, real = [], records._last_records
    monkeypatch.setattr(records, "_last_records",
                        lambda lines: searched.append(sorted((r.source, r.line_no) for r in lines.collect())) or real(lines))
    store = RecordStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.process(_batch(spark, rows), 0)
    assert searched == [[("a", 7), ("a", 8), ("b", 5), ("b", 5)],
                        [("a", 7), ("a", 8), ("b", 3), ("b", 4), ("b", 5), ("b", 5)]]
    assert [(s, n) for s, n, _, _ in _records(store.view())] == [("a", 1), ("a", 4)]
    more = [("a", 9, "  at i(A.java:4)", 2), ("b", 6, "2026-03-02 12:02:00,000 WARN last", 2)]
    store.process(_batch(spark, more), 1)
    store.flush()
    assert _records(store.view()) == _records(assemble_records(_batch(spark, rows + more)))


def test_lines_of_a_batch_are_not_copied_to_checkpoints(spark, monkeypatch):
    copies, real = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a, **k: copies.append(df.columns) or real(df, *a, **k))
    store = RecordStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.process(_batch(spark, BATCHES[0]), 0)
    assert copies == []


def test_records_wait_for_next_header_or_idle_time(spark):
    store = RecordStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), idle_seconds=600)
    store.process(_batch(spark, BATCHES[0]), 0)
    assert _records(store.view()) == []  # both files end in an open record
    store.process(_batch(spark, BATCHES[1]), 1)
    got = {(s, n) for s, n, _, _ in _records(store.view())}
    assert got == {("a", 1), ("b", 1)}  # a:1 closed by the header at 4; b:1 by b:2
    store.process(_batch(spark, BATCHES[2]), 2)
    got = {(s, n) for s, n, _, _ in _records(store.view())}
    # 30 minutes later the open records of a and b are idle and flushed; c is new.
    assert {("a", 4), ("b", 2)} <= got and ("c", 1) not in got


def test_detection_stream_claims_each_event_once(spark):
    # Made-up indexed events for the test, two of them for the same component.
    rows = [("d1", "c1", "write to HDFS failed", "2026-03-02 00:00:01", "001", "ERROR"),
            ("d2", "c1", "HDFS write failed", "2026-03-02 00:00:02", "002", "ERROR"),
            ("d3", "c2", "hdfs only lower case", "2026-03-02 00:00:03", "003", "ERROR")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ev = spark.createDataFrame(rows, "doc_id string, component string, message string, "
                                     "date string, errorcode string, loglevel string")
    ev = (ev.withColumn("partofincident", F.lit(None).cast("string"))
          .withColumn("tags", F.lit(None).cast("array<string>"))
          .withColumn("indexed_at", F.current_timestamp()))
    for i in range(3):
        ev.filter(F.col("doc_id") == f"d{i + 1}").write.parquet(f"{folder}/in/p{i}")
    stream = (spark.readStream.schema(ev.schema).option("maxFilesPerTrigger", 1)
              .parquet(f"{folder}/in/*/"))
    from pipewatch.operators.graph import Graph
    from pipewatch.operators.rules import STORAGE_RULE
    g = Graph(spark.createDataFrame([], "vertex_id long, label string, name string"),
              spark.createDataFrame([], "src long, rel string, dst long"))
    inc = spark.createDataFrame([], "incident_id string, events array<string>")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        detect_stream(spark, stream, inc, g, STORAGE_RULE, f"{folder}/incidents",
                      f"{folder}/checkpoint")
    got = {r.component: list(r.event_ids)
           for r in incidents_by_component(spark, f"{folder}/incidents").collect()}
    assert got == {"c1": ["d1", "d2"]}
