"""New events merged into the event table."""

from pipewatch.operators import events as E

# Made-up events for the test: two copies of one record, rows without component or date.
STORED = [("d2", "c1", "26-03-02 00:00:01", "001", "twice"), ("d1", "c1", "26-03-02 00:00:01", "001", "twice"),
          ("d3", None, "26-03-02 00:00:01", "001", "twice"), ("d4", "c1", None, None, "no date"),
          ("d5", "c1", "26-03-02 00:00:02", None, "once"), ("d5", "c1", "26-03-02 00:00:02", None, "once")]
NEW = [("n1", "c1", "2026-03-02 00:00:01", "001", "twice"), ("n3", "c1", "2026-03-02 00:00:03", "001", "new"),
       ("n2", "c1", "2026-03-02 00:00:03", "001", "new"), ("n4", "c1", None, None, "no date"),
       ("n5", "c1", "2026-03-02 00:00:02", None, "once"), ("n6", "c1", "2026-03-02 00:00:02", "", "once")]


def test_a_repeated_merge_moves_no_events(spark, monkeypatch):
    schema = "{} string, component string, date string, errorcode string, message string"
    table = E.stored_for_merge(spark.createDataFrame(STORED, schema.format("doc_id")))
    new = spark.createDataFrame(NEW, schema.format("event_id"))
    merged = E.merge_events(table, new).localCheckpoint()
    origins = sorted((r.doc_id, r.origin) for r in merged.collect())
    assert origins == [("d1", "stored"), ("d3", "stored"), ("d4", "stored"), ("d5", "stored"),
                       ("n2", "new"), ("n4", "new"), ("n6", "new")]
    moved, real = [], E._one_per_identity
    monkeypatch.setattr(E, "_one_per_identity", lambda rows: moved.append(rows.count()) or real(rows))
    again = E.merge_events(merged, new)
    assert again.exceptAll(merged).isEmpty() and merged.exceptAll(again).isEmpty()
    assert moved == [0, 0]
