import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from pipewatch.operators import detection as D
from pipewatch.operators.rules import STORAGE_RULE, Rule, load_rules
from pipewatch.plans import detection as P


def _inputs(spark, root):
    ev = spark.read.parquet(f"{root}/event_docs.parquet")
    inc = spark.read.parquet(f"{root}/incident_docs.parquet")
    return ev, inc, ev.toPandas(), inc.toPandas()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_passing_events_match_brute_force(spark, which, request):
    root = request.getfixturevalue(which)
    ev, inc, pev, pinc = _inputs(spark, root)
    got = D.passing_events(ev, inc, STORAGE_RULE).select("doc_id").toPandas()
    want = brute.passing(pev, pinc)
    assert sorted(got.doc_id) == sorted(want.doc_id)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_candidates_keep_null_components(spark, which, request):
    root = request.getfixturevalue(which)
    ev, inc, pev, pinc = _inputs(spark, root)
    got = P.candidate_events(spark, root).toPandas()
    want = brute.passing(pev, pinc, substring=None, need_component=False)
    assert sorted(got.doc_id) == sorted(want.doc_id)
    assert got.doc_id.is_unique


@pytest.mark.parametrize("which", ["small", "odd"])
def test_backlog_chunks_match_brute_force(spark, which, request):
    root = request.getfixturevalue(which)
    ev, inc, pev, pinc = _inputs(spark, root)
    want = brute.chunks(brute.passing(pev, pinc), 100)
    got = P.detect_backlog(spark, root).toPandas()
    got_map = {(r.component, int(r.chunk)): list(r.event_ids) for r in got.itertuples()}
    assert got_map == want
    assert (got.n_events == got.event_ids.map(len)).all()
    assert got.incident_id.is_unique


def test_backlog_splits_large_groups(spark):
    """Chunks of 3 over one component with 10 hits, ranked across several partitions."""
    rows = [(f"d{i:02d}", "c1", f"2026-03-0{1 + i % 5} 00:00:00", f"{i:03d}") for i in range(10)]
    rows.append(("dnull", "c1", None, None))
    df = spark.createDataFrame(rows, "doc_id string, component string, date string, "
                                     "errorcode string")
    from pipewatch.functions.time import utc_timestamp
    df = df.withColumn("event_time", utc_timestamp(F.col("date"), F.col("errorcode")))
    ranked = D.chunk_hits(df.repartition(4), 3, partitions=3).toPandas()
    ordered = ranked.sort_values("rank")
    assert list(ordered["rank"]) == list(range(1, 12))
    assert ordered.iloc[-1].doc_id == "dnull"
    assert list(ordered.chunk) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_detect_incidents_takes_oldest_hundred(spark, which, request):
    root = request.getfixturevalue(which)
    ev, inc, pev, pinc = _inputs(spark, root)
    want = {c: ids for (c, k), ids in brute.chunks(brute.passing(pev, pinc), 100).items()
            if k == 0}
    got = P.detect_incidents(spark, root).toPandas()
    assert {r.component: list(r.event_ids) for r in got.itertuples()} == want
    assert (got.date == "2026-04-01 00:00:00").all()
    assert (got.effect == "reduction of quality").all()


def test_retry_of_a_run_changes_nothing(spark, small):
    got = P.write_incidents_twice(spark, small).toPandas()
    assert set(got.run_id) <= {1, 2}
    assert not got.duplicated(["run_id", "component"]).any()
    run1 = set().union(*[set(x) for x in got[got.run_id == 1].event_ids])
    run2 = set().union(*[set(x) for x in got[got.run_id == 2].event_ids]) \
        if (got.run_id == 2).any() else set()
    assert not run1 & run2


def test_multi_rule_claims_each_event_once(spark, odd):
    got = P.detect_multi_rule(spark, odd).toPandas()
    ids = [x for lst in got.event_ids for x in lst]
    assert len(ids) == len(set(ids))
    assert not got.duplicated(["rule_id", "component"]).any()


def test_rule_status_counts_hits(spark, small):
    ev, inc, pev, pinc = _inputs(spark, small)
    want = brute.passing(pev, pinc).groupby("component").size().to_dict()
    got = P.rule_status(spark, small).toPandas()
    watched = set(pev.component.dropna())
    assert set(got.component) == watched
    for r in got.itertuples():
        assert r.hits == want.get(r.component, 0)
        assert r.fired == (r.hits > 0)


def test_token_examples(spark):
    # made-up log text for the test
    texts = ["PutHDFS yielded", "HDFS_HOME not set", "org.example.hdfs.Client failed",
             "write to HDFS.", "hdfs://dn-1:9867 down", "Zeitüberschreitung nach HDFS", None]
    df = spark.createDataFrame([(t,) for t in texts], "message string")
    from pipewatch.functions.text import has_token
    got = [r[0] for r in df.select(has_token(F.col("message"), "HDFS")).collect()]
    assert got == [False, False, False, True, True, True, False]
    assert got == [brute.has_token(t, "hdfs") for t in texts]


def test_search_must_not_passes_nulls(spark):
    df = spark.createDataFrame([("a", None, "x"), ("b", "ERROR", "hdfs down")],
                               "doc_id string, loglevel string, message string")
    got = D.search(df, [("message", "hdfs")], [("loglevel", "warn")]).collect()
    assert [r.doc_id for r in got] == ["b"]
    got = D.search(df, [], [("loglevel", "error")]).collect()
    assert [r.doc_id for r in got] == ["a"]


def test_confirming_after_the_cap_starves(spark):
    """Lower-case matches fill the cap, so the confirmed hit is never claimed."""
    import tempfile
    from pipewatch.operators.graph import Graph
    # Made-up indexed events for the test.
    rows = [(f"d{i:03d}", "c1", f"hdfs slow {i}", f"2026-03-02 00:{i % 60:02d}:00",
             f"{i:03d}", "ERROR") for i in range(3)]
    rows.append(("z999", "c1", "HDFS write failed", "2026-03-03 00:00:00", "000", "ERROR"))
    ev = spark.createDataFrame(rows, "doc_id string, component string, message string, "
                                     "date string, errorcode string, loglevel string") \
        .withColumn("partofincident", F.lit(None).cast("string")) \
        .withColumn("tags", F.lit(None).cast("array<string>"))
    inc = spark.createDataFrame([], "incident_id string, events array<string>")
    g = Graph(spark.createDataFrame([], "vertex_id long, label string, name string"),
              spark.createDataFrame([], "src long, rel string, dst long"))
    rule = STORAGE_RULE.__class__(**{**STORAGE_RULE.__dict__, "cap": 3})
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/incidents"
    first = P.run_rule(spark, ev, inc, g, rule, path, 1).collect()
    assert [list(r.event_ids) for r in first] == [["z999"]]
    path2 = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/incidents"
    for run in (1, 2):
        late = P.run_rule(spark, ev, inc, g, rule, path2, run, confirm="after_cap").collect()
        assert [list(r.event_ids) for r in late] == [[]]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rule_backtest_brute_force(spark, which, request):
    root = request.getfixturevalue(which)
    ev = spark.read.parquet(f"{root}/event_docs.parquet")
    inc = spark.read.parquet(f"{root}/incident_docs.parquet")
    rules = load_rules(spark.read.parquet(f"{root}/detection_rules.parquet"))
    events = ev.toPandas()
    holders = {}
    for r in inc.toPandas().itertuples():
        if r.events is None or (isinstance(r.events, float) and pd.isna(r.events)):
            continue
        for d in r.events:
            if d is not None:
                holders.setdefault(d, set()).add(r.incident_id)
    per = {}
    for e in events.itertuples(index=False):
        t = brute.event_time(e.date, e.errorcode)
        if e.component is None or t is None:
            continue
        for rule in rules:
            if rule.component is not None and e.component != rule.component:
                continue
            if not brute.has_token(e.loglevel, rule.level_term):
                continue
            if rule.message_term is not None and not brute.has_token(e.message, rule.message_term):
                continue
            if rule.substring is not None and (e.message is None or rule.substring not in e.message):
                continue
            key = (rule.rule_id, t.date())
            slot = per.setdefault(key, {"comp": {}, "claimed": 0, "inc": set()})
            slot["comp"][e.component] = slot["comp"].get(e.component, 0) + 1
            if e.doc_id in holders:
                slot["claimed"] += 1
                slot["inc"] |= holders[e.doc_id]
    caps = {r.rule_id: r.cap for r in rules}
    want = {(rid, day, sum(v["comp"].values()), len(v["comp"]),
             sum(-(-n // caps[rid]) for n in v["comp"].values()), v["claimed"], len(v["inc"]))
            for (rid, day), v in per.items()}
    rows = D.rule_backtest(ev, inc, rules).collect()
    got = {(r.rule_id, r.day, r.hits, r.components, r.would_raise, r.claimed_hits,
            r.stored_incidents) for r in rows}
    assert len(rows) == len(got)
    assert got == want
    assert want


def test_thousands_of_rules_in_one_scan(spark, small):
    ev = spark.read.parquet(f"{small}/event_docs.parquet")
    inc = spark.read.parquet(f"{small}/incident_docs.parquet")
    rules = load_rules(spark.read.parquet(f"{small}/detection_rules.parquet"))
    # Rules for words that no message holds change nothing for the others.
    idle = [Rule(rule_id=f"idle-{i}", level_term="error", message_term=f"nosuchword{i}") for i in range(5000)]
    few = {(r.doc_id, r.rule_id) for r in D.assign_rules(ev, inc, rules).collect()}
    many = {(r.doc_id, r.rule_id) for r in D.assign_rules(ev, inc, idle + rules).collect()}
    assert many == few and few
