"""Graph lookups against plain-Python graph walks over the same tables."""

from collections import defaultdict, deque

import pytest

from pipewatch.operators import graph as G

FACETS = {"phase": ("BELONGSTO", "IS", "Analytics phase"),
          "functional_area": ("BELONGSTO", "IS", "Functional area"),
          "asset_state": ("ASSETSTATE", "HASSTATE", "Data asset")}


def _load(spark, root):
    v = spark.read.parquet(f"{root}/graph_vertices.parquet")
    e = spark.read.parquet(f"{root}/graph_edges.parquet")
    vs = {r.vertex_id: (r.label, r.name) for r in v.collect()}
    es = {(r.src, r.rel, r.dst) for r in e.collect() if r.src in vs and r.dst in vs}
    return G.Graph(v, e), vs, es


def _expected_profiles(vs, es):
    comps = {i for i, (lab, _) in vs.items() if lab == "DataPipeline"}
    name = {i: n for i, (_, n) in vs.items()}
    cands = defaultdict(set)
    for s, rel, d in es:
        if rel == "OWNS" and d in comps:
            cands[(name[d], "owner")].add((s, name[s]))
        if s in comps and d in comps:
            cands[(name[d], "predecessor")].add((s, name[s]))
            cands[(name[s], "successor")].add((d, name[d]))
    und = defaultdict(set)
    for s, rel, d in es:
        und[(s, rel)].add(d)
        und[(d, rel)].add(s)
    for field, (r1, r2, concept) in FACETS.items():
        concept_ids = {i for i, (lab, n) in vs.items() if lab == "Element" and n == concept}
        for c in comps:
            for x in und[(c, r1)]:
                if und[(x, r2)] & concept_ids:
                    cands[(name[c], field)].add((x, name[x]))
    return {n for c, n in ((c, name[c]) for c in comps)}, cands


@pytest.mark.parametrize("which", ["small", "odd"])
def test_profiles_match_graph_walk(spark, which, request):
    root = request.getfixturevalue(which)
    g, vs, es = _load(spark, root)
    names, cands = _expected_profiles(vs, es)
    got = {r.component: r for r in G.profiles(g).collect()}
    assert set(got) == names
    for comp, row in got.items():
        for field in ("owner", "phase", "functional_area", "asset_state", "predecessor",
                      "successor"):
            values = sorted(v for _, v in cands.get((comp, field), set()))
            assert getattr(row, field) == (values[0] if values else None), (comp, field)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_facet_counts_and_conflicts(spark, which, request):
    root = request.getfixturevalue(which)
    g, vs, es = _load(spark, root)
    _, cands = _expected_profiles(vs, es)
    phase = {r.component: r.n_values for r in G.component_facet(g, "phase").collect()}
    for comp, n in phase.items():
        assert n == len(cands.get((comp, "phase"), set()))
    conflicts = {(r.component, r.field): list(r.values) for r in G.facet_conflicts(g).collect()}
    want = {k: sorted({v for _, v in s}) for k, s in cands.items() if len({v for _, v in s}) > 1}
    assert conflicts == want


def test_reversing_and_duplicating_edges_changes_nothing(spark, small):
    g, _, _ = _load(spark, small)
    flipped = g.edges.filter("rel = 'BELONGSTO'").selectExpr("dst as src", "rel", "src as dst")
    g2 = G.Graph(g.vertices, g.edges.unionByName(flipped).unionByName(g.edges))
    a = sorted(G.component_facet(g, "phase").collect())
    b = sorted(G.component_facet(g2, "phase").collect())
    assert a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_closure_and_groups_match_bfs(spark, which, request):
    root = request.getfixturevalue(which)
    g, vs, es = _load(spark, root)
    comps = {i for i, (lab, _) in vs.items() if lab == "DataPipeline"}
    name = {i: n for i, (_, n) in vs.items()}
    adj = defaultdict(set)
    und = defaultdict(set)
    for s, _, d in es:
        if s in comps and d in comps:
            adj[s].add(d)
            und[s].add(d)
            und[d].add(s)
    want = {}
    for start in comps:
        dist = {}
        q = deque((n, 1) for n in adj[start])
        while q:
            node, hops = q.popleft()
            if node in dist:
                continue
            dist[node] = hops
            q.extend((n, hops + 1) for n in adj[node])
        for node, hops in dist.items():
            key = (name[node], name[start])
            want[key] = min(hops, want.get(key, hops))
    got = {(r.component, r.ancestor): r.hops for r in G.upstream_closure(g).collect()}
    assert got == want
    impact = {r.component: (r.reachable, r.depth) for r in G.downstream_impact(g).collect()}
    for c in comps:
        others = {k[0]: h for k, h in want.items() if k[1] == name[c] and k[0] != name[c]}
        assert impact[name[c]] == (len(others), max(others.values(), default=0))
    seen, group_of = set(), {}
    for c in comps:
        if c in seen:
            continue
        members, q = set(), deque([c])
        while q:
            n = q.popleft()
            if n in members:
                continue
            members.add(n)
            q.extend(und[n])
        seen |= members
        label = min(name[m] for m in members)
        for m in members:
            group_of[name[m]] = (label, len({name[x] for x in members}))
    got_groups = {r.component: (r.group_id, r.group_size) for r in G.flow_groups(g).collect()}
    assert got_groups == group_of


def test_quality_report_counts(spark, odd):
    g, vs, _ = _load(spark, odd)
    rows = spark.read.parquet(f"{odd}/graph_edges.parquet").collect()
    report = {r.check: r.n for r in G.quality_report(g).collect()}
    assert report["dangling_edges"] == sum(1 for r in rows if r.src not in vs or r.dst not in vs)
    assert report["self_loops"] == sum(1 for r in rows if r.src == r.dst)
    assert report["duplicate_edges"] == len(rows) - len({(r.src, r.rel, r.dst) for r in rows})
    ends = {r.src for r in rows} | {r.dst for r in rows}
    assert report["isolated_vertices"] == sum(1 for v in vs if v not in ends)


def test_long_chains_keep_plans_small(spark):
    """Many rounds are needed here; the sizes that Spark expects must not multiply with each."""
    n = 200
    vertices = spark.createDataFrame([(i, G.PIPELINE, f"c{i * 77 % n:04d}") for i in range(n)], "vertex_id long, label string, name string")
    edges = spark.createDataFrame([(i, "FEEDS", i + 1) for i in range(n - 1)], "src long, rel string, dst long")
    groups = G.flow_groups(G.Graph(vertices, edges))
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 200
    assert {tuple(r) for r in groups.collect()} == {(f"c{i:04d}", "c0000", n) for i in range(n)}
