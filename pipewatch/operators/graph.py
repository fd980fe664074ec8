"""The knowledge graph as two tables, and its lookups as joins.

``vertices(vertex_id, label, name)`` and ``edges(src, rel, dst)`` describe the
taxonomy (concepts such as 'Analytics phase') and the deployment (pipeline
components, owners, hosts).  Pipeline components are the ``DataPipeline``
vertices, named by ``name``.  Every lookup answers for all components at once:

* direct hops are equi-joins of edges with vertices;
* taxonomy facets are two undirected hops: component -[first]- x -[second]- concept;
* reachability and connected groups iterate joins until nothing changes, cutting
  the lineage by saving each round's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.session import saved_once

PIPELINE = "DataPipeline"

# Profile facets: (field, first edge type, second edge type, concept vertex name).
FACETS = (
    ("phase", "BELONGSTO", "IS", "Analytics phase"),
    ("functional_area", "BELONGSTO", "IS", "Functional area"),
    ("asset_state", "ASSETSTATE", "HASSTATE", "Data asset"),
)

PROFILE_COLUMNS = ["component", "owner", "phase", "functional_area", "asset_state",
                   "predecessor", "successor"]


class Graph:
    """A pair of vertex and edge DataFrames."""

    def __init__(self, vertices: DataFrame, edges: DataFrame):
        self.vertices = vertices.select("vertex_id", "label", "name")
        self.edges = edges.select("src", "rel", "dst")

    def valid_edges(self) -> DataFrame:
        """Edge rows whose two ends exist (duplicates and self-loops kept)."""
        ids = self.vertices.select("vertex_id")
        return (self.edges.join(ids.withColumnRenamed("vertex_id", "src"), "src", "left_semi")
                .join(ids.withColumnRenamed("vertex_id", "dst"), "dst", "left_semi")
                .select("src", "rel", "dst"))

    def distinct_edges(self) -> DataFrame:
        return self.valid_edges().distinct()

    def symmetric_edges(self) -> DataFrame:
        """Distinct valid edges in both directions, as (a, rel, b)."""
        e = self.distinct_edges()
        return (e.select(F.col("src").alias("a"), "rel", F.col("dst").alias("b"))
                .unionByName(e.select(F.col("dst").alias("a"), "rel", F.col("src").alias("b")))
                .distinct())

    def components(self) -> DataFrame:
        """Pipeline component vertices: (vertex_id, component)."""
        return (self.vertices.filter(F.col("label") == PIPELINE)
                .select("vertex_id", F.col("name").alias("component")))

    def component_names(self) -> DataFrame:
        return self.components().select("component").distinct()

    def pipeline_edges(self) -> DataFrame:
        """Distinct (src, dst) vertex pairs joined by an edge of any type, both ends
        pipeline components."""
        comp = self.components().select("vertex_id")
        return (self.distinct_edges().select("src", "dst")
                .join(comp.withColumnRenamed("vertex_id", "src"), "src", "left_semi")
                .join(comp.withColumnRenamed("vertex_id", "dst"), "dst", "left_semi")
                .distinct())


def with_end_labels(g: Graph) -> DataFrame:
    """Valid edge rows with the label and name of both ends."""
    v = g.vertices
    src = v.select(F.col("vertex_id").alias("src"), F.col("label").alias("src_label"),
                   F.col("name").alias("src_name"))
    dst = v.select(F.col("vertex_id").alias("dst"), F.col("label").alias("dst_label"),
                   F.col("name").alias("dst_name"))
    return (g.edges.join(src, "src", "inner").join(dst, "dst", "inner")
            .select("src", "rel", "dst", "src_label", "src_name", "dst_label", "dst_name"))


def dangling_edges(g: Graph) -> DataFrame:
    """Edge rows with a missing end, with which end is missing."""
    ids = g.vertices.select("vertex_id", F.lit(True).alias("_ok"))
    e = (g.edges.join(ids.withColumnRenamed("vertex_id", "src").withColumnRenamed("_ok", "_s"),
                      "src", "left")
         .join(ids.withColumnRenamed("vertex_id", "dst").withColumnRenamed("_ok", "_d"),
               "dst", "left"))
    return (e.filter(F.col("_s").isNull() | F.col("_d").isNull())
            .select("src", "rel", "dst", F.col("_s").isNull().alias("missing_src"),
                    F.col("_d").isNull().alias("missing_dst")))


def quality_report(g: Graph) -> DataFrame:
    """One row per check: dangling, duplicate and self-loop edges, isolated vertices and
    pipeline components with no owner."""
    spark = g.vertices.sparkSession
    dangling = dangling_edges(g).select(F.lit("dangling_edges").alias("check"))
    dup = (g.edges.groupBy("src", "rel", "dst").agg(F.count(F.lit(1)).alias("c"))
           .select(F.lit("duplicate_edges").alias("check"), (F.col("c") - 1).alias("n")))
    loops = g.edges.filter(F.col("src") == F.col("dst")).select(F.lit("self_loops").alias("check"))
    ends = (g.edges.select(F.col("src").alias("vertex_id"))
            .unionByName(g.edges.select(F.col("dst").alias("vertex_id"))).distinct())
    isolated = (g.vertices.select("vertex_id").join(ends, "vertex_id", "left_anti")
                .select(F.lit("isolated_vertices").alias("check")))
    owned = (g.valid_edges().filter(F.col("rel") == "OWNS").select(F.col("dst").alias("vertex_id"))
             .distinct())
    no_owner = (g.components().join(owned, "vertex_id", "left_anti")
                .select(F.lit("components_without_owner").alias("check")))
    counted = (dangling.unionByName(loops).unionByName(isolated).unionByName(no_owner)
               .withColumn("n", F.lit(1)).unionByName(dup))
    totals = counted.groupBy("check").agg(F.sum("n").cast("long").alias("n"))
    checks = spark.createDataFrame(
        [(c,) for c in ("dangling_edges", "duplicate_edges", "self_loops", "isolated_vertices",
                        "components_without_owner")], "check string")
    return checks.join(totals, "check", "left").select(
        "check", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def match_vertices(g: Graph, label: str | None = None, name: str | None = None) -> DataFrame:
    """Vertices with exactly this label and/or name (None means any)."""
    out = g.vertices
    if label is not None:
        out = out.filter(F.col("label") == label)
    if name is not None:
        out = out.filter(F.col("name") == name)
    return out


def labelled_edges(g: Graph) -> DataFrame:
    """Distinct edges whose two ends exist, with both ends' label and name."""
    v = g.vertices
    src = v.select(F.col("vertex_id").alias("src"), F.col("label").alias("src_label"),
                   F.col("name").alias("src_name"))
    dst = v.select(F.col("vertex_id").alias("dst"), F.col("label").alias("dst_label"),
                   F.col("name").alias("dst_name"))
    return g.edges.distinct().join(src, "src").join(dst, "dst")


def owner_candidates(g: Graph) -> DataFrame:
    """(component, value_id, value): vertices with an OWNS edge into a component."""
    e = labelled_edges(g).filter((F.col("rel") == "OWNS") & (F.col("dst_label") == PIPELINE))
    return e.select(F.col("dst_name").alias("component"), F.col("src").alias("value_id"),
                    F.col("src_name").alias("value")).distinct()


def all_facet_candidates(g: Graph) -> DataFrame:
    """(component, field, value_id, value) for every taxonomy facet at once: vertices x
    with component -[first]- x and x -[second]- the facet's concept, either direction.
    One self-join of the labelled edges answers all facets."""
    e = labelled_edges(g)
    fwd = e.select(F.col("src").alias("a"), F.col("src_label").alias("a_label"),
                   F.col("src_name").alias("a_name"), "rel", F.col("dst").alias("b"),
                   F.col("dst_label").alias("b_label"), F.col("dst_name").alias("b_name"))
    rev = e.select(F.col("dst").alias("a"), F.col("dst_label").alias("a_label"),
                   F.col("dst_name").alias("a_name"), "rel", F.col("src").alias("b"),
                   F.col("src_label").alias("b_label"), F.col("src_name").alias("b_name"))
    sym = fwd.unionByName(rev)
    second = F.lit(False)
    for _, _, rel2, concept in FACETS:
        second = second | ((F.col("rel") == rel2) & (F.col("b_name") == concept))
    hop2 = (sym.filter((F.col("b_label") == "Element") & second)
            .select(F.col("a").alias("x"), F.col("rel").alias("rel2"),
                    F.col("b_name").alias("concept")).distinct())
    firsts = sorted({rel1 for _, rel1, _, _ in FACETS})
    hop1 = (sym.filter((F.col("a_label") == PIPELINE) & F.col("rel").isin(*firsts))
            .select(F.col("a_name").alias("component"), F.col("rel").alias("rel1"),
                    F.col("b").alias("x"), F.col("b_name").alias("value")))
    field = F.lit(None).cast("string")
    for name, rel1, rel2, concept in FACETS:
        field = F.when((F.col("rel1") == rel1) & (F.col("rel2") == rel2)
                       & (F.col("concept") == concept), F.lit(name)).otherwise(field)
    paired = hop1.join(hop2, "x").withColumn("field", field).filter(F.col("field").isNotNull())
    return paired.select("component", "field", F.col("x").alias("value_id"), "value").distinct()


def facet_candidates(g: Graph, field: str) -> DataFrame:
    """(component, value_id, value) for one facet."""
    return (all_facet_candidates(g).filter(F.col("field") == field)
            .select("component", "value_id", "value"))


def upstream_neighbors(g: Graph) -> DataFrame:
    """Distinct (component, predecessor): components with an edge of any type into it."""
    e = labelled_edges(g).filter((F.col("src_label") == PIPELINE)
                                 & (F.col("dst_label") == PIPELINE))
    return e.select(F.col("dst_name").alias("component"),
                    F.col("src_name").alias("predecessor")).distinct()


def downstream_neighbors(g: Graph) -> DataFrame:
    """Distinct (component, successor): components an edge of any type leads to."""
    return upstream_neighbors(g).select(F.col("predecessor").alias("component"),
                                        F.col("component").alias("successor"))


def _pick(cands: DataFrame, field: str, count_col: str) -> DataFrame:
    return cands.groupBy("component").agg(F.min("value").alias(field),
                                          F.countDistinct("value_id").alias(count_col))


def component_owner(g: Graph) -> DataFrame:
    picked = _pick(owner_candidates(g), "owner", "n_owners")
    out = g.component_names().join(picked, "component", "left")
    return out.select("component", "owner",
                      F.coalesce(F.col("n_owners"), F.lit(0)).cast("long").alias("n_owners"))


def component_facet(g: Graph, field: str) -> DataFrame:
    """(component, <field>, n_values) for one taxonomy facet."""
    picked = _pick(facet_candidates(g, field), field, "n_values")
    out = g.component_names().join(picked, "component", "left")
    return out.select("component", field,
                      F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"))


def all_candidates(g: Graph) -> DataFrame:
    """(component, field, value) for every profile field and every candidate value."""
    parts = [owner_candidates(g).select("component", F.lit("owner").alias("field"), "value"),
             all_facet_candidates(g).select("component", "field", "value")]
    parts.append(upstream_neighbors(g).select("component", F.lit("predecessor").alias("field"),
                                              F.col("predecessor").alias("value")))
    parts.append(downstream_neighbors(g).select("component", F.lit("successor").alias("field"),
                                                F.col("successor").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profiles(g: Graph) -> DataFrame:
    """One row per component: owner, phase, functional area, asset state, predecessor
    and successor, each the smallest candidate name, null when there is none."""
    fields = ["owner", "phase", "functional_area", "asset_state", "predecessor", "successor"]
    picked = (all_candidates(g).groupBy("component")
              .agg(*[F.min(F.when(F.col("field") == f, F.col("value"))).alias(f)
                     for f in fields]))
    return g.component_names().join(picked, "component", "left").select(*PROFILE_COLUMNS)


def facet_conflicts(g: Graph) -> DataFrame:
    """Components with two or more distinct values for a profile field."""
    grouped = (all_candidates(g).groupBy("component", "field")
               .agg(F.array_sort(F.collect_set("value")).alias("values")))
    return (grouped.filter(F.size("values") >= 2)
            .select("component", "field", "values", F.col("values")[0].alias("chosen")))


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written and read back.  Spark then knows its size from its files; after a
    checkpoint it would go on with an estimate that multiplies from round to round."""
    return saved_once(df, "graph-round")


def reachability(g: Graph, starts: DataFrame | None = None) -> DataFrame:
    """(anc, node, hops): every pair joined by a directed path of pipeline edges, with
    the shortest length; with ``starts`` (``vertex_id``), only paths from these.  Semi-naive breadth-first expansion: each round extends only
    the pairs found in the previous round.  Every round's new pairs are saved,
    so the pairs known so far are a union of saved tables with a short lineage."""
    e = _saved(g.pipeline_edges())
    first = e.select(F.col("src").alias("anc"), F.col("dst").alias("node"), F.lit(1).alias("hops"))
    if starts is not None:
        first = first.join(starts.select(F.col("vertex_id").alias("anc")), "anc", "left_semi")
    first = _saved(first)
    rounds = [first]
    frontier = first
    hops = 1
    while True:
        hops += 1
        known = rounds[0]
        for r in rounds[1:]:
            known = known.unionByName(r)
        step = (frontier.join(e.withColumnRenamed("src", "node"), "node")
                .select("anc", F.col("dst").alias("node")).distinct()
                .join(known.select("anc", "node"), ["anc", "node"], "left_anti")
                .withColumn("hops", F.lit(hops)))
        step = _saved(step)
        if step.isEmpty():
            break
        rounds.append(step)
        frontier = step
    known = rounds[0]
    for r in rounds[1:]:
        known = known.unionByName(r)
    return known


def upstream_closure(g: Graph) -> DataFrame:
    """(component, ancestor, hops): ancestors at any distance with the shortest hops."""
    pairs = reachability(g)
    names = g.components()
    named = (pairs.join(names.select(F.col("vertex_id").alias("node"), "component"), "node")
             .join(names.select(F.col("vertex_id").alias("anc"),
                                F.col("component").alias("ancestor")), "anc"))
    return (named.groupBy("component", "ancestor").agg(F.min("hops").cast("int").alias("hops")))


def downstream_impact(g: Graph) -> DataFrame:
    """Per component: how many other components it reaches, and the farthest shortest
    distance among them (0 when none)."""
    closure = upstream_closure(g).filter(F.col("ancestor") != F.col("component"))
    reach = closure.groupBy(F.col("ancestor").alias("component")).agg(
        F.count(F.lit(1)).alias("reachable"), F.max("hops").alias("depth"))
    out = g.component_names().join(reach, "component", "left")
    return out.select("component",
                      F.coalesce(F.col("reachable"), F.lit(0)).cast("long").alias("reachable"),
                      F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"))


def flow_groups(g: Graph) -> DataFrame:
    """Connected groups of components, ignoring edge direction; ``group_id`` is the
    smallest name in the group.

    Each round every component takes the smallest label among itself and its
    neighbours, then jumps: it takes the label currently held by the component its
    label names.  Jumping shortens label chains geometrically, so long pipelines need
    far fewer rounds than one hop per round.  Each round is saved."""
    names = g.components().select("vertex_id", F.col("component").alias("name")).distinct()
    e = g.pipeline_edges()
    und = _saved(e.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                        .unionByName(e.select(F.col("dst").alias("a"), F.col("src").alias("b")))
                        .distinct())
    # A component named twice starts from its smallest name.
    labels = _saved(names.groupBy("vertex_id").agg(F.min("name").alias("label")))
    holder = names.groupBy("name").agg(F.min("vertex_id").alias("_holder"))
    while True:
        offered = (und.join(labels.withColumnRenamed("vertex_id", "b"), "b")
                   .groupBy(F.col("a").alias("vertex_id")).agg(F.min("label").alias("_offer")))
        step = labels.join(offered, "vertex_id", "left").select(
            "vertex_id", F.least("label", F.coalesce("_offer", "label")).alias("label"))
        held = step.select(F.col("vertex_id").alias("_holder"), F.col("label").alias("_held"))
        jumped = (step.join(holder.withColumnRenamed("name", "label"), "label", "left")
                  .join(held, "_holder", "left")
                  .select("vertex_id", F.least("label", F.coalesce("_held", "label"))
                          .alias("label")))
        nxt = _saved(jumped.join(labels.withColumnRenamed("label", "_old"), "vertex_id")
                            .withColumn("_changed", F.col("label") < F.col("_old")).drop("_old"))
        changed = nxt.filter(F.col("_changed")).limit(1).count() > 0
        labels = nxt.drop("_changed")
        if not changed:
            break
    named = names.select("vertex_id", F.col("name").alias("component")).join(labels, "vertex_id")
    per = named.groupBy("component").agg(F.min("label").alias("group_id"))
    sizes = per.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return per.join(sizes, "group_id").select("component", "group_id", "group_size")


def unknown_components(log_lines: DataFrame, event_docs: DataFrame, g: Graph) -> DataFrame:
    """Components that log (lines or stored events) but have no pipeline vertex."""
    lines = (log_lines.filter(F.col("component").isNotNull()).groupBy("component")
             .agg(F.count(F.lit(1)).alias("lines")))
    docs = (event_docs.filter(F.col("component").isNotNull()).groupBy("component")
            .agg(F.count(F.lit(1)).alias("docs")))
    both = lines.join(docs, "component", "full_outer")
    return (both.join(g.component_names(), "component", "left_anti")
            .select("component", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("docs", F.lit(0)).cast("long").alias("docs")))


def hosts_of_components(g: Graph) -> DataFrame:
    """(component, host): HOSTEDON edges from a pipeline vertex to an Infrastructure vertex."""
    hosts = (g.vertices.filter(F.col("label") == "Infrastructure")
             .select(F.col("vertex_id").alias("dst"), F.col("name").alias("host")))
    comp = g.components().withColumnRenamed("vertex_id", "src")
    return (g.distinct_edges().filter(F.col("rel") == "HOSTEDON").join(comp, "src")
            .join(hosts, "dst").select("component", "host").distinct())
