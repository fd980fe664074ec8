"""Knowledge-graph jobs: load and validate, report quality, and answer the profile
lookups for every component at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewatch.operators import graph as G
from pipewatch.operators.metrics import infrastructure_error_counts as _infra_errors
from pipewatch.plans.common import graph, tables
from pipewatch.session import fresh_work_dir
from pipewatch.sources.graph_store import changed_profiles, current_graph, extend_graph, store_graph


def load_knowledge_graph(spark: SparkSession, root: str) -> DataFrame:
    """Check the graph and store it as the first version of a new store; return its edges."""
    return store_graph(graph(tables(spark, root)), fresh_work_dir(spark, "graph")).edges


def extend_knowledge_graph(spark: SparkSession, store: str, delivery: G.Graph) -> DataFrame:
    """Add a delivery to the stored graph; return the profile fields that differ from then on."""
    before = current_graph(spark, store)
    if before is None:
        raise ValueError(f"no graph stored at {store}")
    return changed_profiles(before, extend_graph(before, delivery, store))


def graph_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of dangling, duplicate and self-loop edges, isolated vertices and
    components without an owner."""
    return G.quality_report(graph(tables(spark, root)))


def match_vertices(spark: SparkSession, root: str, label: str | None = "DataPipeline",
                   name: str | None = None) -> DataFrame:
    """Vertices by label and/or name."""
    return G.match_vertices(graph(tables(spark, root)), label, name)


def component_owner(spark: SparkSession, root: str) -> DataFrame:
    """Owner of each component."""
    return G.component_owner(graph(tables(spark, root)))


def component_phase(spark: SparkSession, root: str) -> DataFrame:
    """Analytics phase of each component."""
    return G.component_facet(graph(tables(spark, root)), "phase")


def component_functional_area(spark: SparkSession, root: str) -> DataFrame:
    """Functional area of each component."""
    return G.component_facet(graph(tables(spark, root)), "functional_area")


def component_asset_state(spark: SparkSession, root: str) -> DataFrame:
    """Asset state of each component."""
    return G.component_facet(graph(tables(spark, root)), "asset_state")


def upstream_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Direct upstream components."""
    return G.upstream_neighbors(graph(tables(spark, root)))


def downstream_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Direct downstream components."""
    return G.downstream_neighbors(graph(tables(spark, root)))


def component_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One classification profile per component, as stored with the graph version."""
    return store_graph(graph(tables(spark, root)), fresh_work_dir(spark, "graph")).profiles


def facet_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Components with several candidate values for one profile field."""
    return G.facet_conflicts(graph(tables(spark, root)))


def upstream_closure(spark: SparkSession, root: str) -> DataFrame:
    """All upstream components with the shortest hop count."""
    return G.upstream_closure(graph(tables(spark, root)))


def downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many components lie downstream of each, and how far."""
    return G.downstream_impact(graph(tables(spark, root)))


def flow_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of components."""
    return G.flow_groups(graph(tables(spark, root)))


def infrastructure_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error events per host through the components placed on it."""
    t = tables(spark, root)
    return _infra_errors(t.event_docs, G.hosts_of_components(graph(t)))


# Reference SQL (DuckDB) for the owner lookup and the direct neighbours.
COMPONENT_OWNER_SQL = """
WITH e AS (SELECT DISTINCT src, rel, dst FROM graph_edges
           WHERE src IN (SELECT vertex_id FROM graph_vertices)
             AND dst IN (SELECT vertex_id FROM graph_vertices)),
c AS (SELECT vertex_id, name AS component FROM graph_vertices WHERE label = 'DataPipeline'),
o AS (SELECT c.component, v.vertex_id, v.name FROM e
      JOIN c ON e.dst = c.vertex_id JOIN graph_vertices v ON e.src = v.vertex_id
      WHERE e.rel = 'OWNS')
SELECT c.component, min(o.name) AS owner, count(DISTINCT o.vertex_id) AS n_owners
FROM (SELECT DISTINCT component FROM c) c LEFT JOIN o USING (component)
GROUP BY c.component
"""

UPSTREAM_NEIGHBORS_SQL = """
WITH c AS (SELECT vertex_id, name FROM graph_vertices WHERE label = 'DataPipeline')
SELECT DISTINCT d.name AS component, s.name AS predecessor
FROM graph_edges e JOIN c s ON e.src = s.vertex_id JOIN c d ON e.dst = d.vertex_id
"""

DOWNSTREAM_NEIGHBORS_SQL = """
WITH c AS (SELECT vertex_id, name FROM graph_vertices WHERE label = 'DataPipeline')
SELECT DISTINCT s.name AS component, d.name AS successor
FROM graph_edges e JOIN c s ON e.src = s.vertex_id JOIN c d ON e.dst = d.vertex_id
"""

MATCH_PIPELINE_VERTICES_SQL = """
SELECT vertex_id, label, name FROM graph_vertices WHERE label = 'DataPipeline'
"""
