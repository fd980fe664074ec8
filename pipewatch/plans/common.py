"""Shared pieces of the jobs: table access, the storage rule and the graph."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pipewatch.operators.graph import Graph
from pipewatch.operators.rules import STORAGE_RULE, Rule, find_rule, load_rules
from pipewatch.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def graph(t: Tables) -> Graph:
    return Graph(t.graph_vertices, t.graph_edges)


def storage_rule(t: Tables | None = None) -> Rule:
    """The storage rule as configured in ``detection_rules`` (the built-in default when
    the table does not define it)."""
    if t is None:
        return STORAGE_RULE
    return find_rule(load_rules(t.detection_rules), STORAGE_RULE.rule_id, STORAGE_RULE)
