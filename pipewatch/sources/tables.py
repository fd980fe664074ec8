"""Readers for the operational tables: log lines, indexed events, stored incidents,
the knowledge graph, the detection rules and service levels.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers select the
columns they need so that Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("log_lines", "event_docs", "incident_docs", "graph_vertices", "graph_edges",
          "detection_rules", "file_docs", "indicator_samples", "service_objectives")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).event_docs``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
