"""pipewatch: incident analytics for data-pipeline logs on Apache Spark.

Log lines are assembled into records, fields are extracted, detection rules pick
error events, and the events are grouped into incidents that a knowledge graph
(vertex and edge tables) classifies by owner, analytics phase, functional area,
asset state and neighbouring components.  Every operator is a function from
DataFrames to DataFrames; the jobs in ``pipewatch.plans`` read a folder of
Parquet tables and return a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
