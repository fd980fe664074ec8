"""Sinks: the event table and the incident table.

Both are Parquet tables whose partitions are replaced whole (see ``snapshots``), so a
retried write replaces exactly what it owns, and readers see it at once or not at all:

* events are partitioned by UTC event day (``event_day``; records with no time go to
  the null-day partition);
* incidents are partitioned by ``run_id``; a run reads the claims of earlier runs
  only, so retrying the latest run gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pipewatch.functions.time import timestamp_literal, utc_day
from pipewatch.sources.snapshots import partition_values, read_partitions, write_partitions


def write_events(events: DataFrame, path: str, days: Sequence[date] = ()) -> None:
    """Write events partitioned by event day; only the days present, and ``days``, are
    replaced.  Rows are gathered by day first, large days in several parts, so that a
    day gets few files and no task holds a whole one."""
    staged = events.withColumn("event_day", utc_day(F.col("event_time")))
    write_partitions(staged.hint("rebalance", "event_day"), path, "event_day", days)


def read_events(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The event table.  Pass ``schema`` (of the events written) where it may hold no row."""
    table = read_partitions(spark, path, "event_day", schema)
    if table is None:
        raise ValueError(f"no events at {path}")
    return table


def expire_events(spark: SparkSession, path: str, evidence: DataFrame, cutoff: datetime) -> None:
    """Remove the events before ``cutoff`` whose ``doc_id`` is not in ``evidence``.

    An event without a time counts by ``indexed_at``.  Only days that lose events are
    written again, all at once: after a stop midway, the table is as it was before.
    """
    limit = timestamp_literal(cutoff)
    last_day = cutoff.date().isoformat()
    if not any(day is None or day <= last_day for day in partition_values(spark, path, "event_day")):
        return
    old = read_events(spark, path).filter(F.col("event_day").isNull() | (F.col("event_day") <= F.lit(last_day).cast("date")))
    expired = F.coalesce("event_time", "indexed_at") < limit
    held = evidence.select("doc_id").distinct()
    touched = [r["event_day"] for r in old.filter(expired).select("doc_id", "event_day")
               .join(held, "doc_id", "left_anti").select("event_day").distinct().collect()]
    if not touched:
        return
    days = F.col("event_day").isin([d for d in touched if d is not None])
    rows = old.filter(F.coalesce(days, F.lit(None in touched)))
    kept = (rows.join(held.withColumn("_held", F.lit(True)), "doc_id", "left")
            .filter(F.col("_held").isNotNull() | ~F.coalesce(expired, F.lit(False))))
    write_events(kept.select(*[c for c in old.columns if c != "event_day"]), path, touched)


def write_incidents(incidents: DataFrame, path: str, run_id: int) -> None:
    """Write one run's incidents to partition ``run_id``, replacing that run only, also
    with nothing.  Until all rows are written, readers see what the run stored before."""
    write_partitions(incidents.withColumn("run_id", F.lit(run_id)), path, "run_id", [run_id])


def read_incidents(spark: SparkSession, path: str) -> DataFrame | None:
    """The incident table, or None when it holds no incident."""
    table = read_partitions(spark, path, "run_id")
    return None if table is None else table.withColumn("run_id", F.col("run_id").cast("long"))


def read_run(spark: SparkSession, path: str, run_id: int, schema: StructType) -> DataFrame:
    """The incidents of one run; ``schema`` is that of the rows written, as a run may have none."""
    table = read_incidents(spark, path)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.filter(F.col("run_id") == run_id)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A table, or None while its folder is missing or holds no file; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def claims_before(spark: SparkSession, path: str, run_id: int) -> DataFrame | None:
    """(doc_id, incident_id, run_id) claimed by runs before ``run_id``; None if none.
    The run filter prunes partitions."""
    table = read_incidents(spark, path)
    if table is None:
        return None
    earlier = table.filter(F.col("run_id") < run_id)
    return earlier.select(F.explode("event_ids").alias("doc_id"), "incident_id", "run_id")
