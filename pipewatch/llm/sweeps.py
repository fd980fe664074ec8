"""Ordered scans over a whole table in parallel: ranges of rows, with a summary of each carried on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.llm.blocks import saved


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """Deals rows into ranges of `order`, numbered in column `range`.

    The rows are saved, as a second run of the same split may cut elsewhere.
    """
    return saved(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")


def running(df: DataFrame, order: list[str], inside: Column, whole: Column, carry: Column, out: str, combine: Column, this_row: bool) -> DataFrame:
    """Adds `out`: an aggregate over all rows before each one in `order`, and itself with `this_row`.

    `inside` aggregates rows of the same range, in order; `whole` makes a range's summary `_whole`;
    `carry` aggregates the summaries of all earlier ranges; `combine` joins `_carry` and `_inside`.
    One small row per range is all that passes through a single task.
    """
    ranged = in_ranges(df, *order)
    ranges = ranged.groupBy("range").agg(whole.alias("_whole"))
    carried = ranges.select("range", carry.over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    frame = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow if this_row else -1)
    scanned = ranged.withColumn("_inside", inside.over(frame)).join(F.broadcast(carried), "range")
    return scanned.withColumn(out, combine).drop("range", "_inside", "_carry")
