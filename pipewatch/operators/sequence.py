"""Ordered scans within a group that stay parallel when one group is huge.

A plain ``Window.partitionBy(key).orderBy(pos)`` sends every row of a key to one
task; a single log file or component can hold a large share of all rows.  The two
helpers here split each key into bounded pieces and carry a small per-piece
summary between them, so no task ever holds a whole key.

* :func:`running_value` - for integer positions (line numbers): pieces are fixed
  ranges of ``block_size`` positions, known without sampling.
* :func:`ordered_rank` - for any total order: pieces are the ranges of a range
  partitioning, and ranks are piece offsets plus positions within the piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.session import saved_once

DEFAULT_BLOCK = 50_000


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
               null_safe: Sequence[str] = ()) -> Column:
    """Equality on ``keys``; the ``null_safe`` ones also match null to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def running_value(df: DataFrame, key: Sequence[str], pos: str, value: Column, out: str,
                  how: str = "last", inclusive: bool = True,
                  block_size: int = DEFAULT_BLOCK, block_col: str | None = None,
                  summary: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the last non-null (``how="last"``) or greatest (``how="max"``) value
    of ``value`` over the rows of the same ``key`` at earlier positions of ``pos``
    (and the row itself when ``inclusive``).

    ``pos`` must be an integer column.  Rows are grouped by ``key`` and
    ``pos // block_size``; one small table of per-block summaries carries values from
    earlier blocks.  Positions should be unique per key for "last" to be well defined.
    Key columns must not be null.  Pass ``block_col`` to reuse a block column the input
    already holds (and is partitioned on), which saves a shuffle.  ``summary`` may give
    the per-block values (``key``, block column, ``_bval``) computed more cheaply
    elsewhere, e.g. aggregated from the raw input before an expensive step; it must
    hold a row for every block that has rows (``_bval`` null when nothing counts).
    """
    key = list(key)
    if block_col is None:
        blk = "_blk"
        staged = df.withColumn("_val", value).withColumn(blk, block_of(F.col(pos), block_size))
    else:
        blk = block_col
        staged = df.withColumn("_val", value)
    frame_end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*key, blk).orderBy(pos)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    if how == "last":
        local = F.last("_val", ignorenulls=True).over(w_in)
        block_value = F.max_by(F.col("_val"), F.when(F.col("_val").isNotNull(), F.col(pos)))
    elif how == "max":
        local = F.max("_val").over(w_in)
        block_value = F.max("_val")
    else:
        raise ValueError(f"unknown how={how!r}")
    staged = staged.withColumn("_local", local)

    blocks = (staged.groupBy(*key, blk).agg(block_value.alias("_bval")) if summary is None
              else summary.select(*key, blk, "_bval"))
    w_blk = Window.partitionBy(*key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry_expr = (F.last("_bval", ignorenulls=True) if how == "last" else F.max("_bval"))
    blocks = blocks.withColumn("_carry", carry_expr.over(w_blk)).drop("_bval")

    joined = staged.join(blocks, _join_keys(staged, blocks, key + [blk]), "left")
    joined = joined.select(staged["*"], blocks["_carry"])
    if how == "last":
        result = F.coalesce(F.col("_local"), F.col("_carry"))
    else:
        result = F.greatest(F.col("_local"), F.col("_carry"))
    out_df = joined.withColumn(out, result).drop("_val", "_local", "_carry")
    return out_df if block_col is not None else out_df.drop(blk)


def block_of(pos: Column, block_size: int = DEFAULT_BLOCK) -> Column:
    """The fixed-size block of an integer position."""
    return F.floor(pos / F.lit(block_size)).cast("long")


def ordered_rank(df: DataFrame, key: Sequence[str], order: Sequence[Column], out: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``key`` in ``order``.

    ``order`` must be a total order within each key (end it with a unique column).
    The rows are range-partitioned on ``key`` and ``order``, so a key larger than one
    partition is spread over several; each row's rank is the number of rows of its
    key in earlier partitions plus its position in its own partition.
    """
    key = list(key)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(k).asc_nulls_last() for k in key] + list(order)
    ranged = (df.repartitionByRange(n, *sort_exprs)
              .sortWithinPartitions(*sort_exprs)
              .withColumn("_seq", F.monotonically_increasing_id()))
    # Saved, because the two reads below must see the same range boundaries.
    ranged = saved_once(ranged.withColumn("_part", F.shiftright(F.col("_seq"), 33)), "ranks")
    spans = ranged.groupBy("_part", *key).agg(F.min("_seq").alias("_first"),
                                              F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    joined = ranged.join(spans, _join_keys(ranged, spans, key + ["_part"], null_safe=key),
                         "inner")
    joined = joined.select(ranged["*"], spans["_first"], spans["_before"])
    rank = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("long")
    return joined.withColumn(out, rank).drop("_seq", "_part", "_first", "_before")
