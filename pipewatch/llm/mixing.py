"""Mixes sources to target weights by Poisson replication.

Each source's repetition rate is its target share of the corpus over its present share. A document
is repeated k times where k is the Poisson quantile, at that rate, of a number hashed from its key
and a seed: the rate is met on average, and every run and retry repeats the same documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

#: Without given weights, shares are raised to this power, which lifts small sources.
TEMPERATURE = 0.5
#: The table of rates is sent to all executors while it has at most so many sources.
BROADCAST_SOURCES = 10_000


def source_rates(docs: DataFrame, source: str = "source", text: str = "text", weights: DataFrame | None = None) -> DataFrame:
    """One row per source: source, chars, rate (mean repetitions) and repeats.

    `weights` has columns source and weight, of any positive scale. A source that it lacks, or
    gives no positive weight, has rate 0. A null source is a source of its own. `repeats.cdf[i]` is
    the probability of at most `repeats.least + i` repetitions.
    """
    # Characters are summed per source before the shuffle, so a large source is no hot group.
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(TEMPERATURE)))
    else:
        given = weights.groupBy(F.col("source").alias("weight_of")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("weight_of")), "left").drop("weight_of")
        weighed = weighed.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    totals = weighed.where("chars > 0").agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("chars") > 0, F.coalesce(F.col("weight") / F.nullif("all_weight", F.lit(0.0)) * F.col("all_chars") / F.col("chars"), F.lit(0.0))).otherwise(0.0)
    return weighed.join(F.broadcast(totals)).select("source", "chars", rate.alias("rate")).withColumn("repeats", poisson_table("rate"))


@F.pandas_udf(StructType().add("least", "integer").add("cdf", ArrayType(DoubleType())))
def poisson_table(rates: pd.Series) -> pd.DataFrame:
    """P(at most k) for each k within ten standard deviations of the rate; what lies beyond is less likely than any hashed number can tell."""
    tables = []
    for rate in rates:
        if not rate > 0:
            tables.append((0, np.ones(1)))
            continue
        reach = 10 * math.sqrt(rate) + 20
        least = max(0, int(rate - reach))
        k = np.arange(least + 1, int(rate + reach) + 1)
        first = least * math.log(rate) - rate - math.lgamma(least + 1)
        total = np.cumsum(np.exp(first + np.concatenate([[0.0], np.cumsum(np.log(rate / k))])))
        tables.append((least, total / total[-1]))
    return pd.DataFrame({"least": [least for least, _ in tables], "cdf": [cdf for _, cdf in tables]})


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus in random order: the columns of `docs`, and `copy` (from 0) of each repetition.

    A column `copy` of `docs` is replaced. Documents without text are repeated like others of their source. Rows that repeat a key are
    repeated alike. Needs a key; rows with a null key share one random number.
    """
    rates = source_rates(docs, source, text, weights).select(F.col("source").alias("rate_of"), "repeats")
    first = rates.limit(BROADCAST_SOURCES + 1).collect()
    if len(first) <= BROADCAST_SOURCES:
        rates = F.broadcast(docs.sparkSession.createDataFrame(first, rates.schema))
    joined = docs.join(rates, docs[source].eqNullSafe(rates["rate_of"]), "left")
    chance = uniform(F.lit(seed), docs[key])
    times = rates["repeats"]["least"] + F.size(F.filter(rates["repeats"]["cdf"], lambda c: c <= chance))
    kept = [docs[c] for c in docs.columns if c != "copy"]
    copies = joined.where(times > 0).select(*kept, F.explode(F.sequence(F.lit(0), times - 1)).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy"))
    return copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").drop("__place")
