"""Operational metrics over stored events: time windows, bursts, indexing delay,
levels, templates, exceptions, sketches and samples.

Time windows use Spark's ``window`` and ``session_window``; exact percentiles use a
distributed rank (no group is sorted in one task); approximate ones use
``percentile_approx`` and ``approx_count_distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.functions import text as T
from pipewatch.functions.time import seconds_between, utc_day
from pipewatch.operators.events import listed_ids, typed_events
from pipewatch.operators.sequence import ordered_rank

HOUR_MICROS = 3_600_000_000


def _timed(event_docs: DataFrame) -> DataFrame:
    return (typed_events(event_docs)
            .filter(F.col("event_time").isNotNull() & F.col("component").isNotNull())
            .withColumn("is_error", F.coalesce(F.col("level").isin(*T.ERROR_LEVELS),
                                               F.lit(False))))


def hourly_errors(event_docs: DataFrame) -> DataFrame:
    """Errors per component and hour number (hours since the epoch, UTC), hours with
    no error left out.  The partial counts are combined map-side, so the result has
    one row per component and hour however many events a component writes."""
    errors = _timed(event_docs).filter(F.col("is_error"))
    return (errors.groupBy("component",
                           F.floor(F.unix_micros("event_time") / HOUR_MICROS).cast("long")
                           .alias("hour"))
            .agg(F.count(F.lit(1)).alias("errors")))


def error_rate_windows(event_docs: DataFrame, width: str = "1 hour") -> DataFrame:
    """Events and errors per component in tumbling windows of event time."""
    out = (_timed(event_docs).groupBy("component", F.window("event_time", width).alias("w"))
           .agg(F.count(F.lit(1)).alias("events"), F.count_if("is_error").alias("errors")))
    return out.select("component", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "events", "errors")


def sliding_error_windows(event_docs: DataFrame, width: str = "60 minutes",
                          slide: str = "15 minutes") -> DataFrame:
    """Errors per component in sliding windows; windows without errors are left out."""
    errors = _timed(event_docs).filter(F.col("is_error"))
    out = (errors.groupBy("component", F.window("event_time", width, slide).alias("w"))
           .agg(F.count(F.lit(1)).alias("errors")))
    return out.select("component", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "errors")


def error_bursts(event_docs: DataFrame, gap_minutes: int = 5, bucket_minutes: int = 60
                 ) -> DataFrame:
    """Bursts of errors per component: runs where each error follows the previous by
    less than ``gap_minutes``; ``burst_end`` is the last error plus the gap.

    Built in two steps so that no task sorts all errors of a busy component: session
    windows inside each (component, time bucket), then pieces that touch across bucket
    edges are merged.  The merge works on pieces, and bursts are at least one gap apart,
    so a component has at most one piece per gap-length of time plus one per bucket."""
    gap = F.make_interval(mins=F.lit(gap_minutes))
    bucket_us = bucket_minutes * 60 * 1_000_000
    errors = (_timed(event_docs).filter(F.col("is_error"))
              .withColumn("_bucket", F.floor(F.unix_micros("event_time") / bucket_us)))
    # A session window also takes in an event at its very end, so it is a microsecond shorter.
    session = F.session_window("event_time", f"{gap_minutes * 60_000_000 - 1} microseconds")
    pieces = (errors.groupBy("component", "_bucket", session.alias("s"))
              .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                   F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("component").orderBy("_first", "_last")
    prev_last = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("_new", F.when(prev_last.isNull(), 1)
                               .when(F.col("_first") >= prev_last + gap, 1).otherwise(0))
    marked = marked.withColumn("_burst", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    bursts = marked.groupBy("component", "_burst").agg(
        F.min("_first").alias("burst_start"), F.max("_last").alias("last_error"),
        F.sum("_n").cast("long").alias("errors"))
    return bursts.select("component", "burst_start", "last_error",
                         (F.col("last_error") + gap).alias("burst_end"), "errors")


def _delays(event_docs: DataFrame) -> DataFrame:
    ev = typed_events(event_docs).filter(F.col("event_time").isNotNull()
                                         & F.col("indexed_at").isNotNull()
                                         & F.col("component").isNotNull())
    return ev.select("doc_id", "component",
                     seconds_between(F.col("indexed_at"), F.col("event_time")).alias("delay"))


def ingest_lag_stats(event_docs: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.95)) -> DataFrame:
    """Exact nearest-rank percentiles and maximum of the indexing delay per component.

    Delays are ranked within each component by a range-partitioned sort, and the
    rows at rank ceil(q * n) are picked, so a component of any size stays parallel.
    """
    d = _delays(event_docs)
    ranked = ordered_rank(d, ["component"], [F.col("delay").asc(), F.col("doc_id").asc()])
    stats = d.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("max"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    wanted = ranked.join(stats.select("component", "n"), "component")
    picks = None
    for q, name in zip(quantiles, names):
        target = F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1))
        pick = (wanted.filter(F.col("rank") == target)
                .select("component", F.col("delay").alias(name)))
        picks = pick if picks is None else picks.join(pick, "component", "full_outer")
    return stats.join(picks, "component", "left").select("component", "n", *names, "max")


def approx_ingest_lag_quantiles(event_docs: DataFrame,
                                quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles per component (rank error about n / accuracy)."""
    d = _delays(event_docs)
    q = F.percentile_approx("delay", list(quantiles), accuracy)
    agg = d.groupBy("component").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select("component", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def level_counts_daily(event_docs: DataFrame) -> DataFrame:
    """Events per UTC event day, component and normalised level (nulls are groups)."""
    ev = typed_events(event_docs).withColumn("day", utc_day(F.col("event_time")))
    return ev.groupBy("day", "component", "level").agg(F.count(F.lit(1)).alias("events"))


def _raw_errors(event_docs: DataFrame, keep_null_component: bool = False) -> DataFrame:
    ev = typed_events(event_docs).filter(T.is_error_level(F.col("loglevel"))
                                         & F.col("event_time").isNotNull())
    if not keep_null_component:
        ev = ev.filter(F.col("component").isNotNull())
    return ev


def approx_distinct_messages(event_docs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct error messages per component and UTC day (HyperLogLog++)."""
    ev = _raw_errors(event_docs).withColumn("day", utc_day(F.col("event_time")))
    return ev.groupBy("component", "day").agg(
        F.approx_count_distinct("message", rsd).alias("distinct_messages"))


def approx_distinct_sources(log_lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct log files per component and UTC shipping day."""
    lines = log_lines.select("component", "source", utc_day(F.col("shipped_at")).alias("day"))
    return lines.groupBy("component", "day").agg(
        F.approx_count_distinct("source", rsd).alias("sources"))


def message_templates(event_docs: DataFrame) -> DataFrame:
    """Events and distinct components per (upper-cased level, message template)."""
    ev = (event_docs.filter(F.col("syslog_message").isNotNull())
          .select(F.upper("loglevel").alias("level"),
                  T.message_template(F.col("syslog_message")).alias("template"), "component"))
    return ev.groupBy("level", "template").agg(F.count(F.lit(1)).alias("events"),
                                               F.countDistinct("component").alias("components"))


def top_templates(event_docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent templates per component, with their counts.

    Counts come from a two-phase (map-side combined) aggregation, so memory per task is
    bounded by the partitioning and every count is exact; the per-component top-k is a
    window limit applied before the final shuffle."""
    ev = (event_docs.filter(F.col("syslog_message").isNotNull())
          .select("component", T.message_template(F.col("syslog_message")).alias("template")))
    counts = ev.groupBy("component", "template").agg(F.count(F.lit(1)).alias("estimate"))
    w = Window.partitionBy("component").orderBy(F.col("estimate").desc(), F.col("template"))
    return (counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
            .drop("_r"))


# A stack-trace line naming an exception: optional 'Caused by: ', a dotted class name
# ending in Exception or Error, then ':' or the end of the line.
EXCEPTION_LINE = (r"^(?:Caused by: )?([A-Za-z_$][A-Za-z0-9_$]*(?:\.[A-Za-z_$][A-Za-z0-9_$]*)*"
                  r"\.(?:[A-Za-z_$][A-Za-z0-9_$]*)?(?:Exception|Error))(?::.*)?$")


def exception_counts(event_docs: DataFrame) -> DataFrame:
    """Exception classes named in stack-trace lines (not the first line), per component."""
    ev = (event_docs.select("doc_id", "component", "message")
          .filter(F.col("message").contains("\n")
                  & (F.col("message").contains("Exception") | F.col("message").contains("Error"))))
    lines = ev.select("doc_id", "component",
                      F.posexplode(F.split(F.col("message"), "\n")).alias("pos", "line"))
    hits = (lines.filter((F.col("pos") > 0) & F.col("line").rlike(EXCEPTION_LINE))
            .withColumn("exception", F.regexp_extract("line", EXCEPTION_LINE, 1)))
    return hits.groupBy("component", "exception").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("doc_id").alias("events"))


def sample_errors(event_docs: DataFrame, per_stratum: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``per_stratum`` error events per component, each equally likely: events are
    ordered by a seeded hash of their id and the first ones kept (a window limit, so
    strata of any size are sampled without a full sort)."""
    ev = _raw_errors(event_docs, keep_null_component=True).select("doc_id", "component")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    w = Window.partitionBy("component").orderBy(key, F.col("doc_id"))
    size = ev.groupBy("component").agg(F.count(F.lit(1)).alias("stratum_size"))
    picked = ev.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_stratum)
    return picked.join(size, picked["component"].eqNullSafe(size["component"])).select(
        picked["component"], "doc_id", "stratum_size")


def error_rate_anomalies(event_docs: DataFrame, baseline_hours: int = 24, sigmas: float = 3.0,
                         min_errors: int = 5) -> DataFrame:
    """Hours where a component's errors exceed mean + sigmas * stddev of the preceding
    ``baseline_hours`` hours (all inside the component's active span) and ``min_errors``.

    Hours without events count as 0 but get no row: sums over a range of hours are the same
    without them, so one event with a date far off adds one row, not all hours up to it."""
    ev = _timed(event_docs).withColumn(
        "_h", F.floor(F.unix_micros("event_time") / HOUR_MICROS).cast("long"))
    hourly = ev.groupBy("component", "_h").agg(F.count_if("is_error").alias("errors"))
    by_hour = Window.partitionBy("component").orderBy("_h")
    before = by_hour.rangeBetween(-baseline_hours, -1)
    total = F.coalesce(F.sum("errors").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("errors") * F.col("errors")).over(before), F.lit(0))
    n = F.lit(baseline_hours)
    scored = (hourly.withColumn("_first", F.first("_h").over(by_hour))
              .withColumn("baseline_mean", total / n)
              .withColumn("baseline_stddev", F.sqrt(n * squares - total * total) / n)
              .filter(F.col("_h") - baseline_hours >= F.col("_first")))
    flagged = scored.filter((F.col("errors") > F.col("baseline_mean")
                             + sigmas * F.col("baseline_stddev"))
                            & (F.col("errors") >= min_errors))
    return flagged.select("component",
                          F.timestamp_micros(F.col("_h") * HOUR_MICROS).alias("hour"),
                          "errors", "baseline_mean", "baseline_stddev")


def component_health_daily(event_docs: DataFrame, incident_docs: DataFrame) -> DataFrame:
    """Per UTC index day and component: events, errors, unparsed and claimed events."""
    ids = listed_ids(incident_docs).withColumn("_listed", F.lit(True))
    ev = (typed_events(event_docs).join(ids, "doc_id", "left")
          .withColumn("day", utc_day(F.col("indexed_at")))
          .withColumn("_claimed", F.col("flagged") | F.coalesce("_listed", F.lit(False))))
    return ev.groupBy("day", "component").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("level").isin(*T.ERROR_LEVELS), F.lit(False))).alias("errors"),
        F.count_if(F.col("date").isNull()).alias("unparsed"),
        F.count_if("_claimed").alias("claimed"))


def infrastructure_error_counts(event_docs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per host: components the graph places on it and their error events."""
    errors = (event_docs.filter(T.is_error_level(F.col("loglevel"))
                                & F.col("component").isNotNull())
              .groupBy("component").agg(F.count(F.lit(1)).alias("_e")))
    per = hosts.join(errors, "component", "left")
    return per.groupBy("host").agg(F.countDistinct("component").alias("components"),
                                   F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("errors"))
