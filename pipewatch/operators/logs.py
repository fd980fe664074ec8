"""Log shaping: from shipped lines to stored events.

The monitoring agent joins a header line and its continuation lines into one
record, captures date, code, level and text from the record, drops INFO records
and gives each stored record a stable id.  Here each step is a DataFrame operator:

``clean_lines`` -> ``assemble_records`` -> ``extract_fields`` -> ``drop_levels`` ->
``with_event_id``; :func:`ingest` chains them.

Lines are partitioned once by ``(source, block of line numbers)``, where a line that
continues a record counts to the block in which the record starts.  De-duplication and
record assembly both run on that partitioning, so lines are moved once, and a single very
large file is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.functions import text as T
from pipewatch.functions.time import seconds_between, utc_day, utc_timestamp
from pipewatch.operators.sequence import DEFAULT_BLOCK, block_of, running_value
from pipewatch.session import saved_once

RECORD_COLUMNS = ["source", "component", "line_no", "n_lines", "message"]
EVENT_COLUMNS = ["event_id", "source", "component", "line_no", "n_lines", "message", "date",
                 "errorcode", "loglevel", "syslog_message", "event_time", "parsed"]

# The part of a record that holds its fields: timestamp, digits, level word, one space.
FIELDS_PREFIX_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d+) "
    r"((?i:TRACE|DEBUG|INFO|NOTICE|WARN(?:ING)?|ERR(?:OR)?|CRIT(?:ICAL)?|FATAL|SEVERE|"
    r"ALERT|EMERG(?:ENCY)?)) "
)


def _dedupe(lines: DataFrame, block: Column) -> DataFrame:
    """One row per (source, line_no), partitioned by (source, ``block``)."""
    staged = (lines.select("source", "component", "line_no", "line", "shipped_at", block.alias("_blk"))
              .repartition("source", "_blk"))
    return (staged.groupBy("source", "_blk", "line_no")
            .agg(F.min("component").alias("component"),
                 F.min_by("line", "shipped_at").alias("raw_line"),
                 F.min("shipped_at").alias("first_shipped_at"),
                 F.max("shipped_at").alias("last_shipped_at"),
                 F.count(F.lit(1)).alias("deliveries"))
            .withColumn("line", T.clean_line(F.col("raw_line"), F.col("line_no")))
            .drop("raw_line"))


def _block_starts(lines: DataFrame, header: Column, block_size: int) -> DataFrame:
    """For each block of a file after its first ``block_size`` lines: the first header in it
    (``_first``, may be null) and the last block before it that has one (``_open``).  Of a
    line's copies, the one delivered first counts."""
    later = (lines.filter(F.col("line_no") >= block_size)
             .groupBy("source", "line_no").agg(F.min_by(header, "shipped_at").alias("_header")))
    firsts = (later.groupBy("source", block_of(F.col("line_no"), block_size).alias("_at"))
              .agg(F.min(F.when(F.col("_header"), F.col("line_no"))).alias("_first")))
    before = Window.partitionBy("source").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return firsts.withColumn("_open", F.max(F.when(F.col("_first").isNotNull(), F.col("_at"))).over(before))


def clean_lines(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Deduplicate shipped lines: one row per (source, line_no) with the cleaned text,
    first and last delivery time and the number of deliveries."""
    return _dedupe(lines, block_of(F.col("line_no"), block_size)).select(
        "source", "line_no", "component", "line", "first_shipped_at", "last_shipped_at",
        "deliveries")


def assemble_records(lines: DataFrame, start_pattern: str = T.HEADER_PATTERN,
                     block_size: int = DEFAULT_BLOCK, keep_arrival: bool = False) -> DataFrame:
    """Join each header line and the following non-header lines of its file into one
    record.  Lines before a file's first header form one record.  Copies of a line
    count once; a trailing carriage return and a leading byte-order mark are removed.

    Returns ``source, component, line_no, n_lines, message`` (plus ``first_line``,
    ``arrived``, the first delivery of the record's first line, and ``last_shipped``, the
    last delivery of any of its lines, with ``keep_arrival``).
    """
    if start_pattern == T.HEADER_PATTERN:
        raw_header = T.starts_with_header(F.col("line"), F.col("line_no"))
    else:
        raw_header = F.coalesce(T.clean_line(F.col("line"), F.col("line_no")).rlike(start_pattern),
                                F.lit(False))
    # At most one row for every ``block_size`` lines, and none for shorter files.
    starts = F.broadcast(_block_starts(lines, raw_header, block_size).withColumnRenamed("source", "_file"))
    placed = lines.join(starts, (F.col("source") == F.col("_file"))
                        & (block_of(F.col("line_no"), block_size) == F.col("_at")), "left")
    home = F.when(F.col("line_no") >= F.col("_first"), F.col("_at")).otherwise(
        F.coalesce(F.col("_open"), F.lit(0)))
    deduped = _dedupe(placed, home)
    header = F.coalesce(F.col("line").rlike(start_pattern), F.lit(False))
    so_far = (Window.partitionBy("source", "_blk").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.last(F.when(header, F.col("line_no")), ignorenulls=True).over(so_far)
    marked = deduped.withColumn("_start", F.coalesce(start, F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    aggs = [F.min("component").alias("component"),
            F.min("line_no").alias("line_no"),
            F.count(F.lit(1)).alias("n_lines"),
            F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("message")]
    if keep_arrival:
        aggs += [F.min_by("first_shipped_at", "line_no").alias("arrived"),
                 F.min_by("line", "line_no").alias("first_line"),
                 F.max("last_shipped_at").alias("last_shipped")]
    records = marked.groupBy("source", "_blk", "_start").agg(*aggs).drop("_blk", "_start")
    cols = RECORD_COLUMNS + (["first_line", "arrived", "last_shipped"] if keep_arrival else [])
    return records.select(*cols)


def extract_fields(records: DataFrame, prefix_pattern: str = FIELDS_PREFIX_PATTERN) -> DataFrame:
    """Capture ``date``, ``errorcode``, ``loglevel`` and ``syslog_message`` from each
    record's message; ``parsed`` tells whether the header matched.  ``event_time`` is
    the date as UTC plus the code as milliseconds.

    The pattern only covers the header, so the long tail of a record (stack traces,
    payloads) is never scanned by the regex; ``syslog_message`` is the rest of the text.
    """
    prefix = F.regexp_extract(F.col("message"), prefix_pattern, 0)
    staged = records.withColumn("_prefix", prefix)
    parsed = F.length("_prefix") > 0

    def group(i: int) -> Column:
        return F.when(parsed, F.regexp_extract(F.col("_prefix"), prefix_pattern, i))

    rest = F.col("message").substr(F.length("_prefix") + 1, F.length("message"))
    return (staged
            .withColumn("date", group(1))
            .withColumn("errorcode", group(2))
            .withColumn("loglevel", group(3))
            .withColumn("syslog_message", F.when(parsed, rest))
            .withColumn("event_time", utc_timestamp(F.col("date"), F.col("errorcode")))
            .withColumn("parsed", parsed)
            .drop("_prefix"))


def drop_levels(records: DataFrame, levels: Sequence[str] = ("INFO",)) -> DataFrame:
    """Drop records whose level is exactly one of ``levels``; other and null levels stay."""
    return records.filter(~F.coalesce(F.col("loglevel").isin(*levels), F.lit(False)))


def event_id(source: Column, line_no: Column, message: Column) -> Column:
    """A text id that depends only on the record's file, first line and text."""
    return F.sha2(F.concat_ws("|", source, line_no.cast("string"), message), 256)


def with_event_id(records: DataFrame) -> DataFrame:
    return records.withColumn("event_id",
                              event_id(F.col("source"), F.col("line_no"), F.col("message")))


def ingest(lines: DataFrame, levels: Sequence[str] = ("INFO",),
           block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Shipped lines to stored events: assemble, extract, drop ``levels``, add ids."""
    records = assemble_records(lines, block_size=block_size)
    events = with_event_id(drop_levels(extract_fields(records), levels))
    return events.select(*EVENT_COLUMNS)


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Unparsed records with a reason: ``no_header`` (text before a file's first header),
    ``bad_level`` (a timestamp with milliseconds but no level word and space after it)
    or ``bad_timestamp`` (a header whose timestamp does not parse)."""
    first = T.first_line(F.col("message"))
    level_alt = "|".join(sorted(T.LEVEL_WORDS, key=len, reverse=True))
    has_level = first.rlike(T.TIMESTAMP_MILLIS_PATTERN + r" (?i:" + level_alt + r")( |$)")
    reason = (F.when(~T.is_header(first), F.lit("no_header"))
              .when(first.rlike(T.TIMESTAMP_MILLIS_PATTERN) & ~has_level, F.lit("bad_level"))
              .otherwise(F.lit("bad_timestamp")))
    return (extract_fields(records).filter(~F.col("parsed"))
            .select("source", "component", "line_no", reason.alias("reason"),
                    first.alias("first_line"), "n_lines"))


def oversized_records(records: DataFrame, max_lines: int = 100,
                      max_chars: int = 20000) -> DataFrame:
    """Records with more than ``max_lines`` lines or more than ``max_chars`` characters."""
    sized = records.withColumn("n_chars", F.length("message").cast("long"))
    flagged = (sized.withColumn("too_many_lines", F.col("n_lines") > max_lines)
               .withColumn("too_long", F.col("n_chars") > max_chars))
    return (flagged.filter(F.col("too_many_lines") | F.col("too_long"))
            .select("source", "component", "line_no", "n_lines", "n_chars", "too_many_lines",
                    "too_long"))


def missing_line_ranges(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal ranges of line numbers between 1 and a file's last line never delivered."""
    blk = block_of(F.col("line_no"), block_size)
    present = (lines.select("source", "component", "line_no", blk.alias("_blk"))
               .groupBy("source", "_blk", "line_no").agg(F.min("component").alias("component")))
    summary = (lines.groupBy("source", blk.alias("_blk"))
               .agg(F.max("line_no").alias("_bval")))
    prev = running_value(present, ["source"], "line_no", F.col("line_no"), "_prev",
                         how="last", inclusive=False, block_size=block_size, block_col="_blk",
                         summary=summary).drop("_blk")
    prev = prev.withColumn("_prev", F.coalesce(F.col("_prev"), F.lit(0)))
    gaps = prev.filter(F.col("line_no") - F.col("_prev") > 1)
    return gaps.select("source", "component",
                       (F.col("_prev") + 1).cast("long").alias("first_missing"),
                       (F.col("line_no") - 1).cast("long").alias("last_missing"),
                       (F.col("line_no") - F.col("_prev") - 1).cast("long").alias("n_missing"))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Per file: delivered rows, distinct lines, lines re-sent at another time and exact
    double writes.  Aggregates by line first, so one large file stays parallel."""
    exact = (lines.groupBy("source", "line_no", "shipped_at", "line", "component")
             .agg(F.count(F.lit(1)).alias("_c")))
    per_line = (exact.groupBy("source", "line_no")
                .agg(F.min("component").alias("component"),
                     F.sum("_c").alias("_rows"),
                     F.countDistinct("shipped_at").alias("_times"),
                     F.sum(F.col("_c") - 1).alias("_doubled")))
    per_file = (per_line.groupBy("source")
                .agg(F.min("component").alias("component"),
                     F.sum("_rows").cast("long").alias("rows"),
                     F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("_times") >= 2).alias("resent_lines"),
                     F.sum("_doubled").cast("long").alias("doubled_rows")))
    return per_file.select("source", "component", "rows", "lines",
                           (F.col("rows") - F.col("lines")).alias("extra_rows"),
                           "resent_lines", "doubled_rows")


def out_of_order_records(events: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Records whose time is earlier than the latest time of an earlier record of the file."""
    # Saved, because the scan reads them twice, and records are costly to assemble.
    timed = saved_once(events.filter(F.col("event_time").isNotNull())
                       .select("source", "line_no", "event_time"), "record-times")
    scanned = running_value(timed, ["source"], "line_no", F.col("event_time"), "prior_max",
                            how="max", inclusive=False, block_size=block_size)
    return (scanned.filter(F.col("event_time") < F.col("prior_max"))
            .select("source", "line_no", "event_time", "prior_max"))


def late_records(records: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Records that reached the shipper more than ``max_delay_seconds`` after their time.
    ``records`` needs ``event_time`` and ``arrived``."""
    delayed = records.filter(F.col("event_time").isNotNull()).withColumn(
        "delay_seconds", seconds_between(F.col("arrived"), F.col("event_time")))
    return (delayed.filter(F.col("delay_seconds") > max_delay_seconds)
            .select("source", "component", "line_no", "event_time", "arrived", "delay_seconds"))


def parse_failure_rate(records: DataFrame) -> DataFrame:
    """Share of records per component and arrival day that fail field extraction.
    ``records`` needs ``parsed`` and ``arrived``."""
    per_day = (records.withColumn("day", utc_day(F.col("arrived")))
               .groupBy("component", "day")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.count_if(~F.col("parsed")).alias("unparsed")))
    return per_day.withColumn("rate", F.col("unparsed") / F.col("records"))
