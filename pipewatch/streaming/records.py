"""Streaming assembly of log records with Structured Streaming ``foreachBatch``.

Lines arrive in shipping order, so a record's lines can span micro-batches, come
hours late, or be delivered twice.  The store below keeps everything it needs in
Parquet tables under one folder, each written per step into partition ``batch_id=K``
with dynamic overwrite, so a replayed step rewrites exactly what it wrote before.
Micro-batch n is step 2n; a flush after it is step 2n + 1, so that no later batch takes
its place:

``lines``       every delivered line (the raw input of batch K);
``touched``     per file with lines in batch K: their first and last number, and those of the
                first and last header among them;
``rows``        rows emitted by batch K (records, or events derived from them), without
                those that a later batch replaced;
``files``       per file after batch K: last line number, start of the open record
                (null when none) and last delivery time;
``open_lines``  the lines of every open (not yet emitted) record after batch K;
``progress``    the stream clock (largest ``shipped_at`` seen) after batch K, written last:
                a step listed here is complete, also where it left other tables empty.

A record is emitted when its file's next header has arrived, when its file has been
idle for ``idle_seconds`` of stream time, or when the input ends (``flush``).

In the usual case a batch re-assembles a file from its open record: the open lines
plus the new lines, never the stored history.  Only a file that receives a line
before its open record (a late or re-sent line), or a continuation after its last
record was already emitted, is re-read from ``lines``, from the header before its
first new line (``touched`` tells which steps have lines from there on), and the rows that earlier steps emitted from there on leave ``rows`` and
every further sink in the same write that adds the new ones.  So each sink, read with
``read_partitions``, holds each record once and whole at any moment, and the work of a batch
is its new lines, the open records and the files with late lines.  A batch reads the state of the step before it, not that of all steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewatch.functions import text as T
from pipewatch.operators.logs import assemble_records
from pipewatch.session import saved_once
from pipewatch.sources.snapshots import file_exists, folder_numbers, read_partitions, write_partitions

LINE_COLUMNS = ["source", "component", "line_no", "line", "shipped_at"]
_LINES = "source string, component string, line_no long, line string, shipped_at timestamp"
_FILES = "source string, max_line long, open_start long, last_shipped timestamp"
_TOUCHED = ("source string, _min_new long, _max_new long, _new_ship timestamp, _header long, "
            "_last_header long, _other long, max_line long, open_start long, "
            "last_shipped timestamp, _fast boolean")


def _last_records(lines: DataFrame) -> DataFrame:
    """The first line (``_last``) of each file's last record, and whether it is a header.  Of a
    line's copies, the one delivered first counts, as in the records."""
    header = T.starts_with_header(F.col("line"), F.col("line_no"))
    by_line = (lines.groupBy("source", "line_no")
               .agg(F.min(F.when(header, F.col("shipped_at"))).alias("_header"),
                    F.min(F.when(~header, F.col("shipped_at"))).alias("_other")))
    starts = F.col("_header").isNotNull() & (
        F.col("_other").isNull() | (F.col("_header") <= F.col("_other")))
    last_start = F.max(F.when(starts, F.col("line_no")))
    return by_line.groupBy("source").agg(F.coalesce(last_start, F.min("line_no")).alias("_last"),
                                         last_start.isNotNull().alias("_is_header"))


def _overwrite(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


class RecordStore:
    """Incremental record assembly over a folder of Parquet tables.

    ``transform`` maps assembled records (``source, component, line_no, n_lines,
    message, last_shipped``) to the rows to store; by default the records themselves.
    """

    def __init__(self, spark: SparkSession, path: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 idle_seconds: float | None = None,
                 extra_sinks: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.transform = transform or (lambda records: records.select(
            "source", "component", "line_no", "n_lines", "message"))
        self.idle_seconds = idle_seconds
        self.extra_sinks = tuple(p.rstrip("/") for p in extra_sinks)

    # -- tables ----------------------------------------------------------------------
    def _state(self, name: str, step: int | None, schema: str) -> DataFrame:
        """Table ``name`` as ``step`` left it, which may be empty."""
        folder = f"{self.path}/{name}/batch_id={step}"
        if step is None or not file_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def _last_step(self, before: int | None = None) -> int | None:
        """The last complete step, or the last one before step ``before``."""
        steps = folder_numbers(self.spark, f"{self.path}/progress", "batch_id")
        return max((n for n in steps if before is None or n < before), default=None)

    # -- one micro-batch -------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle micro-batch ``batch_id`` (idempotent; safe to replay)."""
        self._run(batch, 2 * batch_id, final=False)

    def flush(self) -> None:
        """Emit every open record.  More lines may follow: those that continue an emitted
        record replace it by the longer one."""
        last = self._last_step()
        if last is not None:
            self._run(self.spark.createDataFrame([], _LINES), last | 1, final=True)

    def _run(self, batch: DataFrame, batch_id: int, final: bool) -> None:
        spark = self.spark
        _overwrite(batch.select(*LINE_COLUMNS).withColumn("batch_id", F.lit(batch_id)),
                   f"{self.path}/lines")
        new = self._state("lines", batch_id, _LINES)
        previous = self._last_step(before=batch_id)
        files = self._state("files", previous, _FILES)

        header = T.starts_with_header(F.col("line"), F.col("line_no"))
        touched = (new.groupBy("source")
                   .agg(F.min("line_no").alias("_min_new"), F.max("line_no").alias("_max_new"),
                        F.max("shipped_at").alias("_new_ship"),
                        F.min(F.when(header, F.col("line_no"))).alias("_header"),
                        F.max(F.when(header, F.col("line_no"))).alias("_last_header"),
                        F.min(F.when(~header, F.col("line_no"))).alias("_other"))
                   .join(files, "source", "left"))
        first_is_header = (F.col("_header") == F.col("_min_new")) & ~F.coalesce(
            F.col("_other") == F.col("_min_new"), F.lit(False))
        # Fast: the new lines extend the open record, start a new file, or start with a
        # header after everything emitted so far.  Slow: anything else (late lines).
        fast = (F.col("max_line").isNull()
                | (F.col("open_start").isNotNull() & (F.col("_min_new") >= F.col("open_start")))
                | (F.col("open_start").isNull() & (F.col("_min_new") > F.col("max_line"))
                   & first_is_header))
        # The small tables on files are saved: several steps below read them, and their
        # known size lets Spark join them to the lines without moving the lines.
        _overwrite(touched.withColumn("_fast", F.coalesce(fast, F.lit(False)))
                   .withColumn("batch_id", F.lit(batch_id)), f"{self.path}/touched")
        touched = self._state("touched", batch_id, _TOUCHED)
        clocks = self._state("progress", previous, "clock timestamp").select("clock").unionAll(
            touched.select("_new_ship"))
        clock_now = clocks.agg(F.max("clock")).first()[0]
        self._assemble_and_write(batch_id, final, clock_now, new, files, touched,
                                 self._state("open_lines", previous, _LINES))
        _overwrite(spark.createDataFrame([(clock_now, batch_id)],
                                         "clock timestamp, batch_id int"),
                   f"{self.path}/progress")

    def _assemble_and_write(self, batch_id, final, clock_now, new, files, touched, open_lines):
        k = F.lit(batch_id)
        idle = F.lit(final)
        if self.idle_seconds is not None and clock_now is not None:
            idle |= F.col("last_shipped") <= F.lit(clock_now) - F.make_interval(
                secs=F.lit(float(self.idle_seconds)))

        # Files not touched now whose open record is due: idle, or the input ended.
        due = (files.filter(F.col("open_start").isNotNull() & idle)
               .join(touched.select("source"), "source", "left_anti"))
        continued = touched.filter("_fast").select("source").unionAll(due.select("source"))
        redo = open_lines.join(continued, "source", "left_semi")
        replaced, since = None, batch_id
        slow = touched.filter(~F.col("_fast")).select("source", "_min_new")
        if slow.isEmpty():
            redo = redo.unionByName(new)
        else:
            steps, stored = self._stored_lines(batch_id, slow)
            since = min(steps, default=batch_id)
            replaced = self._last_headers(stored, slow)
            redo = redo.unionByName(
                new.unionByName(stored).join(replaced, "source", "left")
                .filter(F.col("start").isNull() | (F.col("line_no") >= F.col("start"))).drop("start"))

        changed = (touched.select("source", F.greatest("max_line", "_max_new").alias("max_line"),
                                  F.greatest("last_shipped", "_new_ship").alias("last_shipped"),
                                  F.greatest("_last_header", "open_start").alias("_from"),
                                  (~F.col("_fast") | F.col("_last_header").isNotNull()).alias("_skips"))
                   .unionByName(due.select("source", "max_line", "last_shipped"), allowMissingColumns=True))
        # The last record of a file is looked for from its last header on.
        ends = changed.filter(~idle).select("source", "_from")
        tails = saved_once(redo.join(ends, "source")
                           .filter(F.col("_from").isNull() | (F.col("line_no") >= F.col("_from")))
                           .select(*LINE_COLUMNS), "last-lines")
        last = saved_once(_last_records(tails), "last-records")
        # Where an earlier copy of that line is no header, the record starts further up.
        further = (last.filter(~F.col("_is_header"))
                   .join(changed.filter(F.col("_from").isNotNull() & F.col("_skips")), "source", "left_semi"))
        if not further.isEmpty():
            tails = saved_once(tails.join(further, "source", "left_anti")
                               .unionByName(redo.join(further, "source", "left_semi")), "last-lines")
            last = _last_records(tails)
        changed = saved_once(changed.join(last, "source", "left")
                             .select("source", "max_line", F.col("_last").alias("open_start"), "last_shipped"),
                             "changed-files")
        # A file's lines from its open record on wait; the records before it are complete.
        waiting = changed.filter(F.col("open_start").isNotNull()).select("source", "open_start")
        complete = redo if final else (
            redo.join(waiting, "source", "left")
            .filter(F.col("open_start").isNull() | (F.col("line_no") < F.col("open_start"))))
        records = assemble_records(complete.select(*LINE_COLUMNS), keep_arrival=True)
        emitted = self.transform(records.drop("first_line", "arrived")).withColumn("batch_id", k)
        rows = f"{self.path}/rows"
        self._publish(rows, batch_id, emitted, replaced, since)
        for sink in self.extra_sinks:
            stored = read_partitions(self.spark, rows, "batch_id", emitted.schema)
            self._publish(sink, batch_id, stored.filter(F.col("batch_id") == k), replaced, since)

        # Untouched files keep their state and open lines.
        kept = files.join(changed, "source", "left_anti")
        _overwrite(kept.unionByName(changed).withColumn("batch_id", k), f"{self.path}/files")
        open_now = tails.join(waiting, "source").filter(F.col("line_no") >= F.col("open_start"))
        carried = open_lines.join(changed, "source", "left_anti")
        _overwrite(carried.unionByName(open_now.select(*LINE_COLUMNS))
                   .withColumn("batch_id", k), f"{self.path}/open_lines")

    def _stored_lines(self, batch_id: int, slow: DataFrame) -> tuple[list[int], DataFrame]:
        """For files with late lines: the lines that earlier steps stored from the last header
        before the first new line on, or from a line before it, and the steps that were read."""
        spark = self.spark
        history = (spark.read.schema(f"{_TOUCHED}, batch_id int").parquet(f"{self.path}/touched")
                   .filter(F.col("batch_id") < batch_id)
                   .select("source", "batch_id", "_header", "_last_header", F.col("_max_new").alias("_max")))
        known = (F.when(F.col("_last_header") < F.col("_min_new"), F.col("_last_header"))
                 .when(F.col("_header") < F.col("_min_new"), F.col("_header")))
        low = F.coalesce(F.max(known).over(Window.partitionBy("source")), F.lit(0))
        # Each late file has a row of its own, also if no earlier step lists it.
        seen = history.join(slow, "source").unionByName(slow, allowMissingColumns=True)
        seen = saved_once(seen.select("source", "batch_id", "_max", low.alias("_low")), "late-steps")
        steps = {r[0] for r in seen.filter(F.col("_max") >= F.col("_low")).select("batch_id").distinct().collect()}
        # A store of an earlier version has steps without a table of touched files.
        steps |= {n for n in set(folder_numbers(spark, f"{self.path}/lines", "batch_id"))
                  - set(folder_numbers(spark, f"{self.path}/touched", "batch_id")) if n < batch_id}
        lines = (spark.read.schema(f"{_LINES}, batch_id int").parquet(f"{self.path}/lines")
                 .filter(F.col("batch_id").isin(*steps)).alias("l")
                 .join(seen.alias("s"), F.expr("l.source = s.source and l.line_no >= s._low"), "left_semi"))
        return sorted(steps), saved_once(lines.select(*LINE_COLUMNS), "late-lines")

    def _last_headers(self, stored: DataFrame, slow: DataFrame) -> DataFrame:
        """The line (``start``) of the last header before each file's first new line, or 0."""
        before = (F.col("line_no") < F.col("_min_new")) & T.starts_with_header(
            F.col("line"), F.col("line_no"))
        headers = stored.join(slow, "source").filter(before).groupBy("source").agg(F.max("line_no").alias("start"))
        return saved_once(slow.join(headers, "source", "left")
                          .select("source", F.coalesce("start", F.lit(0)).alias("start")), "late-files")

    def _publish(self, sink: str, batch_id: int, emitted: DataFrame,
                 replaced: DataFrame | None, since: int) -> None:
        """Add what this step emitted, without what earlier steps, from ``since`` on, emitted for
        the files in ``replaced`` from line ``start`` on.  Readers see both changes at once."""
        rows = None if replaced is None else read_partitions(self.spark, sink, "batch_id")
        steps = []
        if rows is not None:
            earlier = rows.filter((F.col("batch_id") >= since) & (F.col("batch_id") < batch_id)).join(replaced, "source", "left")
            gone = F.coalesce(F.col("line_no") >= F.col("start"), F.lit(False))
            steps = [r[0] for r in earlier.filter(gone).select("batch_id").distinct().collect()]
        if steps:
            kept = earlier.filter(F.col("batch_id").isin(steps) & ~gone)
            emitted = emitted.unionByName(kept.select(*emitted.columns))
        write_partitions(emitted, sink, "batch_id", [batch_id, *steps])

    # -- reading -----------------------------------------------------------------------
    def view(self, rows_path: str | None = None) -> DataFrame:
        """The current table, or that of another sink."""
        rows = read_partitions(self.spark, rows_path or f"{self.path}/rows", "batch_id")
        if rows is None:
            # Nothing emitted yet: an empty table with the rows' columns.
            empty = self.spark.createDataFrame([], "source string, component string, "
                                                   "line_no long, n_lines long, message string, "
                                                   "last_shipped timestamp")
            return self.transform(empty)
        return rows.drop("batch_id")


def run_stream(store: RecordStore, stream: DataFrame, checkpoint: str,
               available_now: bool = True, flush_at_end: bool = True) -> None:
    """Feed a streaming DataFrame of log lines into ``store``; with ``available_now``
    process what is there, stop, and (``flush_at_end``) emit the open records."""
    writer = (stream.writeStream.foreachBatch(lambda df, bid: store.process(df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if flush_at_end:
        store.flush()
