"""Stored events and claims.

``event_docs`` holds indexed records; ``incident_docs`` holds incidents, each with
the list of event ids it claims.  An event may also carry the old in-place flag
``partofincident = 'YES'``.  The claim table is derived from incidents rather than
updated in place, so one write of incidents also records their claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.functions import text as T
from pipewatch.functions.time import expand_year, utc_timestamp
from pipewatch.session import saved_once


def typed_events(event_docs: DataFrame) -> DataFrame:
    """Add typed columns: ``event_time`` (UTC date text plus code as milliseconds),
    ``full_date`` (four-digit year), ``level`` (normalised), ``flagged``
    (partofincident = 'YES') and ``parse_failed`` (the shipper tagged a failure)."""
    return (event_docs
            .withColumn("event_time", utc_timestamp(F.col("date"), F.col("errorcode")))
            .withColumn("full_date", expand_year(F.col("date")))
            .withColumn("level", T.normalize_level(F.col("loglevel")))
            .withColumn("flagged", F.coalesce(F.col("partofincident") == "YES", F.lit(False)))
            .withColumn("parse_failed",
                        F.coalesce(F.array_contains(F.col("tags"), "_parsefailure"),
                                   F.lit(False))))


def read_event_docs(event_docs: DataFrame) -> DataFrame:
    """The stored events with a fixed set of typed columns."""
    return typed_events(event_docs).select(
        "doc_id", "component", "full_date", "event_time", "level",
        F.col("flagged").alias("part_of_incident"), "parse_failed")


def incident_claims(incident_docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, incident_id) pairs: which events each stored incident holds."""
    return (incident_docs.select("incident_id", F.explode("events").alias("doc_id"))
            .filter(F.col("doc_id").isNotNull())
            .select("doc_id", "incident_id").distinct())


def listed_ids(incident_docs: DataFrame) -> DataFrame:
    """Distinct event ids named by any incident."""
    return (incident_docs.select(F.explode("events").alias("doc_id"))
            .filter(F.col("doc_id").isNotNull()).distinct())


def unclaimed(events: DataFrame, incident_docs: DataFrame | None = None,
              extra_claims: DataFrame | None = None) -> DataFrame:
    """Events not flagged and not listed by any incident (nor in ``extra_claims``)."""
    flag = F.coalesce(F.col("partofincident") == "YES", F.lit(False))
    out = events.filter(~flag)
    if incident_docs is not None:
        out = out.join(listed_ids(incident_docs), "doc_id", "left_anti")
    if extra_claims is not None:
        out = out.join(extra_claims.select("doc_id").distinct(), "doc_id", "left_anti")
    return out


def mark_claimed(event_docs: DataFrame, incident_docs: DataFrame) -> DataFrame:
    """Every event with ``listed``, ``flagged``, ``part_of_incident`` and ``n_incidents``."""
    per_doc = (incident_claims(incident_docs).groupBy("doc_id")
               .agg(F.count(F.lit(1)).alias("n_incidents")))
    marked = event_docs.select("doc_id", "partofincident").join(per_doc, "doc_id", "left")
    return marked.select(
        "doc_id",
        F.col("n_incidents").isNotNull().alias("listed"),
        F.coalesce(F.col("partofincident") == "YES", F.lit(False)).alias("flagged"),
        (F.col("n_incidents").isNotNull()
         | F.coalesce(F.col("partofincident") == "YES", F.lit(False))).alias("part_of_incident"),
        F.coalesce(F.col("n_incidents"), F.lit(0)).cast("long").alias("n_incidents"))


def claim_flag_mismatches(event_docs: DataFrame, incident_docs: DataFrame) -> DataFrame:
    """Events whose flag disagrees with the incident listings (``flag_only``,
    ``list_only``), and listed ids that no stored event has (``missing_event``)."""
    ids = listed_ids(incident_docs).withColumn("_listed", F.lit(True))
    ev = event_docs.select("doc_id", "component", "partofincident",
                           F.lit(True).alias("_present"))
    both = ev.join(ids, "doc_id", "full_outer")
    flagged = F.coalesce(F.col("partofincident") == "YES", F.lit(False))
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    present = F.coalesce(F.col("_present"), F.lit(False))
    kind = (F.when(~present, F.lit("missing_event"))
            .when(flagged & ~listed, F.lit("flag_only"))
            .when(listed & ~flagged, F.lit("list_only")))
    return (both.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("doc_id", F.when(present, F.col("component")).alias("component"), "kind"))


def claim_conflicts(incident_docs: DataFrame) -> DataFrame:
    """Events listed by two or more distinct incidents."""
    return (incident_claims(incident_docs).groupBy("doc_id")
            .agg(F.array_sort(F.collect_list("incident_id")).alias("incident_ids"),
                 F.count(F.lit(1)).alias("n_incidents"))
            .filter(F.col("n_incidents") >= 2))


def duplicate_event_docs(event_docs: DataFrame) -> DataFrame:
    """Groups of events indexed more than once: equal component, path, message, date and
    errorcode (nulls equal).  The kept copy is the earliest indexed, then smallest id."""
    key = ["component", "path", "message", "date", "errorcode"]
    groups = (event_docs.groupBy(*key)
              .agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
                   F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("indexed_at", "doc_id"))["doc_id"].alias("keep_id")))
    return groups.filter(F.col("copies") >= 2).select("keep_id", "doc_ids", "copies")


INCIDENT_FIELDS = ["component", "owner", "phase", "functionalarea", "assetstate",
                   "predeccessor", "sucessor", "effect", "cause", "date", "events"]


def duplicate_incidents(incident_docs: DataFrame) -> DataFrame:
    """Incidents stored more than once: equal in every column but the id."""
    groups = (incident_docs.groupBy(*INCIDENT_FIELDS)
              .agg(F.array_sort(F.collect_list("incident_id")).alias("incident_ids"),
                   F.count(F.lit(1)).alias("copies")))
    return (groups.filter(F.col("copies") >= 2)
            .select(F.col("incident_ids")[0].alias("keep_id"), "incident_ids", "copies"))


def repaired_incidents(incident_docs: DataFrame) -> DataFrame:
    """The incidents with each event listed once: of equal incidents the smallest id stays, an
    event stays with the earliest incident that lists it (ties: the smallest id), and
    incidents without events go.  ``events`` is sorted; other columns stay as stored."""
    first = incident_docs.groupBy(*INCIDENT_FIELDS).agg(F.min("incident_id").alias("incident_id"))
    holder = (first.select("incident_id", "date", F.explode("events").alias("doc_id"))
              .filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min(F.struct("date", "incident_id"))["incident_id"].alias("incident_id")))
    lists = holder.groupBy("incident_id").agg(F.array_sort(F.collect_list("doc_id")).alias("events"))
    return first.drop("events").join(lists, "incident_id").select(*incident_docs.columns)


MERGE_COLUMNS = ["doc_id", "component", "date", "errorcode", "message", "origin"]


def stored_for_merge(event_docs: DataFrame) -> DataFrame:
    """Indexed events in the merge table's form (four-digit-year dates, origin stored)."""
    return event_docs.select("doc_id", "component", expand_year(F.col("date")).alias("date"),
                             "errorcode", "message", F.lit("stored").alias("origin"))


_IDENTITY = ["_alone", "component", "date", "errorcode", "message"]


def _identified(rows: DataFrame) -> DataFrame:
    """Rows in the merge table's form with ``_alone``, the id of a row that matches no other,
    and ``_identity``, 16 bytes that stand for the record's identity."""
    alone = F.col("component").isNull() | F.col("date").isNull()
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in _IDENTITY]
    return (rows.select(*MERGE_COLUMNS, F.when(alone, F.col("doc_id")).alias("_alone"))
            .withColumn("_identity", F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)))


def _one_per_identity(rows: DataFrame) -> DataFrame:
    """Of the rows with the same identity, the one with the smallest id."""
    best = rows.groupBy("_identity", *_IDENTITY).agg(F.min(F.struct("doc_id", "origin")).alias("_w"))
    return best.select("_w.doc_id", "component", "date", "errorcode", "message", "_w.origin")


def merge_events(table: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge newly ingested events into the event table by record identity
    (component, date, errorcode, message).  Rows already in the table win and keep
    their id and origin; a new row is added only when no row has its identity.  Rows
    with no component or no date match only rows with their own id.  Merging the result
    again with the same new events gives the same table.

    Identities are compared first, without the texts.  Then only new rows that are to be
    added move, and rows that the table holds more than once.
    """
    stored = _identified(table)
    new = _identified(new_events.select(
        F.col("event_id").alias("doc_id"), "component", expand_year(F.col("date")).alias("date"),
        "errorcode", "message", F.lit("new").alias("origin")))
    held = (stored.select("_identity", F.lit(1).alias("_n")).unionAll(new.select("_identity", F.lit(0)))
            .groupBy("_identity").agg(F.sum("_n").alias("_held")))
    # Saved, so that Spark knows how small the parts are that it joins.
    counts = saved_once(held.filter("_held != 1").withColumn("_fresh", F.col("_held") == 0)
                        .select("_identity", "_fresh"), "merge-identities")
    fresh = saved_once(counts.filter("_fresh").select("_identity"), "fresh-identities")
    repeated = saved_once(counts.filter("not _fresh").select("_identity"), "repeated-identities")
    return (stored.join(repeated, "_identity", "left_anti").select(*MERGE_COLUMNS)
            .unionByName(_one_per_identity(stored.join(repeated, "_identity", "left_semi")))
            .unionByName(_one_per_identity(new.join(fresh, "_identity", "left_semi"))))
