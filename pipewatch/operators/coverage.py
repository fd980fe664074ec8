"""What the stored events tell beyond the incidents: errors that no rule catches, hosts that
errors name, and records that did not reach the index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.functions import text as T
from pipewatch.operators.events import incident_claims, typed_events
from pipewatch.operators.rules import Rule, passed_rules
from pipewatch.session import saved_once

# Three or more names joined by dots, before a colon and a digit (Java regex).
ENDPOINT_PATTERN = r"(?<![A-Za-z0-9.-])[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){2,}+(?=:[0-9])"


def uncovered_errors(event_docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Message templates of errors that pass no rule, whatever their claims: the uncovered
    errors, all errors of the template, the components and times of the uncovered ones, and
    one of them as an example.  An error without a component is never covered."""
    covered = F.coalesce(F.size(passed_rules(rules)) > 0, F.lit(False))
    errors = typed_events(event_docs).filter(T.is_error_level(F.col("loglevel"))).select(
        T.message_template(F.col("syslog_message")).alias("template"), "doc_id", "component", "event_time",
        covered.alias("_covered"))

    def free(column: str):
        return F.when(~F.col("_covered"), F.col(column))

    return errors.groupBy("template").agg(
        F.count_if(~F.col("_covered")).alias("uncovered"), F.count(F.lit(1)).alias("errors"),
        F.count_distinct(free("component")).alias("components"), F.min(free("event_time")).alias("first_event"),
        F.max(free("event_time")).alias("last_event"), F.min(free("doc_id")).alias("example")).filter("uncovered > 0")


def failing_endpoints(event_docs: DataFrame, incident_docs: DataFrame) -> DataFrame:
    """Hosts that errors name with a port, in lower case: the errors and components that name
    them, when, and the incidents that list such an error."""
    hosts = F.array_distinct(F.regexp_extract_all(F.lower("message"), F.lit(ENDPOINT_PATTERN), F.lit(0)))
    named = (typed_events(event_docs).filter(T.is_error_level(F.col("loglevel")))
             .select("doc_id", "component", "event_time", F.explode(hosts).alias("endpoint")))
    seen = named.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("component").alias("components"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    held = (named.select("endpoint", "doc_id").join(incident_claims(incident_docs), "doc_id")
            .groupBy("endpoint").agg(F.count_distinct("incident_id").alias("incidents")))
    return seen.join(held, "endpoint", "left").fillna(0, ["incidents"])


def reconcile_index(events: DataFrame, file_docs: DataFrame) -> DataFrame:
    """Records of log files against the documents of an index, by file and whole text: one row
    where their numbers differ, with its kind (missing, unexpected, too_few or too_many), the
    first line of the records, both numbers and the documents.

    Texts are counted by their hash.  Only after that, and only for the hashes whose numbers
    differ, are texts read again.
    """
    digest = F.sha2("message", 256).alias("digest")
    records = saved_once(events.select("source", digest, "line_no", "message"), "records")
    docs = saved_once(file_docs.select(F.concat("host", F.lit(":"), "path").alias("source"), digest, "doc_id", "message"), "documents")
    expected = records.groupBy("source", "digest").agg(F.count(F.lit(1)).alias("expected"), F.min("line_no").alias("line_no"))
    indexed = docs.groupBy("source", "digest").agg(F.count(F.lit(1)).alias("indexed"), F.min("doc_id").alias("first_id"))
    differ = saved_once(expected.join(indexed, ["source", "digest"], "full_outer")
                        .fillna(0, ["expected", "indexed"]).filter("expected != indexed"), "differences")
    kind = (F.when(F.col("indexed") == 0, "missing").when(F.col("expected") == 0, "unexpected")
            .when(F.col("indexed") < F.col("expected"), "too_few").otherwise("too_many"))
    # One record, or else one document, gives the text.
    of_record = (differ.filter("expected > 0").join(records.select("source", "line_no", "digest", "message"), ["source", "line_no", "digest"])
                 .select("source", "digest", "message").dropDuplicates(["source", "digest"]))
    of_doc = (differ.filter("expected = 0").select("source", "digest", F.col("first_id").alias("doc_id"))
              .join(docs, ["source", "digest", "doc_id"]).select("source", "digest", "message").dropDuplicates(["source", "digest"]))
    ids = (docs.select("source", "digest", "doc_id").join(differ.filter("indexed > 0").select("source", "digest"), ["source", "digest"], "left_semi")
           .groupBy("source", "digest").agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids")))
    return (differ.join(of_record.unionByName(of_doc), ["source", "digest"]).join(ids, ["source", "digest"], "left")
            .select("source", "message", kind.alias("kind"), "line_no", "expected", "indexed",
                    F.coalesce("doc_ids", F.array().cast("array<string>")).alias("doc_ids")))
