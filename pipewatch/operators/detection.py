"""Detection: the rule's search, its second test, the cap and the hit groups.

The search keeps events whose level and message hold the rule's words and that no
incident has claimed; the second test keeps those whose message holds the rule's
exact text.  The cap keeps the oldest ``cap`` hits per component (a window top-k,
which Spark runs as a partial limit before the shuffle), and the group step turns
each component's hits into the event list of one incident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.functions import text as T
from pipewatch.functions.time import utc_day
from pipewatch.operators.events import incident_claims, listed_ids, typed_events, unclaimed
from pipewatch.operators.rules import Rule, first_rule, matched_rules
from pipewatch.operators.sequence import ordered_rank

def oldest_first() -> list[Column]:
    """Event time ascending with nulls last, ties by doc id."""
    return [F.col("event_time").asc_nulls_last(), F.col("doc_id").asc()]


def search(events: DataFrame, must: Sequence[tuple[str, str]],
           must_not: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Events whose ``field`` has the word ``term`` for every ``must`` pair and for no
    ``must_not`` pair.  A null field fails a must pair and passes a must_not pair."""
    cond = F.lit(True)
    for field, term in must:
        cond = cond & T.has_token(F.col(field), term)
    for field, term in must_not:
        cond = cond & ~T.has_token(F.col(field), term)
    return events.filter(cond)


def candidates(event_docs: DataFrame, incident_docs: DataFrame | None, rule: Rule,
               extra_claims: DataFrame | None = None) -> DataFrame:
    """The rule's search: level and message words, not yet claimed.  Null components
    are kept.  The exact-text test is not applied here."""
    events = typed_events(event_docs)
    cond = rule.level_test(F.col("loglevel"))
    if rule.message_term is not None:
        cond = T.has_token(F.col("message"), rule.message_term) & cond
    hits = events.filter(cond)
    return unclaimed(hits, incident_docs, extra_claims)


def evidence(errorcode: Column, doc_id: Column) -> Column:
    return F.concat(F.lit("errorcode="), F.coalesce(errorcode, F.lit("")), F.lit(" id="), doc_id)


def confirm(hits: DataFrame, substring: str | None) -> DataFrame:
    """Keep hits whose message contains ``substring`` case-sensitively; add evidence."""
    kept = hits if substring is None else hits.filter(T.contains_text(F.col("message"),
                                                                      substring))
    return kept.withColumn("evidence", evidence(F.col("errorcode"), F.col("doc_id")))


def passing_events(event_docs: DataFrame, incident_docs: DataFrame | None, rule: Rule,
                   extra_claims: DataFrame | None = None) -> DataFrame:
    """Events that pass the whole rule: component, message text and words, level word,
    and no claim.  Cheap tests run before the tokenizer and before the claim join."""
    events = typed_events(event_docs).filter(rule.matches())
    return unclaimed(events, incident_docs, extra_claims)


def cap_hits(hits: DataFrame, k: int = 100, by: Sequence[str] = ("component",)) -> DataFrame:
    """The oldest ``k`` hits per group (event time, nulls last, then doc id); ``rank`` is
    1-based.  The literal bound lets Spark apply the limit before the shuffle."""
    w = Window.partitionBy(*by).orderBy(*oldest_first())
    return (hits.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def chunk_hits(hits: DataFrame, chunk_size: int, by: Sequence[str] = ("component",),
               partitions: int | None = None) -> DataFrame:
    """Number every hit of a group oldest first and cut the groups into chunks of
    ``chunk_size``: ``chunk`` 0 holds the first ones.  Keeps the hits' ids and times only.  Large groups are ranked in
    parallel (range partitioning), never in one task."""
    slim = hits.select(*by, "event_time", "doc_id")
    ranked = ordered_rank(slim, list(by), oldest_first(), out="rank", partitions=partitions)
    return ranked.withColumn("chunk", F.floor((F.col("rank") - 1) / chunk_size).cast("int"))


def group_hits(hits: DataFrame, by: Sequence[str] = ("component",)) -> DataFrame:
    """One row per group: sorted distinct ``event_ids``, ``n_events`` and the first and
    last event time."""
    return (hits.groupBy(*by)
            .agg(F.array_sort(F.collect_set("doc_id")).alias("event_ids"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time"))
            .withColumn("n_events", F.size("event_ids").cast("long")))


def rule_status(event_docs: DataFrame, incident_docs: DataFrame, rule: Rule) -> DataFrame:
    """Per watched component (every non-null component that logs): whether the rule
    fires, and how many events pass it before the cap."""
    watched = (event_docs.select("component").filter(F.col("component").isNotNull())
               .distinct())
    hits = (passing_events(event_docs, incident_docs, rule).groupBy("component")
            .agg(F.count(F.lit(1)).alias("hits")))
    out = watched.join(hits, "component", "left")
    return out.select(F.lit(rule.rule_id).alias("rule_id"), "component",
                      F.coalesce(F.col("hits") > 0, F.lit(False)).alias("fired"),
                      F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"))


def top_components(event_docs: DataFrame, incident_docs: DataFrame, rule: Rule,
                   n: int = 10) -> DataFrame:
    """The ``n`` components with most passing events (ties by smaller name)."""
    hits = (passing_events(event_docs, incident_docs, rule).groupBy("component")
            .agg(F.count(F.lit(1)).alias("hits")))
    top = hits.orderBy(F.col("hits").desc(), F.col("component").asc()).limit(n)
    w = Window.orderBy(F.col("hits").desc(), F.col("component").asc())
    return top.select(F.row_number().over(w).alias("rank"), "component", "hits")


def assign_rules(event_docs: DataFrame, incident_docs: DataFrame | None,
                 rules: Sequence[Rule]) -> DataFrame:
    """Each unclaimed event with the first rule (in the given order) it passes, and the
    rule's ``cap``."""
    assigned = first_rule(typed_events(event_docs), rules)
    return unclaimed(assigned.select("doc_id", "component", "event_time", "partofincident",
                                     "rule_id", "cap"), incident_docs)


def cap_per_rule(assigned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per (rule, component), the oldest ``cap`` events of the rule."""
    largest = max((r.cap for r in rules), default=0)
    w = Window.partitionBy("rule_id", "component").orderBy(*oldest_first())
    ranked = assigned.withColumn("rank", F.row_number().over(w))
    return ranked.filter((F.col("rank") <= largest) & (F.col("rank") <= F.col("cap")))


def rule_funnel(event_docs: DataFrame, incident_docs: DataFrame,
                rules: Sequence[Rule]) -> DataFrame:
    """Per rule on its own: events passing the level test, then the message tests,
    then the claim test, and the events the caps would keep."""
    table = event_docs.sparkSession.createDataFrame(
        [(r.rule_id, r.level_term.lower(), r.component) for r in rules],
        "rule_id string, level_term string, only_component string")
    events = event_docs.select("doc_id", "component", "loglevel", "message", "partofincident")
    levels = (events.filter(F.col("component").isNotNull()).groupBy("component", "loglevel")
              .agg(F.count(F.lit(1)).alias("n"))
              .select("component", "n", F.explode(F.array_distinct(T.tokens(F.col("loglevel"))))
                      .alias("level_term")))
    of_component = F.col("only_component").isNull() | (F.col("only_component") == F.col("component"))
    level_ok = (levels.join(F.broadcast(table), "level_term").filter(of_component)
                .groupBy("rule_id").agg(F.sum("n").alias("level_ok")))

    listed = listed_ids(incident_docs).withColumn("_listed", F.lit(True))
    free = F.col("_listed").isNull() & F.coalesce(F.col("partofincident") != "YES", F.lit(True))
    per_component = (matched_rules(events, rules).drop("message", "loglevel")
                     .join(listed, "doc_id", "left").groupBy("rule_id", "cap", "component")
                     .agg(F.count(F.lit(1)).alias("m"), F.count_if(free).alias("u")))
    later = per_component.groupBy("rule_id").agg(
        F.sum("m").alias("message_ok"), F.sum("u").alias("unclaimed"),
        F.sum(F.least(F.col("cap").cast("long"), F.col("u"))).alias("capped"),
        F.count_if(F.col("u") > 0).alias("components"))
    out = table.select("rule_id").join(level_ok, "rule_id", "left").join(later, "rule_id", "left")
    return out.select("rule_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("level_ok", "message_ok", "unclaimed", "capped",
                                             "components")])


def rule_backtest(event_docs: DataFrame, incident_docs: DataFrame,
                  rules: Sequence[Rule]) -> DataFrame:
    """Per rule on its own and UTC event day, over every stored event whatever its
    claim state: the events the rule matches (``hits``), the components they come
    from, the incidents a daily run would raise (``cap``-sized chunks per component),
    and, set against the stored incidents, the hits they already list and how many
    distinct stored incidents list them.  Days without hits are left out.

    Counts are combined per component and day first.  The count of holding incidents
    reads the matched events separately.
    """
    events = (typed_events(event_docs)
              .filter(F.col("component").isNotNull() & F.col("event_time").isNotNull())
              .select("doc_id", "component", "loglevel", "message",
                      utc_day(F.col("event_time")).alias("day")))
    # The stored incidents listing each event: a few per event at most.
    holders_of = (incident_claims(incident_docs).groupBy("doc_id")
                  .agg(F.collect_set("incident_id").alias("_holders")))
    marked = (matched_rules(events, rules).drop("loglevel", "message")
              .join(holders_of, "doc_id", "left"))
    per_component = marked.groupBy("rule_id", "cap", "component", "day").agg(
        F.count(F.lit(1)).alias("h"), F.count("_holders").alias("c"))
    per_day = per_component.groupBy("rule_id", "day").agg(
        F.sum("h").cast("long").alias("hits"),
        F.count(F.lit(1)).cast("long").alias("components"),
        F.sum(F.ceil(F.col("h") / F.col("cap"))).cast("long").alias("would_raise"),
        F.sum("c").cast("long").alias("claimed_hits"))
    holders = (marked.select("rule_id", "day", F.explode("_holders").alias("incident_id"))
               .groupBy("rule_id", "day")
               .agg(F.count_distinct("incident_id").cast("long").alias("stored_incidents")))
    out = per_day.join(holders, ["rule_id", "day"], "left")
    return out.select("rule_id", "day", "hits", "components", "would_raise", "claimed_hits",
                      F.coalesce("stored_incidents", F.lit(0)).cast("long")
                      .alias("stored_incidents"))
