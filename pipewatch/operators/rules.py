"""Detection rules.

A rule says which stored events signal an incident: the level must hold a word,
the message may have to hold a word and a case-sensitive text, the event may be
limited to one component, and it must not be claimed yet.  ``cap`` bounds the
events one incident holds; ``effect`` and ``cause`` are written to the incident.
Rules live in the ``detection_rules`` table; :data:`STORAGE_RULE` is the default
rule for HDFS write errors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.functions import text as T


@dataclass(frozen=True)
class Rule:
    rule_id: str
    level_term: str
    message_term: str | None = None
    substring: str | None = None
    component: str | None = None
    cap: int = 100
    effect: str = "reduction of quality"
    cause: str = "unknown"
    priority: int = 0

    def level_test(self, loglevel: Column) -> Column:
        return T.has_token(loglevel, self.level_term)

    def message_test(self, message: Column) -> Column:
        """Substring first (cheap), then the word token."""
        test = F.lit(True)
        if self.substring is not None:
            test = test & T.contains_text(message, self.substring)
        if self.message_term is not None:
            test = test & T.has_token(message, self.message_term)
        return test

    def component_test(self, component: Column) -> Column:
        test = component.isNotNull()
        if self.component is not None:
            test = test & F.coalesce(component == self.component, F.lit(False))
        return test

    def matches(self, events_cols: dict[str, Column] | None = None) -> Column:
        """Level, message and component tests (claims are tested by a join)."""
        c = events_cols or {}
        level = c.get("loglevel", F.col("loglevel"))
        message = c.get("message", F.col("message"))
        component = c.get("component", F.col("component"))
        return (self.component_test(component) & self.message_test(message)
                & self.level_test(level))


# The storage rule: error level, the word 'hdfs' and the exact text 'HDFS', 100 events.
STORAGE_RULE = Rule(rule_id="hdfs-write-error", level_term="error", message_term="hdfs",
                    substring="HDFS", component=None, cap=100,
                    effect="reduction of quality", cause="unknown", priority=10)


def load_rules(detection_rules: DataFrame) -> list[Rule]:
    """All rules of the table, ordered by priority then rule id.

    Rules are configuration: the table is small and bounded, and it is read on the
    driver to build the predicates.
    """
    rows = detection_rules.orderBy("priority", "rule_id").collect()
    return [Rule(rule_id=r["rule_id"], level_term=r["level_term"],
                 message_term=r["message_term"], substring=r["substring"],
                 component=r["component"], cap=int(r["cap"]), effect=r["effect"],
                 cause=r["cause"], priority=int(r["priority"])) for r in rows]


def find_rule(rules: Sequence[Rule], rule_id: str, default: Rule | None = None) -> Rule:
    for r in rules:
        if r.rule_id == rule_id:
            return r
    if default is not None:
        return default
    raise KeyError(rule_id)


def rules_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """What the rules write to incidents, as a small DataFrame: rule_id, effect and cause."""
    return spark.createDataFrame([(r.rule_id, r.effect, r.cause) for r in rules],
                                 "rule_id string, effect string, cause string")


_RULES = ("array<struct<rule_id:string,cap:int,level_term:string,message_term:string,"
          "substring:string,only_component:string>>")


def passed_rules(rules: Sequence[Rule]) -> Column:
    """The rules that an event passes, in the given order, as (rule_id, cap, ...); claims are
    not tested.  Null for no component.

    The event's words are found once, and only those that some rule asks for are kept, so
    many rules cost one scan.  No row is copied for its words or shuffled.
    """
    table = F.from_json(F.lit(json.dumps([
        {"rule_id": r.rule_id, "cap": r.cap, "level_term": r.level_term.lower(),
         "message_term": r.message_term and r.message_term.lower(), "substring": r.substring,
         "only_component": r.component} for r in rules])), _RULES)
    asked = F.array(*(F.lit(t) for t in sorted({r.message_term.lower() for r in rules if r.message_term})))
    words = F.array_intersect(T.tokens(F.col("message")), asked.cast("array<string>"))
    event = F.struct(T.tokens(F.col("loglevel")).alias("levels"), words.alias("words"), "component", "message")

    def passes(e: Column, r: Column) -> Column:
        return F.coalesce(
            F.array_contains(e["levels"], r["level_term"])
            & (r["only_component"].isNull() | (r["only_component"] == e["component"]))
            & (r["message_term"].isNull() | F.array_contains(e["words"], r["message_term"]))
            & (r["substring"].isNull() | F.contains(e["message"], r["substring"])), F.lit(False))

    # The outer function has one element: it holds the event's words while the rules are tried.
    found = F.transform(F.array(event), lambda e: F.filter(table, lambda r: passes(e, r)))[0]
    return F.when(F.col("component").isNotNull(), found)


def _with_level(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Events whose level holds a word that some rule asks for."""
    levels = F.array(*(F.lit(x) for x in sorted({r.level_term.lower() for r in rules})))
    return events.filter(F.col("component").isNotNull()
                         & F.arrays_overlap(T.tokens(F.col("loglevel")), levels.cast("array<string>")))


def matched_rules(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each event once for every rule it passes, with the rule's ``rule_id`` and ``cap``."""
    return (_with_level(events, rules).withColumn("_rule", F.explode(passed_rules(rules)))
            .select(*events.columns, "_rule.rule_id", "_rule.cap"))


def first_rule(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each event that passes a rule, with the ``rule_id`` and ``cap`` of the first one."""
    return (_with_level(events, rules).withColumn("_rule", F.get(passed_rules(rules), F.lit(0)))
            .filter(F.col("_rule").isNotNull()).select(*events.columns, "_rule.rule_id", "_rule.cap"))
