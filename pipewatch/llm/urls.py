"""Allow and block rules for URLs as a sorted range join, in DataFrame functions only.

A host written backwards, with a dot at its end, starts with the key of every domain above it. So a
rule covers one interval of sorted keys, and intervals are nested or apart. Where one begins or
ends, the stack of active rules changes; in sorted order each URL takes the last stack before it and
then the longest rule in it whose path fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.sweeps import running

#: The verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits a host and all its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """From the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without a `://`."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def host_key(host: Column) -> Column:
    return F.concat(F.reverse(host), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row for each place in key order where the active rules change: place and stack, longest rule first.

    `rules` has verdict, host and path. A host's own rules and those of the domains above it are
    active from its key on; where its interval ends, its own rules leave the stack.
    """
    clean = rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("host"), "path").where("host <> '' and path is not null and verdict is not null").distinct()
    hosts = clean.select("host").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))).alias("domain"))
    active = above.join(clean.withColumnRenamed("host", "domain"), "domain")
    rule = F.struct((-F.length(F.concat("domain", "path"))).alias("order"), F.concat("domain", "path").alias("rule"), F.col("path"), F.col("verdict"))
    begins = active.groupBy("host").agg(F.sort_array(F.collect_list(rule)).alias("stack")).select(host_key(F.col("host")).alias("place"), "stack")
    inherited = F.when(F.col("domain") != F.col("host"), rule)
    ends = active.groupBy("host").agg(F.sort_array(F.collect_list(inherited)).alias("stack"))
    # "/" follows "." in byte order, so this is the first key behind all subdomains.
    return begins.unionAll(ends.select(F.concat(F.reverse("host"), F.lit("/")).alias("place"), "stack"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] | DataFrame, key: str = "page_id", url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per page: key, host, path, rule (host and path of the longest that fits, else null) and verdict.

    A null url, and one without `://`, has an empty host and path, which no rule fits. Of equal
    rules with different verdicts, `allow` wins. Rules without a host are passed over.
    """
    if not isinstance(rules, DataFrame):
        each = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in r._asdict().items())) for r in rules))
        rules = pages.sparkSession.range(1).select(F.inline(each))
    stacks = rule_stacks(rules)
    parsed = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows = parsed.select(host_key(F.col("host")).alias("place"), F.lit(1).alias("kind"), "*")
    marks = stacks.select("place", F.lit(0).alias("kind"), F.lit(None).cast(parsed.schema["key"].dataType).alias("key"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack")
    # The page key spreads a host with very many pages over several ranges.
    swept = running(
        rows.unionByName(marks, allowMissingColumns=True), ["place", "kind", "key"], inside=F.last("stack", ignorenulls=True),
        whole=F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("place"))), carry=F.last("_whole", ignorenulls=True),
        out="active", combine=F.coalesce("_inside", "_carry"), this_row=True,
    )
    fits = F.get(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return swept.where("kind = 1").withColumn("fits", fits).select("key", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", F.lit(default)).alias("verdict"))
