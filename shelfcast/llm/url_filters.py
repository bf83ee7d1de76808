"""URL filter lists applied as they stood when each page was fetched.

A list is a log of dated entries that switch a rule on or off. Entries become intervals of
validity, and every capture is joined with the rules that cover its host or path and were active
at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rule_intervals(entries: DataFrame) -> DataFrame:
    """Intervals ``(rule, action, valid_from, valid_to)`` from entries ``(rule, action, listed_at)``.

    ``rule`` is a domain, which covers its subdomains, or a domain and leading path segments.
    ``action`` is "block", "allow" or, to end what was in force, "remove". An entry holds until
    the next one of its rule; of several at one time the first by name holds. Entries with a null
    are skipped, repeated ones count once.
    """
    known = (entries.select(F.rtrim(F.lower("rule"), F.lit("/")).alias("rule"), "action", "listed_at")
             .where("rule is not null and action is not null and listed_at is not null")
             .groupBy("rule", "listed_at").agg(F.min("action").alias("action")))
    follows = F.lead("listed_at").over(Window.partitionBy("rule").orderBy("listed_at"))
    return (known.select("rule", "action", F.col("listed_at").alias("valid_from"), follows.alias("valid_to"))
            .where(F.col("action") != "remove"))


#: Scheme, user, host and path. Crawled URLs hold spaces, "|", "{", underscores and letters of all
#: scripts, which strict parsers reject. Browsers read a backslash as a slash.
URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2}(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^/\\?#:]*)[^/\\?#]*([^?#]*)"


def covering_rules(url: Column, depth: int) -> Column:
    """All rules that would cover a URL: its host and parent domains, and its host with up to
    ``depth`` leading path segments. Null without a host."""
    host = F.nullif(F.regexp_replace(F.lower(F.trim(F.regexp_extract(url, URL, 1))), r"\.$", ""), F.lit(""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    segments = F.filter(F.split(F.lower(F.translate(F.regexp_extract(url, URL, 2), "\\", "/")), "/", depth + 2), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(1), F.least(F.size(segments), F.lit(depth))),
                        lambda k: F.concat_ws("/", host, F.slice(segments, F.lit(1), k)))
    return F.when(host.isNotNull(), F.array_union(domains, F.when((F.size(segments) > 0) & F.lit(depth > 0), paths).otherwise(F.array().cast("array<string>"))))


def filter_urls(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Judge every capture (``page_id``, ``url``, ``fetched_at``) by the rules in force at its time.

    Returns one row per distinct capture: ``page_id``, ``url``, ``fetched_at``, ``blocked``, and
    ``rule``, the longest active rule that covers it, which decides. Captures without such a rule,
    a readable host or a fetch time are not blocked. Empty tables give an empty result, or no
    blocks; further columns are ignored.
    """
    rules = rule_intervals(entries)
    depth = rules.agg(F.max(F.size(F.split("rule", "/")) - 1)).first()[0] or 0
    seen = captures.select(F.col(id_col).alias("page_id"), "url", "fetched_at")
    # Captures of one page and time meet a rule once, however often the log repeats them.
    keyed = seen.distinct().withColumn("rule", F.explode_outer(covering_rules(F.col("url"), depth)))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = keyed.alias("k").join(rules.alias("r"), (F.col("k.rule") == F.col("r.rule")) & active, "left").select(
        "page_id", "url", "fetched_at", "action", F.col("r.rule").alias("rule"))
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "action"))).alias("best")
    return hits.groupBy("page_id", "url", "fetched_at").agg(best).select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"), F.col("best.rule").alias("rule"))
