"""Allow and block rules for URLs, matched by a sort-merge sweep over canonical keys.

A rule names a host and a path prefix; it covers that host, all its subdomains, and every
path that starts with the prefix. A URL's canonical site keys are its host and each parent
domain, labels reversed (``com``, ``com.example``, ``com.example.www``). Under one site key a
path prefix is an interval of the sorted paths, and such intervals are nested or disjoint. A
sorted sweep over the interval ends therefore keeps a stack: after each end, the rule on top
is the last one opened at the current depth. URLs merged into that order take the top rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), path


def site_key(host: Column) -> Column:
    """The host's labels in reverse order: ``www.example.com`` becomes ``com.example.www``."""
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def rule_stack(rules: DataFrame) -> DataFrame:
    """Interval ends of all rules, each with the rule on top of the stack from there on.

    ``rules`` has host, path and verdict. Of rules with one host and path, a block wins.
    Returns (site, at, top); ``top`` is null where no rule is open.
    """
    rules = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    opened = F.encode("path", "UTF-8")
    rule = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                    F.concat("host", "path").alias("rule"), "verdict")
    # The byte FF sorts behind every path that starts with the prefix.
    ends = rules.select(site_key(F.col("host")).alias("site"), F.explode(F.array(
        F.struct(opened.alias("at"), F.lit(1).alias("step"), rule.alias("rule")),
        F.struct(F.concat(opened, F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step"), F.lit(None).alias("rule")),
    )).alias("end")).select("site", "end.*")
    order = Window.partitionBy("site").orderBy("at")
    at_depth = Window.partitionBy("site", "depth").orderBy("at")
    return (ends.withColumn("depth", F.sum("step").over(order))
            .withColumn("top", F.last("rule", ignorenulls=True).over(at_depth))
            .select("site", "at", "top"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by the longest rule that fits its URL.

    Returns page_id, host, path, rule (host and path of the rule, or null) and verdict (the
    rule's, else ``allow``). Length counts host and path together; of equally long rules the
    one with the longer host wins. Repeated rows stay repeated, null URLs have an empty host
    and path and fit no rule, an empty table gives an empty result, and further columns of
    ``pages`` are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    stack = rule_stack(rules)

    labels = F.reverse(F.split("host", r"\.", -1))
    # No rule fits a parent domain with more labels than the longest rule host has.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 1
    sites = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    # Addresses are dealt over as many sweeps as there are shuffle partitions, so that a site
    # with most of the pages fills them all; each sweep merges a copy of the rule ends.
    sweeps = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    addresses = (judged.select("host", "path").distinct()
                 .withColumn("sweep", F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)).cast("int"))
                 .withColumn("site", F.explode(sites))
                 .join(stack.select("site").distinct(), "site", "left_semi")
                 .select("site", "sweep", F.encode("path", "UTF-8").alias("at"), F.lit(1).alias("kind"),
                         F.lit(None).cast(stack.schema["top"].dataType).alias("top"), "host", "path"))
    ends = (stack.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
            .select("site", "sweep", "at", F.lit(0).alias("kind"), "top",
                    F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path")))
    order = Window.partitionBy("site", "sweep").orderBy("at", "kind")
    latest_end = F.last(F.when(F.col("kind") == 0, F.struct("top")), ignorenulls=True).over(order)
    best = (addresses.unionByName(ends).withColumn("now", latest_end).where("kind = 1")
            .groupBy("host", "path").agg(F.max("now.top").alias("best")))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
