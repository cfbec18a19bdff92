"""Verdicts on URLs by rules, and by the labelled share of their path template.

Paths of a host form a tree. A segment value that few URLs share under the same parent is
variable and becomes a wildcard; sibling branches whose labels are statistically alike
merge. A template is rejected when enough of its labelled URLs are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidings.llm.frames import with_results
from tidings.operators.util import broadcast_if_small
from tidings.session import materialize

#: URLs that a segment value needs under its parent to be a branch of its own.
SUPPORT = 10
#: Standard errors by which the blocked shares of neighbouring branches differ if they stay apart.
APART = 2.0
#: Allowed URLs that every template starts with, and the blocked share from which it is rejected.
PRIOR = 5.0
IMPURE = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after ``://`` and the path up to the query; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; ``rules`` are (verdict, host and path prefix)."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own_verdict, text in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, rest = text.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, own_verdict).otherwise(verdict)
    return rule, verdict


def _merged_branches(branches: DataFrame) -> DataFrame:
    """A common name for sibling branches whose blocked shares are alike; columns host, parent, branch, merged.

    Siblings are lined up by their share; a gap of more than ``APART`` standard errors starts a new group.
    """
    n = F.col("blocked") + F.col("allowed")
    share = (F.col("blocked") + 1) / (n + 2)
    labelled = branches.filter(n > 0).select("host", "parent", "branch", share.alias("share"), (share * (1 - share) / (n + 2)).alias("variance"))
    in_line = W.partitionBy("host", "parent").orderBy("share", "branch")
    gap = F.col("share") - F.lag("share").over(in_line)
    error = F.sqrt(F.col("variance") + F.lag("variance").over(in_line))
    groups = labelled.withColumn("starts", F.when(gap > APART * error, 1).otherwise(0))
    groups = groups.withColumn("group", F.sum("starts").over(in_line))
    return groups.select("host", "parent", "branch", F.concat(F.lit("+"), F.col("group")).alias("merged"))


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (``host``, ``path`` and the counts ``n``, ``blocked``, ``allowed``) with each path's ``template``.

    In a template ``*`` stands for any value, and ``+0``, ``+1`` and so on for one of several merged branches.
    Paths are followed for as long as those that share a beginning differ, however deep that is.
    """
    counts = [F.sum(c).alias(c) for c in ("n", "blocked", "allowed")]
    own = ["host", "path", "n", "blocked", "allowed"]
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    rows, done = paths.select(*own, segments.alias("left"), F.lit("").alias("parent")), []
    while True:
        # Below a parent with few URLs all is variable; below one with a single path nothing is.
        sizes = rows.groupBy("host", "parent").agg(F.sum("n").alias("urls"), F.count("*").alias("paths"))
        rows = materialize(rows.join(sizes, ["host", "parent"]))
        rest = F.when(F.col("urls") < SUPPORT, F.transform("left", lambda x: F.lit("*"))).otherwise(F.col("left"))
        settled = (F.size("left") == 0) | (F.col("urls") < SUPPORT) | (F.col("paths") == 1)
        ends = F.concat("parent", F.array_join(F.transform(rest, lambda x: F.concat(F.lit("/"), x)), ""))
        done.append(rows.filter(settled).select(*own, ends.alias("template")))
        here = rows.filter(~settled).select(*own, "parent", F.get("left", F.lit(0)).alias("branch"), F.slice("left", F.lit(2), F.size("left")).alias("left"))
        if here.isEmpty():
            return reduce(DataFrame.unionAll, done)
        frequent = here.groupBy("host", "parent", "branch").agg(*counts).filter(F.col("n") >= SUPPORT)
        merged = _merged_branches(frequent)
        names = frequent.select("host", "parent", "branch").join(merged, ["host", "parent", "branch"], "left")
        names = names.select("host", "parent", "branch", F.coalesce("merged", "branch").alias("name"))
        name = F.concat(F.lit("/"), F.coalesce("name", F.lit("*")))
        rows = here.join(names, ["host", "parent", "branch"], "left").select(*own, F.concat("parent", name).alias("parent"), "left")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Allow or block every ``url`` of ``pages``.

    ``rules`` are (``allow`` or ``block``, host and path prefix such as ``example.com/en/``). A rule
    fits its host and all subdomains; the longest that fits decides. The URLs that rules decide are
    the labels by which the templates of all others are judged.
    Returns the columns of ``pages`` plus ``host``, ``path``, ``rule``, ``template`` (null where a rule
    decides) and ``verdict``, which replace columns of those names.

    A null URL, or one without ``://``, has an empty host and path. A template without labelled URLs
    is allowed. Repeated URLs count as often as they occur and get one verdict.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("by_rule", verdict)
    marks = [F.count_if(F.col("by_rule") == v).alias(c) for v, c in (("block", "blocked"), ("allow", "allowed"))]
    templates = materialize(path_templates(rows.groupBy("host", "path").agg(F.count("*").alias("n"), *marks)))
    impure = F.sum("blocked") / (F.sum("blocked") + F.sum("allowed") + PRIOR) >= IMPURE
    rejected = templates.groupBy("host", "template").agg(impure.alias("rejected")).filter("rejected")
    by_path = templates.select("host", "path", "template").join(broadcast_if_small(rejected), ["host", "template"], "left")
    judged = rows.join(by_path, ["host", "path"], "left")
    results = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule"),
        "template": F.when(F.col("rule").isNull(), F.col("template")),
        "verdict": F.coalesce("by_rule", F.when(F.col("rejected"), "block").otherwise("allow")),
    }
    return with_results(judged, "page", pages.columns, results)
