"""Judge URLs by host rules and by a tree of path templates per host."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualiscope.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPLIT = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _SPLIT, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _SPLIT, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The name of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.name)).otherwise(found)
    return found


def path_templates(pages: DataFrame, *, levels: int = 4, least_pages: int = 20, distinct: float = 3.0) -> DataFrame:
    """Learn each host's path templates from pages with ``host``, ``path`` and ``blocked``.

    ``blocked`` is true or false where a page is labelled, null elsewhere.  Runs
    of digits are wildcards from the start.  Then, level by level from the root,
    a segment stays as it is only if it has ``least_pages`` pages and its share
    of blocked or of allowed pages differs from its siblings' by more than
    ``distinct`` standard errors.  All other branches merge into one wildcard,
    ``*`` for those with labelled pages and ``?`` for those without, as labels say
    nothing about branches they don't occur in.  Segments below the last level
    merge too.

    Returns one row per host and ``shape`` (a path with its digits as wildcards)
    with its ``template`` and the template's counts ``blocked`` and ``allowed``.
    """
    shape = F.regexp_replace("path", "[0-9]+", "*").alias("shape")
    tree = pages.groupBy("host", shape).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed")
    )
    counts = ("pages", "blocked", "allowed")
    tree = stored(tree.withColumn("template", F.lit("")), "url-templates")
    for level in range(2, levels + 2):
        # The path begins with a slash, so its first segment is the second part.
        branch = F.get(F.split("shape", "/"), F.lit(level - 1)).alias("branch")
        tree = tree.select("*", branch)
        branches = tree.groupBy("host", "template", "branch").agg(*[F.sum(c).alias(c) for c in counts])
        siblings = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
        branches = branches.join(siblings, ["host", "template"])

        def stands_out(kind: str) -> Column:
            share = F.col(f"all_{kind}") / F.col("all_pages")
            error = F.sqrt(F.col("pages") * share * (1 - share))
            return F.abs(F.col(kind) - F.col("pages") * share) > distinct * error

        own = (F.col("pages") >= least_pages) & (stands_out("blocked") | stands_out("allowed"))
        merged = F.when(F.col("blocked") + F.col("allowed") > 0, "*").otherwise("?")
        named = branches.select("host", "template", "branch", F.when(own, F.col("branch")).otherwise(merged).alias("name"))
        # A path that has ended has no branch here and keeps its template.
        longer = F.concat("template", F.coalesce(F.concat(F.lit("/"), "name"), F.lit("")))
        tree = tree.join(named, ["host", "template", "branch"], "left").select("host", "shape", *counts, longer.alias("template"))
        tree = stored(tree, "url-templates")
    totals = tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    return tree.select("host", "shape", "template").join(totals, ["host", "template"])


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    *,
    url_col: str = "url",
    purity: float = 0.8,
    prior: float = 5.0,
    **options,
) -> DataFrame:
    """Allow or block every URL.

    The longest fitting rule decides.  Where none fits, the URL's path template
    does: pages that a rule blocks are the bad examples, those that a rule
    allows the good ones, and a template is blocked if the bad ones' share of
    both reaches ``purity``.  The share is smoothed by ``prior`` made-up pages, half of them blocked, so a template
    with little evidence is allowed.

    Adds ``host``, ``path``, ``rule`` (null if none fits), ``template`` and
    ``verdict`` to all other columns; columns of these names are replaced.  A
    null URL and one without ``://`` have an empty host and path and are allowed.
    """
    names = ("host", "path", "rule", "template", "verdict")
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in names]).alias("page")
    url = F.col(url_col).cast("string")
    parts = pages.select(kept, host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [r.name for r in rules if r.block]
    parts = parts.withColumn("blocked", F.col("rule").isin(*blocking) if blocking else F.when(F.col("rule").isNotNull(), F.lit(False)))

    learned = path_templates(parts.select("host", "path", "blocked"), **options)
    share = (F.col("blocked") + prior / 2) / (F.col("blocked") + F.col("allowed") + prior)
    learned = learned.select("host", "shape", "template", (share >= purity).alias("impure"))
    judged = parts.withColumn("shape", F.regexp_replace("path", "[0-9]+", "*")).join(learned, ["host", "shape"], "left")
    verdict = F.when(F.coalesce("blocked", F.when(F.col("host") == "", False), "impure"), "block").otherwise("allow")
    return judged.select("page.*", "host", "path", "rule", "template", verdict.alias("verdict"))
