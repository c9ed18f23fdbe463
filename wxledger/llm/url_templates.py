"""URL verdicts from rules and, where no rule fits, from labelled path templates.

The paths of each host form a tree.  Segments that vary (numbers, slugs) become
wildcards, so that labels of a few pages speak for all pages with the same template.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.common import stored
from wxledger.session import read_table


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


DEFAULT_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (in lower case) and path; both are empty for a url without '://'."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})


def _longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the row, as a struct; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits & F.col("path").startswith(rule.path), value).otherwise(found)
    return found


def _wildcard(segment: Column) -> Column:
    return F.concat(F.lit("*"), F.regexp_extract(segment, r"\.[a-z]{2,5}$", 0))


def path_templates(paths: DataFrame, min_pages: int = 5) -> DataFrame:
    """Give each path its template; ``paths`` has host, path and n (its pages).

    Level by level, a segment stays as it is when at least ``min_pages`` pages of its
    branch have it.  Any other becomes a wildcard that keeps the file ending.  Adds
    template and parent (the template without its last segment).
    """
    branch = ["host", "template"]
    tree = paths.withColumns({"rest": F.split(F.regexp_replace("path", "^/", ""), "/"), "template": F.lit("")})
    done = []
    while True:
        tree = tree.withColumn("segment", F.get("rest", F.lit(0)))
        usual = tree.groupBy(*branch, "segment").agg(F.sum("n").alias("pages")).filter(F.col("pages") >= min_pages)
        kept = F.when(F.col("pages").isNotNull(), F.col("segment")).otherwise(_wildcard(F.col("segment")))
        step = tree.join(usual, [*branch, "segment"], "left").select(
            *paths.columns,
            F.slice("rest", F.lit(2), F.size("rest")).alias("rest"),
            F.concat("template", F.lit("/"), kept).alias("template"),
        )
        step = stored(step, "path_tree")
        deeper = step.filter(F.size("rest") > 0)
        large = deeper.groupBy(*branch).agg(F.sum("n").alias("pages")).filter(F.col("pages") >= min_pages)
        large = stored(large.select(*branch), "path_branches")
        # In a branch with too few pages, no segment can stay.
        wild = F.array_join(F.transform("rest", lambda s: F.concat(F.lit("/"), _wildcard(s))), "")
        small = deeper.join(large, branch, "left_anti").withColumn("template", F.concat("template", wild))
        done += [step.filter(F.size("rest") == 0), small.select(*step.columns)]
        if large.isEmpty():
            break
        tree = deeper.join(large, branch, "left_semi")
    return reduce(DataFrame.unionByName, done).drop("rest").withColumn(
        "parent", F.regexp_replace("template", "/[^/]*$", "")
    )


def template_verdicts(templates: DataFrame, max_bad: float = 0.5, prior: float = 10.0, z: float = 1.96) -> DataFrame:
    """Judge each template from its labels; ``templates`` has labelled and bad page counts.

    Sibling templates whose share of bad pages doesn't differ from that of all siblings
    together (two standard errors by default) are merged: they share their labels.  The
    share is then smoothed with ``prior`` pages of the share of the branch above, and so
    on up to the host's, itself smoothed with the share of all hosts.  So labels in some
    sections speak for like sections without any.  A branch with the same labels as the
    one below it counts once.  Above ``max_bad`` the template is blocked.

    Returns host, template, bad_share and verdict.
    """
    counts = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    leaves = templates.groupBy("host", "parent", "template").agg(*counts)
    siblings = leaves.groupBy("host", "parent").agg(
        F.sum("labelled").alias("near_labelled"), F.sum("bad").alias("near_bad")
    )
    joined = leaves.join(siblings, ["host", "parent"])
    share = F.try_divide("near_bad", "near_labelled")
    error = F.sqrt(share * (1 - share) * F.col("labelled"))
    differs = F.coalesce(F.abs(F.col("bad") - share * F.col("labelled")) > z * error, F.lit(False))
    joined = stored(joined.withColumn("branch", F.when(differs, F.col("template")).otherwise(F.lit(""))), "url_branches")
    branches = joined.groupBy("host", "parent", "branch").agg(
        F.sum("labelled").alias("branch_labelled"), F.sum("bad").alias("branch_bad")
    )
    overall = joined.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("labelled")), F.lit(0.0))).first()[0]
    parts = F.split("parent", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    parents = branches.groupBy("host", "parent").agg(
        F.sum("branch_labelled").alias("labelled"), F.sum("branch_bad").alias("bad")
    )
    lines = stored(parents.withColumn("node", F.explode(above)), "url_nodes")
    nodes = lines.groupBy("host", "node").agg(F.struct(*counts).alias("counts"))
    chains = lines.join(nodes, ["host", "node"]).groupBy("host", "parent").agg(F.collect_set("counts").alias("chain"))
    own = F.struct(F.col("branch_labelled").alias("labelled"), F.col("branch_bad").alias("bad"))
    # A branch has no more labels than the one above it, so this order leads down from the host.
    chain = F.sort_array(F.array_union("chain", F.array(own)), asc=False)
    bad_share = F.aggregate(
        chain, F.lit(float(overall)), lambda share, c: (c["bad"] + prior * share) / (c["labelled"] + prior)
    )
    shares = branches.join(chains, ["host", "parent"]).select("host", "parent", "branch", bad_share.alias("bad_share"))
    return (
        joined.join(shares, ["host", "parent", "branch"])
        .select("host", "template", "bad_share")
        .withColumn("verdict", F.when(F.col("bad_share") > max_bad, "block").otherwise("allow"))
    )


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Judge the url of each page; ``labels`` has page_id and bad (boolean) for some pages.

    Returns page_id, host, path, rule (the longest that fits, else null), verdict (allow
    or block: the rule's, else that of the path's template), template and bad_share.

    A null url, or one without '://', has an empty host and path, which form a template
    of their own.  Repeated pages are judged one by one; a page with several labels is
    bad if one of them says so.
    """
    pages = _with_host_and_path(pages.select("page_id", "url")).drop("url")
    labels = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    paths = (
        pages.join(labels, "page_id", "left")
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("n"),
            F.count("bad").alias("labelled"),
            F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"),
        )
    )
    templates = stored(path_templates(paths), "url_templates")
    verdicts = template_verdicts(templates).withColumnRenamed("verdict", "own")
    by_path = templates.select("host", "path", "template").join(verdicts, ["host", "template"])
    return (
        pages.withColumn("found", _longest_rule(rules))
        .join(by_path, ["host", "path"])
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", "own").alias("verdict"),
            "template",
            "bad_share",
        )
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the urls of the pages table.

    A page is labelled by the document with the same id: bad if toxic or of low quality.
    """
    labels = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    return judge_urls(read_table(spark, tables_dir, "pages"), labels)
