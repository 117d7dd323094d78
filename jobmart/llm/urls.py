"""Which pages to keep by their addresses alone: given rules, and templates learnt from them.

Pages that a rule judges are labelled examples. The paths of each host form a tree of
templates, built from the root down: a segment that is one of many, or whose branch is
judged as its siblings are, becomes a wildcard. An unjudged page is blocked when enough
judged pages share its template and nearly all of them are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.components import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = 8  # what follows so many segments of a path counts as one more
MANY = 20  # among so many siblings, rare segments are variable
RARE = 0.02  # of the pages below a node
SURE = 1.96  # standard errors that set a branch apart from its siblings
PURE = 0.8  # share of blocked pages, smoothed, from which a template is blocked


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of the rules that fit, as a struct with rule and verdict; null if none does."""
    known = F.array(*[
        F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(len(r.host)).alias("host_length"), F.lit(r.host + r.path).alias("rule"),
                 F.lit(r.verdict).alias("verdict"), F.lit(r.host).alias("host"), F.lit(r.path).alias("path"))
        for r in rules
    ])
    fits = F.filter(known, lambda r: ((host == r.host) | F.endswith(host, F.concat(F.lit("."), r.host))) & F.startswith(path, r.path))
    return F.array_max(fits)


def path_shape(path: Column) -> Column:
    """A path's segments with runs of digits as ``9``; those beyond ``LEVELS`` are one."""
    parts = F.split(F.regexp_replace(path, "[0-9]+", "9"), "/")
    tail = F.array(F.array_join(F.slice(parts, LEVELS + 2, F.greatest(F.size(parts), F.lit(1))), "/"))
    return F.when(F.size(parts) > LEVELS + 1, F.concat(F.slice(parts, 1, LEVELS + 1), tail)).otherwise(parts)


def templates(judged: DataFrame) -> DataFrame:
    """Each host's path shapes with their template, its labelled and its blocked pages.

    ``judged`` has host, shape and verdict, null where no rule fits. Pages are counted by host
    and shape first, so each step down the trees works on those counts, and a host with very
    many pages is no larger than its variety of paths. Each step is stored, so a lost executor
    repeats one.
    """
    labelled, blocked = F.count("verdict"), F.count_if(F.col("verdict") == "block")
    nodes = stored(judged.groupBy("host", "shape").agg(F.count("*").alias("pages"), labelled.alias("labelled"), blocked.alias("blocked")).withColumn("template", F.lit("")))
    depth = nodes.agg(F.max(F.size("shape"))).first()[0] or 0
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    for level in range(1, depth):  # the first segment is what precedes the leading slash
        here = nodes.withColumn("segment", F.get("shape", F.lit(level)))
        branches = here.where("segment is not null").groupBy("host", "template", "segment").agg(*sums)
        all_below = branches.groupBy("host", "template").agg(F.count("*").alias("siblings"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")])
        others, share = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") / F.col("all_labelled")
        error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
        apart = F.abs(F.col("blocked") / F.col("labelled") - (F.col("all_blocked") - F.col("blocked")) / others)
        rare = (F.col("siblings") >= MANY) & (F.col("pages") < RARE * F.col("all_pages"))
        alike = F.when((F.col("labelled") > 0) & (others > 0), apart <= SURE * error).otherwise(False)
        variable = branches.join(all_below, ["host", "template"]).where(rare | alike).select("host", "template", "segment", F.lit("*").alias("wildcard"))
        step = F.concat("template", F.lit("/"), F.coalesce("wildcard", "segment"))
        nodes = stored(here.join(variable, ["host", "template", "segment"], "left").withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(step)).select(*nodes.columns))
    total = nodes.groupBy("host", "template").agg(*sums[1:])
    return nodes.select("host", "shape", "template").join(total, ["host", "template"])


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every page's verdict: page_id, host, path, rule, verdict, template, purity.

    ``pages`` needs page_id and url; other columns are ignored, and repeated rows are judged
    alike. The longest fitting rule decides, of equally long ones that with the longer host.
    Without one, the page is blocked if the smoothed share of blocked pages among those that
    rules judge and that share its host and template, (blocked + 1) / (labelled + 2), is at
    least ``PURE``. Only blocked templates are shown, with that share as purity; rules leave
    both null. A url that is null or has no ``://`` has an empty host and path and is allowed,
    as are pages of hosts that no rule touches. An empty table gives an empty result.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select("page_id", "host", "path", "found.rule", "found.verdict", path_shape(F.col("path")).alias("shape"))
    purity = (F.col("blocked") + 1) / (F.col("labelled") + 2)
    rejected = templates(judged).withColumn("purity", purity).where(F.col("purity") >= PURE).select("host", "shape", "template", "purity")
    open_shape = F.when(F.col("rule").isNull(), F.col("shape"))  # rules need no template
    found = judged.withColumn("shape", open_shape).join(rejected, ["host", "shape"], "left")
    verdict = F.coalesce("verdict", F.when(F.col("template").isNotNull(), "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
