"""URL filter: host and path rules first, then a tree of path templates.

Rules name a host, its subdomains included, and the start of a path. Where a
rule fits, the longest one decides, and the URL also counts as a labelled
example. Every other URL is judged by the template it belongs to:

1. Path segments that vary become wildcards: those with a digit at once, and
   at every place of the path those that are rare, or met once only, among the
   host's URLs with as many segments. Labels are summed per host and template.
2. The branches of a host (first segment of the template) whose labelled share
   of blocked URLs does not differ significantly from the rest of the host are
   merged with it, and so are those without labels.
3. A template is blocked when its share of blocked labels, smoothed towards
   its branch, and that towards its host, is high enough. On a host without any
   label, the same branch of all hosts decides.

URLs are counted per template before anything is shuffled, so a host with a
large part of all pages costs no more than its number of templates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs below ``host`` whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

# Segments kept literally need this share of the URLs at their place of the host.
LITERAL_SHARE = 0.02
# Weight of the wider group, in labelled URLs, when a share is smoothed.
PRIOR_WEIGHT = 10.0
# Share of blocked labels from which a template is blocked.
BLOCK_FROM = 0.8
# Two shares of blocked labels differ beyond this many standard errors.
DIFFERENT_FROM = 2.58


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Place in ``rules`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("int")
    for i, rule in sorted(enumerate(rules), key=lambda x: len(x[1].name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(i)).otherwise(found)
    return found


def rough_template(path: Column) -> Column:
    """The path with every segment that holds a digit as ``*``, its ending kept."""
    return F.regexp_replace(path, r"/[^/.0-9]*+[0-9][^/.]*+", "/*")


def generalise(urls: DataFrame) -> DataFrame:
    """``urls`` (host, rough template, ``n`` URLs and more) with ``template``, in
    which every segment that varies is ``*`` and its ending."""
    split = urls.withColumn("segments", F.split("rough", "/")).withColumn("places", F.size("segments"))
    seen = split.select("host", "places", "n", F.posexplode("segments").alias("place", "segment")).where("segment <> ''")
    seen = seen.groupBy("host", "places", "place", "segment").agg(F.sum("n").alias("n"))
    totals = seen.groupBy("host", "places", "place").agg(F.sum("n").alias("total"))
    common = seen.join(totals, ["host", "places", "place"]).where((F.col("n") > 1) & (F.col("n") >= LITERAL_SHARE * F.col("total")))
    literal = common.groupBy("host", "places").agg(F.collect_list(F.concat_ws("/", "place", "segment")).alias("literal"))

    def named(segment: Column, place: Column) -> Column:
        kept = (segment == "") | F.coalesce(F.array_contains("literal", F.concat_ws("/", place, segment)), F.lit(False))
        return F.when(kept, segment).otherwise(F.concat(F.lit("*"), F.regexp_extract(segment, r"\.[A-Za-z]+$", 0)))

    template = F.array_join(F.transform("segments", named), "/")
    return split.join(literal, ["host", "places"], "left").select(*urls.columns, template.alias("template"))


def _smoothed(blocked: Column | str, labelled: Column | str, towards: Column | str) -> Column:
    blocked, labelled, towards = (F.col(c) if isinstance(c, str) else c for c in (blocked, labelled, towards))
    return (blocked + PRIOR_WEIGHT * towards) / (labelled + PRIOR_WEIGHT)


def judge_templates(urls: DataFrame) -> DataFrame:
    """``urls``: host, template, ``labelled`` URLs and ``blocked`` ones of them. One
    row per host and template with ``blocked_share`` and ``reject``."""
    sums = lambda l, b: (F.sum(l).alias("l"), F.sum(b).alias("b"))
    leaves = urls.groupBy("host", "template").agg(*sums("labelled", "blocked")).withColumn("first", F.split_part("template", F.lit("/"), F.lit(2)))
    branches = leaves.groupBy("host", "first").agg(*sums("l", "b"))
    hosts = branches.groupBy("host").agg(F.sum("l").alias("host_l"), F.sum("b").alias("host_b"))
    same_branch = branches.groupBy("first").agg(*sums("l", "b")).select("first", _smoothed("b", "l", F.lit(0.5)).alias("same_branch"))
    overall = hosts.agg(*sums("host_l", "host_b")).select(_smoothed("b", "l", F.lit(0.5)).alias("overall"))

    other_l, other_b = F.col("host_l") - F.col("l"), F.col("host_b") - F.col("b")
    pooled = F.try_divide("host_b", "host_l")
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "l") + F.try_divide(F.lit(1), other_l)))
    differs = F.abs(F.try_divide("b", "l") - F.try_divide(other_b, other_l)) > DIFFERENT_FROM * error
    host_share = F.when(F.col("host_l") > 0, _smoothed("host_b", "host_l", "overall")).otherwise(F.col("same_branch"))
    # Without labels in the branch or outside it there is no difference to see.
    branch_share = F.when(differs, _smoothed("b", "l", host_share)).otherwise(host_share)
    branches = branches.join(hosts, "host").join(same_branch, "first").crossJoin(F.broadcast(overall))
    branches = branches.select("host", "first", branch_share.alias("branch_share"))

    share = _smoothed("b", "l", "branch_share")
    return leaves.join(branches, ["host", "first"]).select("host", "template", share.alias("blocked_share"), (share >= BLOCK_FROM).alias("reject"))


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: id, host, path, rule, verdict, template and blocked_share.

    ``rule`` is null where none fits; then the template decides. A null URL or
    one without ``://`` has empty host and path. Repeated rows are judged alike
    and each counts; further columns of ``pages`` are ignored.
    """
    url = F.col("url")
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.select("*", matched_rule(F.col("host"), F.col("path"), rules).alias("fit"), rough_template(F.col("path")).alias("rough"))

    verdicts, names = (F.array(*[F.lit(x) for x in xs]) for xs in ([r.verdict for r in rules], [r.name for r in rules]))
    by_rule = F.when(F.col("fit").isNotNull(), F.get(verdicts, "fit"))
    counted = parts.groupBy("host", "rough").agg(
        F.count("*").alias("n"), F.count("fit").alias("labelled"), F.count_if(by_rule == "block").alias("blocked")
    )
    templates = generalise(counted)
    leaves = templates.select("host", "rough", "template").join(judge_templates(templates), ["host", "template"])
    judged = parts.join(leaves, ["host", "rough"], "left")
    verdict = F.coalesce(by_rule, F.when(F.col("reject"), "block").otherwise("allow"))
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.get(names, "fit").alias("rule"), verdict.alias("verdict"), "template", "blocked_share"
    )
