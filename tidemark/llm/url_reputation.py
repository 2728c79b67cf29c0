"""URL filtering by explicit rules and an empirical-Bayes reputation of hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """Host of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL: after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct ``rule, verdict`` of the longest fitting ``(verdict, host, path)`` rule, else NULL.

    A rule fits its host and all subdomains when the path starts with its path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _prior_strength(counts: DataFrame, parent: DataFrame, key: str) -> float:
    """How many observations the parent's rate is worth, by the method of moments."""
    spread = F.pow(F.col("good") / F.col("seen") - F.col("rate"), 2)
    got = counts.join(parent, key).agg(
        F.sum(F.col("seen") * spread).alias("between"), F.sum(F.col("rate") * (1 - F.col("rate"))).alias("noise"),
        F.sum(F.col("seen") * F.col("rate") * (1 - F.col("rate"))).alias("total")).first()
    if not got["total"]:
        return 1.0
    share = min(0.99, max(0.001, (got["between"] - got["noise"]) / max(got["total"] - got["noise"], 1e-9)))
    return 1 / share - 1


def host_reputation(outcomes: DataFrame, host_col: str = "host", good_col: str = "good") -> DataFrame:
    """``host, seen, alpha, beta``: a beta posterior of each host's share of good pages.

    ``outcomes`` has one row per page with a host and 1 (good), 0 (bad) or
    NULL (not labelled).  The overall rate is the prior of each address
    suffix, a suffix's posterior that of its registered domains (the last two
    labels), and a domain's that of its hosts.  Each prior's strength is fitted
    from how much the level's rates differ beyond chance.
    """
    hosts = outcomes.groupBy(F.col(host_col).alias("host")).agg(
        F.count(good_col).alias("seen"), F.coalesce(F.sum(F.col(good_col).cast("long")), F.lit(0)).alias("good"))
    hosts = materialize(hosts.withColumns({
        "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}), "host-counts")
    total = hosts.agg(F.sum("seen"), F.sum("good")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    parent, above = None, None
    for level in LEVELS:
        keys = [level] if above is None else [level, above]
        counts = hosts.groupBy(*keys).agg(F.sum("seen").alias("seen"), F.sum("good").alias("good"))
        if above is None:
            parent = counts.select(level).withColumn("rate", F.lit(overall))
            above = level
        strength = _prior_strength(counts.filter("seen > 0"), parent, above)
        posterior = counts.join(parent, above).select(
            level, "seen", (F.col("good") + F.col("rate") * strength).alias("alpha"),
            (F.col("seen") - F.col("good") + (1 - F.col("rate")) * strength).alias("beta"))
        parent = posterior.select(level, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("rate"))
        above = level
    return posterior


def lower_bound(alpha: Column, beta: Column, deviations: float) -> Column:
    """Posterior mean less so many standard deviations, not below 0."""
    total = alpha + beta
    return F.greatest(F.lit(0.0), alpha / total - deviations * F.sqrt(alpha * beta / (total * total * (total + 1))))


def judge_urls(pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = (), min_good: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """``id, host, path, rule, verdict, good_rate, bound`` for every page.

    A fitting rule decides; otherwise a page is allowed when the lower
    posterior bound of its host's share of good pages reaches ``min_good``.
    ``outcomes`` holds ``id, good`` (0 or 1) for labelled pages.  NULL and
    malformed URLs have the empty host, which is judged like any other.
    """
    known = outcomes.select(F.col("id").alias("_id"), F.col("good").cast("int").alias("good")).dropna().groupBy("_id").agg(
        F.min("good").alias("good"))
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labelled = rows.join(known, rows["id"] == known["_id"], "left").select("host", "good")
    reputation = host_reputation(labelled).select("host", "alpha", "beta")
    judged = rows.join(reputation, "host").withColumns({
        "ruled": match_rule(F.col("host"), F.col("path"), rules),
        "bound": lower_bound(F.col("alpha"), F.col("beta"), deviations)})
    return judged.select(
        "id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(F.col("bound") >= min_good, "allow").otherwise("block")).alias("verdict"),
        (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("good_rate"), "bound")
