"""Judge urls by rules and by the reputation of the host that serves them.

Labelled page outcomes are few for most hosts. Each level therefore borrows
from the one above it: a host's bad-page rate is a beta-binomial posterior
whose prior is the posterior of its registered domain, whose prior is the
posterior of its suffix, whose prior is the rate of all labelled pages. The
strength of each prior is estimated from how far the rates below it scatter
(method of moments). A host is blocked when even the optimistic bound of its
posterior exceeds the tolerated rate. A prior weighs as much as two pages at
least, so a single bad page does not block a host on a good domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import stored

#: Second-level labels below which country suffixes register domains (``co.uk``).
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The text from the host's end to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_suffix(host: Column) -> Column:
    """The public suffix: the last label, or the last two such as ``co.uk``."""
    last = F.substring_index(host, ".", -1)
    second = F.substring_index(F.substring_index(host, ".", -2), ".", 1)
    shared = (F.length(last) == 2) & second.isin(*SHARED_SECOND_LEVELS) & (F.instr(host, ".") > 0)
    return F.when(shared, F.substring_index(host, ".", -2)).otherwise(last)


def registered_domain(host: Column) -> Column:
    """The suffix and the one label before it."""
    two_label_suffix = F.instr(host_suffix(host), ".") > 0
    return F.when(two_label_suffix, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``host/path`` rule that fits as ``struct(rule, verdict)``, else NULL.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _posteriors(children: DataFrame, parents: DataFrame, key: str, parent: str) -> DataFrame:
    """Shrink each child's counts towards its parent's rate.

    ``children`` holds ``key``, ``parent``, ``bad`` and ``seen``; ``parents``
    holds ``parent`` and its ``rate``. The prior strength is the same for all
    children: with between-child variance v of the rates around their parents'
    (after taking out the binomial part), strength = mean rate * (1 - rate) / v - 1.
    """
    joined = children.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    spread = F.col("prior") * (1 - F.col("prior"))
    moments = joined.agg(
        F.sum(F.pow(F.col("bad") - F.col("seen") * F.col("prior"), 2) - F.col("seen") * spread).alias("excess"),
        F.sum(F.col("seen") * (F.col("seen") - 1) * spread).alias("scale"),
    )
    correlation = F.least(F.greatest(F.coalesce(F.try_divide("excess", "scale"), F.lit(0.0)), F.lit(0.001)), F.lit(1 / 3))
    strength = moments.select(1 / correlation - 1).scalar()
    return (
        joined.withColumn("strength", strength)
        .withColumn("a", F.col("prior") * F.col("strength") + F.col("bad"))
        .withColumn("b", (1 - F.col("prior")) * F.col("strength") + F.col("seen") - F.col("bad"))
        .withColumn("rate", F.col("a") / (F.col("a") + F.col("b")))
        .select(key, parent, "bad", "seen", "a", "b", "rate")
    )


def host_reputation(outcomes: DataFrame, url: str = "url", bad: str = "bad") -> DataFrame:
    """One row per host with labelled pages: ``host``, ``bad``, ``seen``, ``a``, ``b``, ``rate``.

    ``bad`` is true or false, or NULL for a page without a label. Urls without
    a host take no part. The posterior of a host is Beta(a, b).
    """
    labelled = (
        outcomes.select(url_host(F.col(url)).alias("host"), F.col(bad).cast("int").alias("bad"))
        .filter(F.col("bad").isNotNull() & (F.col("host") != ""))
        .groupBy("host")
        .agg(F.sum("bad").alias("bad"), F.count("*").alias("seen"))
    )
    hosts = (
        stored(labelled, "hosts")
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", host_suffix(F.col("host")))
        .withColumn("all", F.lit(0))
    )
    counts = [F.sum("bad").alias("bad"), F.sum("seen").alias("seen")]
    domains = hosts.groupBy("domain", "suffix", "all").agg(*counts)
    suffixes = domains.groupBy("suffix", "all").agg(*counts)
    overall = suffixes.groupBy("all").agg(((F.sum("bad") + 0.5) / (F.sum("seen") + 1)).alias("rate"))
    suffix_rates = _posteriors(suffixes, overall, "suffix", "all")
    domain_rates = _posteriors(domains, suffix_rates, "domain", "suffix")
    return _posteriors(hosts, domain_rates, "host", "domain").drop("domain")


def judge_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    key: str = "page_id",
    url: str = "url",
    tolerated: float = 0.2,
    deviations: float = 2.0,
) -> DataFrame:
    """Every page as ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate``, ``bad_rate_low``.

    The longest fitting rule of ``rules``, pairs of ``allow`` or ``block`` and
    ``host/path``, decides. Else a page is blocked when its host's rate less
    ``deviations`` posterior standard deviations exceeds ``tolerated``. Hosts
    without labelled pages and urls without a host are allowed; their rates
    are NULL. Repeated pages are judged one by one.
    """
    total = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    bounds = reputation.select(
        F.col("host").alias("known_host"),
        F.col("rate").alias("bad_rate"),
        F.greatest(F.col("rate") - deviations * deviation, F.lit(0.0)).alias("bad_rate_low"),
    )
    judged = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.join(bounds, F.col("host") == F.col("known_host"), "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_rate_low") > tolerated, "block").otherwise("allow")
    return judged.select(
        key, "host", "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], by_host).alias("verdict"),
        "bad_rate", "bad_rate_low",
    )
