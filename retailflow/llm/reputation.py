"""Filter urls by the reputation of their hosts, learnt from pages with a known outcome.

Few pages of a host are labelled, so its rate of bad pages is shrunk: the outcomes of all hosts give a prior
for each public suffix, those of a suffix one for each registered domain, and those of a domain one for each
host.  Each prior is a beta distribution whose strength follows from how far the rates of its members spread.
A host is blocked when even the lower bound of its posterior rate is above a threshold.

Everything is DataFrame code; pages meet only in sums per host, so a hot host costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, staged


class UrlRule(NamedTuple):
    """A curated verdict on a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Labels that, before a country's two letters, make a suffix under which domains are registered, as in co.uk.
SECOND_LABELS = ("ac", "co", "com", "edu", "firm", "gen", "go", "gob", "gouv", "gov", "gv", "ind", "info", "ltd", "me", "mil", "ne", "net", "nom", "or", "org", "plc", "sch", "web")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty for null or a text without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; the path
    from there to ``?``, ``#`` or the end.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The name of the longest rule that fits a host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.name)).otherwise(found)
    return found


def registered_domain(host: Column, second_labels: Sequence[str] = SECOND_LABELS) -> tuple[Column, Column]:
    """The registered domain and the public suffix of a host."""
    labels = F.split(host, r"\.")
    last_two = F.substring_index(host, ".", -2)
    in_country = F.length(F.substring_index(host, ".", -1)) == 2
    two = in_country & F.substring_index(last_two, ".", 1).isin(*second_labels) & (F.size(labels) > 2)
    return (
        F.when(two, F.substring_index(host, ".", -3)).otherwise(last_two),
        F.when(two, last_two).otherwise(F.substring_index(host, ".", -1)),
    )


def _shrink(members: DataFrame, parent: list[str], max_strength: float) -> DataFrame:
    """Posterior of each member's bad rate, with a beta prior from all members of the same parent.

    ``members`` has ``n`` labelled pages, ``bad`` of them bad, and ``prior``, the parent's own posterior mean
    (null at the top).  The prior's strength comes from the moments of the members' rates: the less they
    differ beyond chance, the more pages a member needs to leave the prior.
    """
    rate = F.col("bad") / F.col("n")
    some = F.col("n") > 0
    spread = members.groupBy(*parent).agg(
        F.sum("n").alias("_n"),
        F.sum("bad").alias("_bad"),
        F.sum(F.when(some, 1).otherwise(0)).alias("_m"),
        F.sum(F.when(some, F.col("n") * rate * rate)).alias("_squares"),
    )
    mean = F.when(F.col("_n") > 0, F.col("_bad") / F.col("_n")).otherwise(0.5)
    chance = mean * (1 - mean)
    between = F.col("_squares") / F.col("_n") - mean * mean - chance * F.col("_m") / F.col("_n")
    strength = F.when((F.col("_m") > 1) & (between > 0), chance / between - 1).otherwise(F.lit(max_strength))
    spread = spread.select(
        *parent, F.least(F.greatest(F.coalesce(strength, F.lit(1.0)), F.lit(1.0)), F.lit(max_strength)).alias("_strength"), mean.alias("_mean")
    )
    prior = F.coalesce("prior", "_mean")
    return members.join(spread, parent).withColumn("alpha", prior * F.col("_strength") + F.col("bad")).withColumn(
        "beta", (1 - prior) * F.col("_strength") + F.col("n") - F.col("bad")
    ).drop("_strength", "_mean", "prior")


def host_reputation(outcomes: DataFrame, max_strength: float = 50.0, z: float = 1.645, threshold: float = 0.8, second_labels: Sequence[str] = SECOND_LABELS) -> DataFrame:
    """Reputation per host: ``host, n, bad, bad_rate, bad_rate_low, blocked``.

    ``outcomes`` has a ``host`` and ``bad`` (1 bad, 0 good, null unknown) per page.  ``bad_rate`` is the
    posterior mean and ``bad_rate_low`` its lower bound at ``z`` standard deviations; a host without labelled
    pages has the rate of its domain, or else of its suffix, or of all pages.
    """
    domain, suffix = registered_domain(F.col("host"), second_labels)
    hosts = staged(
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix})
    )
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    level = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    everywhere = level.withColumns({"prior": F.lit(None).cast("double"), "web": F.lit("all")})
    suffixes = _shrink(everywhere, ["web"], max_strength)
    level = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = _shrink(level.join(suffixes.select("suffix", mean.alias("prior")), "suffix"), ["suffix"], max_strength)
    members = hosts.join(domains.select("suffix", "domain", mean.alias("prior")), ["suffix", "domain"])
    total = F.col("alpha") + F.col("beta")
    deviation = F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1)))
    return (
        _shrink(members, ["suffix", "domain"], max_strength)
        .withColumn("bad_rate", mean)
        .withColumn("bad_rate_low", F.greatest(F.lit(0.0), F.col("bad_rate") - z * deviation))
        .select("host", "n", "bad", "bad_rate", "bad_rate_low", (F.col("bad_rate_low") > threshold).alias("blocked"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url", **options) -> DataFrame:
    """A verdict per page: ``page_id, host, path, rule, verdict, bad_rate``.

    A page that a rule covers gets the rule's verdict.  Those pages are also the labelled outcomes from which
    the reputation of hosts is learnt; it decides on all other pages.  A page whose url is null or has no
    ``://`` belongs to the empty host.  Repeated rows count as often as they occur.
    """
    host, path = url_parts(F.col(url_col))
    blocked = [r.name for r in rules if r.verdict == "block"]
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    by_rule = F.col("rule").isin(*blocked)
    known = host_reputation(parts.select("host", by_rule.cast("int").alias("bad")), **options)
    known = broadcast_if_small(staged(known.select("host", "bad_rate", "blocked")))
    is_blocked = F.when(F.col("rule").isNotNull(), by_rule).otherwise(F.col("blocked"))
    return parts.join(known, "host", "left").select(
        "page_id", "host", "path", "rule", F.when(is_blocked, "block").otherwise("allow").alias("verdict"), "bad_rate"
    )
