"""Filter URLs by rules and, beyond them, by the reputation of their host.

Pages that no rule covers are judged by their host.  Labelled pages tell how
often a host's pages turned out to be good.  A host's rate of good pages has
a beta prior centred on the rate of its registered domain, whose prior is
centred on its suffix, and that on all pages.  How strongly a level pulls
comes from the data: the less the members of a level differ beyond chance, the
stronger the prior.  A host is blocked only if even the upper bound of its
posterior rate is too low, so an unknown host of a mixed suffix stays, and so
does every host of a suffix without labelled pages.

All work is DataFrame expressions; pages are summed per host before any
shuffle, and only four numbers per level reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators import broadcast_if_small, cut_lineage

# (host, path, verdict): a rule covers its host and all subdomains, on paths that start with its own.
Rule = tuple[str, str, str]

# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn")

# Words in a URL that tell of pages nobody wants to read.
UNWANTED = ("casino", "bets", "betting", "poker", "pills", "viagra", "porn", "adult", "xxx", "spam", "ads")

# What of a page isn't its text: whole elements, comments and tags.
MARKUP = r"(?is)<(script|style|nav|footer|header|aside)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def page_outcome(url: Column, html: Column, least_words: int = 100, unwanted: Sequence[str] = UNWANTED) -> Column:
    """Whether a page is good: it has ``least_words`` words of text, and no word of its URL is unwanted; null without HTML."""
    words = F.size(F.filter(F.split(F.regexp_replace(html, MARKUP, " "), r"\s+"), lambda w: w != ""))
    named = F.coalesce(F.lower(url), F.lit("")).rlike(rf"(^|[^a-z])({'|'.join(unwanted)})([^a-z]|$)")
    return F.when(html.isNotNull(), (words >= least_words) & ~named)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that covers a page, as a struct of rule and verdict; else null."""
    fits = []
    for name, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        covered = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        fits.append(F.when(covered, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def site_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; user names, ports and a final dot don't count, an IPv4 address is its own domain."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"\.?(:[0-9]*)?$", "")
    last_two = F.substring_index(name, ".", -2)
    long = last_two.isin(*TWO_LABEL_SUFFIXES)
    numeric = name.rlike(r"^[0-9.]+$")
    domain = F.when(numeric, name).when(long, F.substring_index(name, ".", -3)).otherwise(last_two)
    return domain, F.when(numeric, F.lit("")).when(long, last_two).otherwise(F.substring_index(name, ".", -1))


def _shrink(level: DataFrame) -> DataFrame:
    """Posterior ``mean`` and ``var`` of one level's members, given ``n``, ``good`` and their parent's mean ``prior`` and ``prior_var``.

    The strength follows from the overdispersion of the members' counts
    against their parents' rates (method of moments for beta-binomial counts).
    """
    p = F.least(F.greatest(F.col("prior"), F.lit(0.01)), F.lit(0.99))
    spread = level.select(F.sum((F.col("good") - F.col("n") * p) ** 2 / (p * (1 - p))).alias("s"), F.sum("n").alias("n"),
                          F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs")).first()
    rho = (spread["s"] - spread["n"]) / spread["pairs"] if spread["pairs"] else 0.5
    strength = 1 / min(max(rho, 0.001), 0.5) - 1
    mean = (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)
    # What isn't known of the parent adds to the uncertainty, as far as the prior counts.
    parent = F.col("prior_var") * (strength / (F.col("n") + strength)) ** 2
    return level.withColumn("mean", mean).withColumn("var", F.col("mean") * (1 - F.col("mean")) / (F.col("n") + strength + 1) + parent)


def host_posteriors(spark: SparkSession, hosts: DataFrame) -> DataFrame:
    """Posterior ``mean`` and ``var`` of each host's rate of good pages, for hosts of suffixes with labelled pages.

    ``hosts`` has one row per host: host, n (labelled pages) and good (good ones among them).
    """
    domain, suffix = site_levels(F.col("host"))
    hosts = cut_lineage(spark, hosts.select("host", "n", "good", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    whole = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).first()
    rate = (whole["good"] + 1) / (whole["n"] + 2)
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    prior = [F.col("mean").alias("prior"), F.col("var").alias("prior_var")]
    top = hosts.groupBy("suffix").agg(*counts).where("n > 0")  # nothing is known of other suffixes, so their hosts stay
    top = _shrink(top.withColumn("prior", F.lit(rate)).withColumn("prior_var", F.lit(rate * (1 - rate) / (whole["n"] + 3))))
    middle = _shrink(hosts.groupBy("suffix", "domain").agg(*counts).join(top.select("suffix", *prior), "suffix"))
    low = _shrink(hosts.join(middle.select("suffix", "domain", *prior), ["suffix", "domain"]))
    return low.select("host", "n", "good", "mean", "var")


def filter_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[Rule], good: Column, min_good: float = 0.5, z: float = 1.64) -> DataFrame:
    """Judge every page: page_id, host, path, rule and verdict (``allow`` or ``block``).

    A page takes the verdict of the longest rule that covers it; ``rule`` is
    null where none does, and the host's reputation decides: it is blocked if
    its posterior rate of good pages is below ``min_good`` even at its upper
    bound, ``z`` deviations up.  ``good`` tells how a page turned out, null if
    that isn't known, from columns of ``pages``; ``page_outcome`` judges by the
    page's text.  Null URLs and
    URLs without ``://`` have an empty host, which is judged like any other.
    Repeated rows are judged one by one and weigh as often as they occur.
    """
    host, path = url_parts(F.col("url"))
    labels = pages.select(host.alias("host"), good.alias("good"))
    hosts = labels.groupBy("host").agg(F.count("good").alias("n"), F.count(F.when(F.col("good"), 1)).alias("good"))
    bad = host_posteriors(spark, hosts).where(F.col("mean") + z * F.sqrt("var") < min_good).select(F.col("host").alias("_bad"))
    bad = cut_lineage(spark, bad, "blocked")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", matching_rule(rules, F.col("host"), F.col("path")))
    judged = judged.join(broadcast_if_small(bad), judged["host"] == F.col("_bad"), "left")
    verdict = F.coalesce("fit.verdict", F.when(F.col("_bad").isNull(), "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
