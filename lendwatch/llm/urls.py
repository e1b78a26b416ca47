"""Host reputation for URL filtering, by empirical Bayes.

Labelled page outcomes are few for most hosts, so a host's share of good pages
is shrunk towards its registered domain's, that towards its suffix's, and that
towards the overall share. At every level the strength of the prior follows from
how much siblings differ (the beta-binomial's moments). A host is blocked when
even the upper bound of its posterior good share lies below the wanted share.
Explicit rules go first.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import table
from lendwatch.session import cut

#: Under a country's domain, these second labels hold registered domains of their own (``co.uk``, ``com.sg``).
TWO_LABEL_SUFFIX = r"^(ac|co|com|edu|go|gob|gouv|gov|govt|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"
MOST_RULES = 1_000
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in ASCII lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path with its leading slash; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The part of a host under which domains are registered."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.rlike(TWO_LABEL_SUFFIX), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.rlike(TWO_LABEL_SUFFIX), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path-start``) that fits a URL's host or a parent domain, and its path; else null."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")

    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), r) for r in longest_first], F.lit(None).cast("string"))


def _prior_strength(groups: DataFrame) -> float:
    """Pseudo-counts of the prior for groups (pages, good, prior), from the excess of their variance over chance."""
    spread = F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(
        F.sum((F.col("good") - F.col("pages") * F.col("prior")) ** 2).alias("seen"),
        F.sum(F.col("pages") * spread).alias("chance"),
        F.sum(F.col("pages") * (F.col("pages") - 1) * spread).alias("pairs"),
    ).first()
    likeness = (row["seen"] - row["chance"]) / row["pairs"] if row["pairs"] else 0.01
    return 1 / min(0.5, max(0.001, likeness)) - 1


def host_reputation(hosts: DataFrame, outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """(host, good_share, upper) for every distinct host, from ``outcomes`` (host, good 0/1).

    Hosts without outcomes take their domain's (or suffix's, or the overall)
    posterior. Null outcomes are ignored; without any, every share is one half.
    """
    counts = outcomes.where("good is not null").groupBy("host").agg(F.count("good").alias("pages"), F.sum("good").alias("good"))
    known = hosts.select("host").distinct().join(counts, "host", "left").fillna(0, ["pages", "good"])
    known = cut(known.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}))
    overall = known.agg((F.sum("good") + 1) / (F.sum("pages") + 2)).first()[0] or 0.5
    shares = known.withColumn("prior", F.lit(float(overall)))
    for level in LEVELS:
        groups = shares.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"), F.first("prior").alias("prior"))
        groups = cut(groups)
        strength = _prior_strength(groups)
        alpha, weight = F.col("good") + strength * F.col("prior"), F.col("pages") + strength
        posterior = groups.select(level, (alpha / weight).alias("prior"), weight.alias("weight"))
        shares = shares.drop("prior", "weight").join(posterior, level)
    deviation = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("weight") + 1))
    return shares.select("host", F.col("prior").alias("good_share"), F.least(F.lit(1.0), F.col("prior") + deviations * deviation).alias("upper"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", wanted_share: float = 0.5
) -> DataFrame:
    """(id, host, path, rule, verdict, good_share) of every row; the rule's verdict, else the host's reputation.

    Null URLs and those without ``://`` have an empty host and path and are
    judged as one host. Repeated rows are judged alike. Other input columns are
    ignored.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    reputation = host_reputation(split, outcomes)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda c, r: F.when(F.col("rule") == r, rules[r]).otherwise(c), rules, F.lit(None).cast("string"))
    by_host = F.when(F.col("upper") < wanted_share, "block").otherwise("allow")
    return split.join(reputation, "host").withColumn("rule", rule).select(
        id_col, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "good_share")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, good) of pages whose document is labelled; a page's path ends in its document's number."""
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:\.html|/)?$", 1)
    shown = pages.select(host_of(F.col("url")).alias("host"), number.try_cast("bigint").alias("doc_id"))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    return shown.join(labels.groupBy("doc_id").agg(F.min(good).alias("good")), "doc_id").select("host", "good")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL: five site rules first, then the host's reputation."""
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, page_outcomes(pages, table(spark, data_dir, "labels")), rules)
