"""Allow or block urls by rules, and by the reputation of their host.

A rule names a host and a path, such as ``example.com/en/``. It fits that host
and its subdomains where the url's path starts with the rule's, and the longest
rule that fits decides. All other urls go by reputation: the share of bad ones
among a host's labelled pages. Without labels, a page is bad if a blocking rule
hits it. A host with few labelled pages says little, so its share is drawn towards that of its registered domain, the domain's towards that of its
suffix, and the suffix's towards that of all pages. Each step is a beta-binomial
posterior, and how strongly it draws is estimated from how much the hosts (or
domains, or suffixes) differ among themselves. A url is blocked when even the
lower bound of its host's share is above one half.

Defined cases: a null url or one without ``://`` has an empty host and path, fits
no rule and is allowed; repeated rows are judged one by one and count each; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.llm.storage import stored

# (verdict, host and path)
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Under a country's two letters, these make a public suffix of two parts, such as co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "or", "org")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def shrunk(counts: DataFrame, level: str, parent: Column) -> DataFrame:
    """Add {level}_a and {level}_b, the beta posterior of each row's n_bad among n.

    The prior has the mean parent. Its weight comes from the spread of the rows
    around their parents' means (moments of the beta-binomial distribution).
    """
    rate = F.try_divide("n_bad", "n")
    spread = F.sum(F.col("n") * F.pow(rate - F.col("parent"), 2) / (F.col("parent") * (1 - F.col("parent"))))
    row = counts.where("n > 0").select("n", "n_bad", parent.alias("parent")).agg(spread.alias("spread"), F.count(F.lit(1)).alias("rows"), F.sum(F.col("n") - 1).alias("free")).first()
    alike = min(max(((row.spread or 0) - row.rows) / max(row.free or 0, 1), 0.001), 0.999)
    weight = 1 / alike - 1
    return counts.withColumn(f"{level}_a", F.col("n_bad") + weight * parent).withColumn(f"{level}_b", F.col("n") - F.col("n_bad") + weight * (1 - parent))


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Rows (host, bad) as one row per host: n, n_bad, share and share_at_least.

    A row whose bad is null makes its host known without counting as a page. Hosts
    without labelled pages have the share of their domain, or of its suffix.
    share_at_least lies the given number of posterior standard deviations below
    the share.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("n_bad"))
    labels = F.split("host", r"\.")
    two = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL), F.lit(False))
    last = lambda n: F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n))
    hosts = stored(hosts.withColumns({"suffix": F.when(two, last(F.lit(2))).otherwise(last(F.lit(1))), "domain": F.when(two, last(F.lit(3))).otherwise(last(F.lit(2)))}), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")).first()
    everywhere = F.lit(((total.n_bad or 0) + 0.5) / ((total.n or 0) + 1))
    mean = lambda level: F.col(f"{level}_a") / (F.col(f"{level}_a") + F.col(f"{level}_b"))
    sums = [F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")]
    suffixes = shrunk(hosts.groupBy("suffix").agg(*sums), "suffix", everywhere).select("suffix", mean("suffix").alias("suffix_share"))
    domains = shrunk(hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes, "suffix"), "domain", F.col("suffix_share")).select("domain", mean("domain").alias("domain_share"))
    hosts = shrunk(hosts.join(domains, "domain"), "host", F.col("domain_share"))
    size = F.col("host_a") + F.col("host_b")
    deviation = F.sqrt(mean("host") * (1 - mean("host")) / (size + 1))
    return hosts.select("host", "n", "n_bad", mean("host").alias("share"), (mean("host") - deviations * deviation).alias("share_at_least"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, highest_share: float = 0.5, labels: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's share_at_least of each page.

    labels are rows (url, bad) of pages that somebody or something has judged.
    """
    host, path = url_parts(F.col("url").cast("string"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("decided", fitting_rule(F.col("host"), F.col("path"), rules))
    if labels is None:
        outcomes = pages.select("host", F.coalesce(F.col("decided.verdict") == "block", F.lit(False)).alias("bad"))
    else:
        unjudged = pages.select("host", F.lit(None).cast("boolean").alias("bad"))
        outcomes = labels.select(url_parts(F.col("url").cast("string"))[0].alias("host"), F.col("bad").cast("boolean").alias("bad")).unionByName(unjudged)
    known = host_reputation(outcomes)
    pages = pages.join(known.select("host", "share_at_least"), "host", "left")
    by_host = F.when((F.col("host") != "") & (F.col("share_at_least") > highest_share), "block").otherwise("allow")
    return pages.select("page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", by_host).alias("verdict"), "share_at_least")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by which rule, or by its host's reputation."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
