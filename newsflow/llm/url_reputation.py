"""Allow or block pages by address: explicit rules first, else the host's reputation.

A host's reputation is the share of bad pages that its labelled pages let us expect. Few
hosts have many labels, so each estimate is shrunk: a host towards its registered domain, a
domain towards its suffix, a suffix towards all pages. How strongly is itself estimated
(empirical Bayes): at each level the spread of the groups' shares around their parents',
beyond what chance explains, gives the strength of a beta prior. A host is blocked when
even the lower bound of its posterior share of bad pages is above ``most_bad``.

Everything is DataFrame operations; pages meet one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.sources.tables import read_table

# (verdict, host, path): the host and its subdomains, from this path on.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "co.nz", "co.jp", "com.br", "com.mx", "co.in", "co.za", "com.cn", "com.tr")
MOST_BAD = 0.5
# Standard deviations between the posterior mean and its lower bound (90 percent, one-sided).
BOUND = 1.28

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _ADDRESS, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null where none fits."""
    ranked = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ranked]
    first = lambda values: F.coalesce(*[F.when(f, F.lit(v)) for f, v in zip(fits, values)], F.lit(None).cast("string"))
    return first([h + p for _, h, p in ranked]), first([v for v, _, _ in ranked])


def _shrunk(groups: DataFrame, strength_name: str) -> DataFrame:
    """Add ``strength``: that of the beta prior around ``parent``, from all ``groups`` with ``bad, n, parent``."""
    chance = F.col("n") * F.col("parent") * (1 - F.col("parent"))
    excess = F.sum((F.col("bad") - F.col("n") * F.col("parent")) ** 2 - chance)
    share = F.coalesce(excess / F.nullif(F.sum(chance * (F.col("n") - 1)), F.lit(0.0)), F.lit(0.01))
    spread = groups.agg(F.least(F.greatest(share, F.lit(0.001)), F.lit(0.9)).alias("spread"))
    return groups.join(F.broadcast(spread)).withColumn(strength_name, 1 / F.col("spread") - 1).drop("spread")


def host_reputation(pages: DataFrame) -> DataFrame:
    """One row per host: ``host, labelled, bad_share, bad_share_low``.

    ``pages`` has ``host`` and ``bad`` (1 bad, 0 good, null unlabelled). Hosts without labels get
    what their domain or suffix suggests.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, -2, 2), ".")
    long = last_two.isin(*LONG_SUFFIXES)
    tail = lambda k: F.when(F.size(labels) > k, F.array_join(F.slice(labels, -k, k), ".")).otherwise(F.col("host"))
    hosts = hosts.withColumn("domain", F.when(long, tail(3)).otherwise(tail(2))).withColumn("suffix", F.when(long, last_two).otherwise(F.element_at(labels, -1)))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("parent"))
    mean = (F.col("bad") + F.col("k") * F.col("parent")) / (F.col("n") + F.col("k"))
    suffixes = _shrunk(suffixes.join(F.broadcast(overall)), "k").select("suffix", mean.alias("parent"))
    domains = _shrunk(domains.join(suffixes, "suffix"), "k").select("suffix", "domain", mean.alias("parent"))
    hosts = _shrunk(hosts.join(domains, ["suffix", "domain"]), "k")
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + F.col("k") + 1))
    return hosts.select("host", F.col("n").alias("labelled"), mean.alias("bad_share"), F.greatest(mean - BOUND * deviation, F.lit(0.0)).alias("bad_share_low"))


def judge_pages(pages: DataFrame, most_bad: float = MOST_BAD) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's reputation for every row of ``pages``
    (``page_id, url, bad``). Null or malformed addresses have an empty host and are judged by it."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    rule, ruled = matching_rule(F.col("host"), F.col("path"))
    earned = F.when(F.col("bad_share_low") > most_bad, "block").otherwise("allow")
    judged = parts.join(host_reputation(parts), "host", "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, earned).alias("verdict"), "bad_share", "bad_share_low", "labelled")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page of the table ``pages``.

    A page's path ends with the number of the document taken from it; the page is bad if that
    document is labelled toxic or of low quality.
    """
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("document"), F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.col("quality").isNotNull() | F.col("toxic").isNotNull(), 0).alias("bad")
    )
    labels = labels.groupBy("document").agg(F.max("bad").alias("bad"))
    path = host_and_path(F.col("url"))[1]
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.regexp_extract(path, r"(\d{1,18})(?:\.html)?/?$", 1).try_cast("long").alias("document"))
    return judge_pages(pages.join(labels, "document", "left"))
