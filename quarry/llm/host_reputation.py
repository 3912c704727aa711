"""Page verdicts from address rules and, where no rule speaks, from host reputation.

Reputation comes from labelled pages.  A host's share of bad pages is shrunk towards
that of its registered domain, the domain's towards its suffix's, and the suffix's
towards the overall share, each through a beta-binomial prior whose strength is
estimated from the data.  A host is blocked when the lower bound of its posterior
share of bad pages lies above a threshold, so a few bad pages condemn nobody.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

#: (verdict, host, path): the rule fits the host and its subdomains, and paths that start with the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Second-level labels under which names are registered in two-letter country domains (``shop.co.uk``).
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ""."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; "" without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as struct(rule, verdict), null where none fits.

    ``rules`` is a short list kept in the plan.  Of rules of equal length the one that
    sorts first wins.
    """
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def registered_domain(host: Column) -> Column:
    """The last two labels of ``host``, or three under a shared country label such as ``co.uk``."""
    shared = "|".join(SHARED_LABELS)
    return F.regexp_extract(host, rf"((?:[^.]+\.)?(?:(?:{shared})\.[a-z]{{2}}|[^.]+))\.?$", 1)


def domain_suffix(domain: Column) -> Column:
    """What follows the first dot of a registered domain."""
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def _shrunk(level: DataFrame, key: str, above: str, floor: float = 1.0, ceiling: float = 1000.0) -> DataFrame:
    """Adds each row's posterior mean and weight under a prior centred on ``above``.

    The prior's strength m is the method-of-moments estimate over all rows of the
    level: with binomial noise alone the weighted spread of shares around their
    centres is expected to be sum(c(1-c)), and whatever exceeds it is real variation.
    Strength is held within ``floor`` and ``ceiling`` pages.
    """
    centre = F.col(above)
    noise = centre * (1 - centre)
    spread = F.pow(F.col("bad") / F.col("pages") - centre, 2)
    moments = level.agg(
        F.sum(noise).alias("noise"),
        F.sum(F.col("pages") * spread).alias("spread"),
        F.sum((F.col("pages") - 1) * noise).alias("room"),
    ).first()
    extra = (moments["spread"] or 0.0) - (moments["noise"] or 0.0)
    strength = min(max(moments["room"] / extra - 1, floor), ceiling) if extra > 0 and moments["room"] else ceiling
    return level.withColumn(
        f"{key}_share", (F.col("bad") + strength * centre) / (F.col("pages") + strength)
    ).withColumns(
        {
            f"{key}_weight": F.col("pages") + strength,
            f"{key}_prior": F.lit(strength) * centre,  # bad pages that the prior stands for
            f"{key}_strength": F.lit(strength),
            f"{key}_pages": F.col("pages"),
            f"{key}_bad": F.col("bad"),
        }
    )


def _share_of_others(key: str) -> Column:
    """The share of bad pages in the group above a row without the row's own pages, which must not count twice."""
    bad = F.col(f"{key}_bad") - F.col("bad") + F.col(f"{key}_prior")
    return bad / (F.col(f"{key}_pages") - F.col("pages") + F.col(f"{key}_strength"))


def _totals(level: DataFrame, key: str) -> DataFrame:
    return level.select(key, *(f"{key}_{c}" for c in ("bad", "pages", "prior", "strength")))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host of ``outcomes`` (host string, bad boolean).

    Returns host, pages, bad, share (posterior mean of the share of bad pages) and
    lower (mean less ``z`` posterior deviations).  Rows with a null or empty host or a
    null outcome are left out; without any rows the result is empty.
    """
    hosts = (
        outcomes.where((F.col("host") != "") & F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", domain_suffix(F.col("domain")))
    )
    hosts = written(hosts, "host-outcomes")
    totals = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals)
    seen = suffixes.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    overall = ((seen["bad"] or 0) + 0.5) / ((seen["pages"] or 0) + 1)
    suffixes = _shrunk(suffixes.withColumn("overall", F.lit(overall)), "suffix", "overall")
    domains = domains.join(_totals(suffixes, "suffix"), "suffix").withColumn("centre", _share_of_others("suffix"))
    domains = _shrunk(domains, "domain", "centre")
    hosts = hosts.join(_totals(domains, "domain"), "domain").withColumn("centre", _share_of_others("domain"))
    hosts = _shrunk(hosts, "host", "centre")
    share = F.col("host_share")
    deviation = F.sqrt(share * (1 - share) / (F.col("host_weight") + 1))
    return hosts.select("host", "pages", "bad", share.alias("share"), (share - z * deviation).alias("lower"))


def judge_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    max_bad_share: float = 0.5,
) -> DataFrame:
    """``pages`` (with a column url) plus host, path, rule and verdict.

    The longest fitting rule decides; otherwise a host whose ``lower`` exceeds
    ``max_bad_share`` is blocked and every other page, hosts without labels and rows without
    a url included, is allowed.
    """
    taken = {"host", "path", "rule", "verdict"}
    named = (
        pages.select(*(F.col(f"`{c}`") for c in pages.columns if c not in taken))
        .withColumn("host", url_host(F.col("url")))
        .withColumn("path", url_path(F.col("url")))
        .withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
    )
    blocked = reputation.where(F.col("lower") > max_bad_share).select("host", F.lit("block").alias("_own"))
    return (
        named.join(blocked, "host", "left")
        .withColumn("rule", F.col("_found.rule"))
        .withColumn("verdict", F.coalesce("_found.verdict", "_own", F.lit("allow")))
        .drop("_found", "_own")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict.

    A page's outcome is the label of the document its address numbers
    (``/en/7198.html``): bad when that is toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    number = F.expr("try_cast(nullif(regexp_extract(url, '/([0-9]+)(?:[./?#]|$)', 1), '') AS BIGINT)")
    outcomes = pages.select(url_host(F.col("url")).alias("host"), number.alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, host_reputation(outcomes)).select("page_id", "host", "path", "rule", "verdict")
