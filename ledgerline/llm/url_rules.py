"""Allow and block rules for URLs that also hold for their aliases.

A rule names a host and the start of a path, such as ``example.com/ads/``. It fits the host, its subdomains and paths that
begin alike; the longest fitting rule decides. A blocked page often comes back under another address, so addresses that
redirect to each other, or name each other as their canonical address, are one group (a connected component, however long
the chain). A URL without a rule of its own is blocked when any address of its group is blocked, unless
another one is explicitly allowed; it is allowed otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import connected_components
from ledgerline.session import stored

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host followed by the start of a path; ``verdict`` is ``allow`` or ``block``."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(urls: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path`` and the pattern of the deciding ``rule``, or null. Of equally long rules, the first decides."""
    split = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    by_length = sorted(rules, key=lambda rule: -len(rule.pattern))
    fitting = [F.when(rule.fits(F.col("host"), F.col("path")), F.lit(rule.pattern)) for rule in by_length]
    return split.withColumn("rule", F.coalesce(*fitting, F.lit(None).cast("string")))


def _verdict(rules: list[Rule]) -> Column:
    choices = [F.when(F.col("rule") == rule.pattern, F.lit(rule.verdict)) for rule in rules]
    return F.coalesce(*choices, F.lit(None).cast("string"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` (url and any other columns) with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` (src, dst) holds redirects and canonical addresses; rows with a null end are ignored. Null URLs have an
    empty host and are allowed. Columns of ``urls`` that have the names of the new ones are replaced.
    """
    groups = stored(connected_components(links.select("src", "dst")))
    judged = with_rule(groups, rules, "node").withColumn("own", _verdict(rules))
    verdicts = judged.groupBy("label").agg(F.max(F.col("own") == ALLOW).alias("allowed"), F.max(F.col("own") == BLOCK).alias("blocked"))
    blocked = verdicts.filter("blocked and not coalesce(allowed, false)").select("label")
    aliases = groups.join(blocked, "label", "left_semi").select(F.col("node").alias("_alias"))
    known = with_rule(urls.drop("verdict"), rules)
    joined = known.join(aliases, F.col("url") == F.col("_alias"), "left")
    inherited = F.when(F.col("_alias").isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return joined.withColumn("verdict", F.coalesce(_verdict(rules), inherited)).drop("_alias")


def canonical_links(pages: DataFrame) -> DataFrame:
    """(src, dst): absolute canonical addresses and refresh redirects that ``pages`` (url, html) declare."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), 0)
    canonical = r"""(?i)(?=.*\brel\s*=\s*["']?canonical\b).*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?i)(?=.*\bhttp-equiv\s*=\s*["']?refresh\b).*\burl\s*=\s*["']?([^"'\s>]+)"""
    found = pages.select(F.col("url").alias("src"), F.explode(tags).alias("tag"))
    target = F.concat(F.regexp_extract("tag", canonical, 1), F.regexp_extract("tag", refresh, 1))
    return found.select("src", target.alias("dst")).filter(F.col("dst").contains("://"))
