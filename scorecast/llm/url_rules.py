"""URL filters: pattern rules that run only on the URLs that may match them.

A rule is filed under the rarest of the literal tokens that every matching URL must hold, by the
tokens' counts over all URLs. Each URL's own tokens then fetch its candidate rules, and only their
regular expressions run. With thousands of rules a URL still meets a handful.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.columns import free_names, lower_ascii, other_columns
from scorecast.session import ship_library
from scorecast.sources.tables import read_table

_TOKEN = re.compile(r"[a-z0-9]+")
_TOKEN_BREAK = r"[^a-z0-9]+"


class UrlRule(NamedTuple):
    """``pattern`` is searched in host + path; ``tokens`` are whole tokens that each match holds."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    is_site: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A host with its subdomains and the beginning of the path, such as ``example.org/es/``."""
    host, slash, path = site.partition("/")
    whole = _TOKEN.findall(host.lower()) + _TOKEN.findall(re.sub(r"[a-z0-9]+$", "", path.lower()))
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", tuple(whole), True)


def word_rule(word: str) -> UrlRule:
    """Block URLs with a token in the host name."""
    return UrlRule(word, "block", rf"^[^/]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,))


SITE_RULES = tuple(
    site_rule(*r)
    for r in (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
)
#: Host name words of gambling, adult and spam sites.
HOST_WORDS = ("adult", "porn", "xxx", "sex", "casino", "bets", "betting", "poker", "spam", "viagra", "warez", "torrent")
DEFAULT_RULES = SITE_RULES + tuple(map(word_rule, HOST_WORDS))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return lower_ascii(host), F.substring(rest, F.length(host) + 1, F.length(rest))


class RuleIndex:
    """Compiled rules by their rarest token; rules without a token are candidates everywhere."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self.rules, self.counts = tuple(rules), counts
        self.by_token: dict[str, list[tuple[UrlRule, re.Pattern]]] = defaultdict(list)
        for rule in self.rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.by_token[rarest].append((rule, re.compile(rule.pattern)))

    def __reduce__(self):
        return RuleIndex, (self.rules, self.counts)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """(site rule that decides or null, verdict): the longest site rule, else any blocking pattern, else allow."""
        where = host + path
        tokens = {"", *_TOKEN.findall(where.lower())}
        hits = [rule for t in tokens if t in self.by_token for rule, pattern in self.by_token[t] if pattern.search(where)]
        sites = [r for r in hits if r.is_site]
        if sites:
            best = max(sites, key=lambda r: (len(r.name), r.verdict == "block", r.name))
            return best.name, best.verdict
        return None, "block" if any(r.verdict == "block" for r in hits) else "allow"


def index_rules(urls: DataFrame, rules: Iterable[UrlRule]) -> RuleIndex:
    """File the rules by the counts of their tokens over all of ``urls`` (columns host and path).

    Only tokens that some rule names are counted, so what comes back is as small as the rules.
    """
    rules = tuple(rules)
    named = sorted({t for r in rules for t in r.tokens})
    tokens = urls.select(F.explode(F.split(lower_ascii(F.concat("host", "path")), _TOKEN_BREAK)).alias("token"))
    return RuleIndex(rules, {r.token: r["count"] for r in tokens.filter(F.col("token").isin(named)).groupBy("token").count().collect()})


def filter_urls(pages: DataFrame, rules: Iterable[UrlRule] = DEFAULT_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing such columns.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    ship_library(pages.sparkSession)
    [judged] = free_names(pages, "judged")
    host, path = url_parts(F.col("url"))
    own = other_columns(pages, "host", "path", "rule", "verdict")
    parts = pages.select(*own, host.alias("host"), path.alias("path"))
    shared = pages.sparkSession.sparkContext.broadcast(index_rules(parts, rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(shared.value.judge, hosts, paths)), columns=["rule", "verdict"], dtype=object)

    return parts.withColumn(judged, judge("host", "path")).select(*own, "host", "path", f"{judged}.rule", f"{judged}.verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the site rule that says so."""
    return filter_urls(read_table(spark, data_dir, "pages", ["page_id", "url"])).select("page_id", "host", "path", "rule", "verdict")
