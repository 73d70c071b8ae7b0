"""URL filter: pattern rules found through their rarest literal token.

A rule is a host and the start of a path, as in `example.org/es/`: it fits the
host and its subdomains.  `*` stands for any run of characters.  Each rule is
filed under the one of its whole literal tokens that is rarest in the URLs at
hand, a URL's tokens fetch the rules filed under them, and only those rules run
as regular expressions.  Rules without a whole literal token run on every URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table

TOKEN = re.compile(r"[0-9A-Za-z]+")


@dataclass(frozen=True)
class UrlRule:
    """`pattern` as in `example.org/es/`; with `allow` false, URLs that fit are blocked."""

    pattern: str
    allow: bool

    def regex(self) -> str:
        host, slash, path = self.pattern.partition("/")
        host = "[^/]*".join(map(re.escape, host.split("*")))
        path = ".*".join(map(re.escape, (slash + path).split("*"))) if slash else "(?:/|$)"
        return rf"(?s)(?:[^/]*\.)?{host}{path}"

    def tokens(self) -> list[str]:
        """The tokens that every URL fitting the rule holds as whole tokens."""
        text = self.pattern if "/" in self.pattern else self.pattern + "/"
        return [
            m[0]
            for m in TOKEN.finditer(text)
            if m.end() < len(text) and text[m.end()] != "*" and (m.start() == 0 or text[m.start() - 1] != "*")
        ]


#: Regional sections to take or leave, by site.
SECTION_RULES = (
    UrlRule("org/", True),
    UrlRule("example.org/es/", False),
    UrlRule("example.org/en/1", False),
    UrlRule("com/fr/", True),
    UrlRule("com/de/", False),
)

#: Kinds of sites that no corpus wants, for URLs that no section rule fits.
SITE_RULES = tuple(
    UrlRule(p, False)
    for p in ("casino-*/", "*-casino.*/", "*-pills.*/", "*-bets.*/", "spam-*/", "ads-*/", "*-porn.*/", "*/*/wp-login.php")
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of the named column; both empty for null or without `://`."""
    u = F.coalesce(F.col(url), F.lit(""))
    start = F.instr(u, "://")
    rest = F.when(start > 0, F.substr(u, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def token_counts(urls: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """How many URLs hold each literal token of the rules; `urls` has host and path."""
    wanted = sorted({t for r in rules for t in r.tokens()})
    tokens = F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN.pattern})"), 1)))
    found = urls.select(tokens.alias("token")).filter(F.col("token").isin(wanted)).groupBy("token").count()
    return {r["token"]: r["count"] for r in found.collect()}  # one row for each token of the rules at most


class RuleIndex:
    """Rules by their rarest literal token; `best` gives the longest rule that fits, the first of equals."""

    def __init__(self, rules: tuple[UrlRule, ...], counts: dict[str, int]):
        self.rules = rules
        self.regexes = [re.compile(r.regex()) for r in rules]
        self.by_token: dict[str, list[int]] = defaultdict(list)
        self.without: list[int] = []
        for k, r in enumerate(rules):
            tokens = r.tokens()
            held = self.by_token[min(tokens, key=lambda t: (counts.get(t, 0), t))] if tokens else self.without
            held.append(k)

    def best(self, target: str) -> UrlRule | None:
        tokens = set(TOKEN.findall(target))
        fetched = self.without + [k for t in tokens if t in self.by_token for k in self.by_token[t]]
        fits = [k for k in fetched if self.regexes[k].match(target)]
        return self.rules[min(fits, key=lambda k: (-len(self.rules[k].pattern), k))] if fits else None


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...],
    other_rules: tuple[UrlRule, ...] = (),
    url: str = "url",
) -> DataFrame:
    """`pages` with host, path, rule, verdict and site_rule added (replacing columns of these names).

    The longest of `rules` that fits decides and is named in `rule`.  Where
    none fits, `rule` is null and the longest of `other_rules` that fits decides
    (named in `site_rule`); where none of these fits either, the URL is allowed.
    Null URLs and those without `://` have an empty host and path, which only a
    rule for any host can fit.  No shuffle but the count of the rules' tokens.
    """
    host, path = host_and_path(url)
    pages = pages.withColumns({"host": host, "path": path})
    counts = token_counts(pages, rules + other_rules)
    first, second = RuleIndex(rules, counts), RuleIndex(other_rules, counts)

    @F.pandas_udf("rule string, verdict string, site_rule string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        out = []
        for target in host + path:
            rule = first.best(target)
            other = None if rule else second.best(target)
            decides = rule or other
            verdict = "allow" if decides is None or decides.allow else "block"
            out.append((rule and rule.pattern, verdict, other and other.pattern))
        return pd.DataFrame(out, columns=["rule", "verdict", "site_rule"], dtype=object)

    named = pages.withColumn("_judged", judged("host", "path"))
    return named.withColumns({c: F.col(f"_judged.{c}") for c in ("rule", "verdict", "site_rule")}).drop("_judged")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SECTION_RULES, SITE_RULES).drop("url")
