"""URL filter: host and path rules first, then a weighted vocabulary.

A page is judged by its address alone. The most specific rule that fits decides.
Addresses without a rule go through an Aho-Corasick automaton over a vocabulary
of strict and soft terms. A term counts only between word boundaries (``bet`` is
not in ``alphabet``). One strict term, or several distinct soft ones, block.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these blocks an address: adult content, gambling, piracy, pills.
STRICT_TERMS = (
    "adult", "bitcoin-doubler", "blackjack", "bookmaker", "camgirl", "casino", "cialis", "crackz", "escort",
    "hentai", "keygen", "malware", "nsfw", "phishing", "poker", "porn", "porno", "roulette", "sex",
    "slots", "spam", "torrent", "viagra", "warez", "xxx",
)
#: These are common in spam and in good pages alike, so several must meet.
SOFT_TERMS = (
    "ad", "ads", "affiliate", "banner", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon",
    "deal", "deals", "discount", "download", "free", "jackpot", "loan", "loans", "lottery", "pills",
    "popup", "prize", "promo", "replica", "tracker", "track", "tracking", "win", "winner",
)

VERDICT = "rule string, verdict string, strict_hits int, soft_hits int"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains, and the paths that start with ``path``."""

    action: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass
class UrlJudge:
    """Rules and vocabulary of one run; each Python worker builds its automaton once."""

    rules: Iterable[Rule] = ()
    strict: Iterable[str] = STRICT_TERMS
    soft: Iterable[str] = SOFT_TERMS
    soft_limit: int = 2
    _by_host: dict = field(default=None, init=False, repr=False)
    _terms: object = field(default=None, init=False, repr=False)

    def _prepare(self) -> None:
        self._by_host = {}
        for rule in self.rules:
            self._by_host.setdefault(rule.host, []).append(rule)
        self._terms = ahocorasick.Automaton()
        for weight, terms in (("soft", self.soft), ("strict", self.strict)):
            for term in terms:
                self._terms.add_word(term, (weight, term))
        self._terms.make_automaton()

    def rule_for(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits the host or one of its parent domains."""
        best, at = None, 0
        while at >= 0:
            for rule in self._by_host.get(host[at:], ()):
                if path.startswith(rule.path) and (best is None or len(rule.text) > len(best.text)):
                    best = rule
            dot = host.find(".", at)
            at = dot + 1 if dot >= 0 else -1
        return best

    def hits(self, url: str) -> tuple[int, int]:
        """Numbers of distinct strict and soft terms that stand as words of their own."""
        url = url.lower()
        found = set()
        for last, (weight, term) in self._terms.iter(url) if len(self._terms) else ():
            first = last - len(term) + 1
            if not url[first - 1 : first].isalnum() and not url[last + 1 : last + 2].isalnum():
                found.add((weight, term))
        strict = sum(weight == "strict" for weight, _ in found)
        return strict, len(found) - strict

    def judge(self, url: str | None, host: str, path: str) -> tuple[str | None, str, int, int]:
        if self._terms is None:
            self._prepare()
        strict, soft = self.hits(url or "")
        rule = self.rule_for(host, path)
        if rule:
            return rule.text, rule.action, strict, soft
        return None, "block" if strict or soft >= self.soft_limit else "allow", strict, soft


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, judge: UrlJudge) -> DataFrame:
    """Judge each page's address: page_id, host, path, rule, verdict, strict_hits, soft_hits.

    Null addresses, and those without ``://``, have an empty host and path; null
    ones are allowed. Repeated rows are judged alike, and other columns dropped.
    """

    @F.pandas_udf(VERDICT)
    def verdicts(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.DataFrame:
        rows = [judge.judge(*row) for row in zip(url, host, path)]
        return pd.DataFrame(rows, columns=["rule", "verdict", "strict_hits", "soft_hits"])

    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("judged", verdicts("url", "host", "path"))
    return judged.select("page_id", "host", "path", "judged.*")
