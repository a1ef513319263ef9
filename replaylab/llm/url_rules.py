"""Judging URLs by many pattern rules without trying every rule on every URL.

Each rule is indexed by one literal token of its pattern, the one that the
fewest rules contain. The tokens of a URL fetch the rules indexed by them,
and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_A_TOKEN = re.compile("[^0-9a-z]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs whose host and path match ``pattern``.

    ``pattern`` is literal but for ``*``, any run of signs. With ``site`` it
    starts at the host or after one of its dots, and the longest rule wins.
    Otherwise it may stand anywhere, and applies where no site rule does.
    """

    verdict: str
    pattern: str
    site: bool = True

    def regex(self) -> str:
        body = ".*".join(map(re.escape, self.pattern.split("*")))
        return f"^(?:[^/]*\\.)?{body}" if self.site else body

    def tokens(self) -> set[str]:
        """Tokens that every matching URL has as whole tokens: cut off by other signs on both sides."""
        text = self.pattern.lower()
        return {x.group() for x in re.finditer("[0-9a-z]+", text)
                if (x.start() > 0 and text[x.start() - 1] != "*" or x.start() == 0 and self.site)
                and x.end() < len(text) and text[x.end()] != "*"}


# Words of hosts and paths that mark link farms, shops for pills, gambling and advertising.
UNWANTED = [Rule("block", x, site=False) for x in (
    "-farm.", "/ads/", "/adserver/", "/affiliate/", "/banner/", "/casino/", "/click/", "/doorway/", "/escort/", "/poker/",
    "/popunder/", "/porn/", "/sponsored/", "/tracker/", "/viagra/", "/xxx/", ".adult/", ".casino/", ".porn/", ".xxx/",
    "-pills.", "-casino.", "-loans.", "-porn.", "-viagra.", ".casino.", ".poker.", ".porn.", ".spam-", ".cheap-")]


class RuleIndex:
    """Rules by their rarest token; those without a token are tried on every URL."""

    def __init__(self, rules: Sequence[Rule]):
        counts = Counter(token for rule in rules for token in rule.tokens())
        self.by_token: dict[str, list[tuple[Rule, re.Pattern]]] = {}
        for rule in rules:
            rarest = min(rule.tokens(), key=lambda x: (counts[x], x), default="")
            self.by_token.setdefault(rarest, []).append((rule, re.compile(rule.regex(), re.DOTALL)))

    def best(self, address: str) -> Rule | None:
        """The winning rule for a host and path: site rules first, then the longest pattern."""
        tokens = {"", *NOT_A_TOKEN.split(address.lower())}
        found = [rule for token in tokens for rule, regex in self.by_token.get(token, ()) if regex.search(address)]
        return max(found, key=lambda x: (x.site, len(x.pattern), x.pattern), default=None)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], more: Sequence[Rule] = tuple(UNWANTED)) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to ``pages``.

    ``rule`` is the pattern of the site rule that decided, else null;
    ``pattern`` is that of whichever rule decided. A URL without any rule is
    allowed. A null URL, or one without ``://``, has an empty host and path.
    Columns of ``pages`` with these names are replaced.
    """
    index = RuleIndex([*rules, *more])

    @F.pandas_udf("rule string, verdict string, pattern string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        best = [index.best(host + path) for host, path in zip(hosts, paths)]
        return pd.DataFrame({"rule": [x.pattern if x and x.site else None for x in best],
                             "verdict": [x.verdict if x else "allow" for x in best],
                             "pattern": [x.pattern if x else None for x in best]}, dtype=object)

    named = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = named.withColumn("judged", judge("host", "path"))
    return judged.withColumns({c: F.col(f"judged.{c}") for c in ("rule", "verdict", "pattern")}).drop("judged")
