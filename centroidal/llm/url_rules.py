"""Allow and block rules for URLs, indexed by their rarest literal token.

A rule is a regular expression with the literal tokens that every URL it fits
must hold.  Each rule is filed under the one of its tokens that is rarest in
the table.  A URL's tokens fetch the few rules filed under them, and only those
run their expressions, so the cost of a URL hardly depends on how many rules
there are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path, joined; every match must hold all ``tokens`` whole."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""
    whole = path if path.endswith("/") else path[: path.rfind("/") + 1]  # the last name may go on
    tokens = TOKEN.findall(host.translate(LOWER)) + TOKEN.findall(whole.translate(LOWER))
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host.translate(LOWER))}{re.escape(path)}", tuple(tokens))


def words_rule(verdict: str, words: str) -> UrlRule:
    """Fits where ``words`` stand anywhere in host or path, not inside a longer word."""
    words = words.translate(LOWER)
    return UrlRule(words, verdict, rf"(?<![a-zA-Z0-9])(?i:{re.escape(words)})(?![a-zA-Z0-9])", tuple(TOKEN.findall(words)))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def _token_counts(batches, wanted: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(
            t for url in batch.column(0).to_pylist() for t in wanted.intersection(TOKEN.findall("".join(split_url(url)).translate(LOWER)))
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["token", "n"]
        )


class RuleIndex:
    """Rules by their rarest token; of those that fit, the longest name wins, then the first listed."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]) -> None:
        self._by_token: dict[str, list] = defaultdict(list)
        for place, rule in enumerate(rules):
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self._by_token[rarest].append((-len(rule.name), place, re.compile(rule.pattern), rule))

    def find(self, address: str) -> UrlRule | None:
        tokens = {"", *TOKEN.findall(address.translate(LOWER))}
        fetched = [entry for t in tokens for entry in self._by_token.get(t, ())]
        for _, _, pattern, rule in sorted(fetched, key=lambda e: e[:2]):
            if pattern.search(address):
                return rule
        return None


def _judge(batches, rules, otherwise, default: str, counts: dict[str, int]) -> Iterator[pa.RecordBatch]:
    first, second = RuleIndex(rules, counts), RuleIndex(otherwise, counts)
    for batch in batches:
        hosts, paths, names, verdicts = [], [], [], []
        for url in batch.column(1).to_pylist():
            host, path = split_url(url)
            rule = first.find(host + path)
            other = rule or second.find(host + path)
            hosts.append(host)
            paths.append(path)
            names.append(rule.name if rule else None)
            verdicts.append(other.verdict if other else default)
        text = [pa.array(x, pa.string()) for x in (hosts, paths, names, verdicts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *text], names=["id", "host", "path", "rule", "verdict"])


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    otherwise: Sequence[UrlRule] = (),
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``<id_col>, host, path, rule, verdict`` (strings) for every row of ``pages``.

    ``rule`` names the longest of ``rules`` that fits and gives the verdict.
    Where none fits it is NULL, and the longest fitting rule of ``otherwise``,
    else ``default``, gives the verdict.  A NULL URL, or one without ``://``,
    has an empty host and path.  Repeated rows are judged alike.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    wanted = frozenset(t for r in (*rules, *otherwise) for t in r.tokens)
    counted = urls.select("url").mapInArrow(partial(_token_counts, wanted=wanted), "token string, n long")
    counts = {r["token"]: r["n"] for r in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()}
    kind = urls.schema["id"].dataType.simpleString()
    judge = partial(_judge, rules=tuple(rules), otherwise=tuple(otherwise), default=default, counts=counts)
    return urls.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed(
        "id", id_col
    )
