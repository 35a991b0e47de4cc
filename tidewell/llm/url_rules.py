"""URL filters: site lists and word patterns.

Every rule knows which literal tokens any matching URL must hold. It is filed
under the one that is rarest in the URLs at hand, so a URL's own tokens fetch
the few rules that can match, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class UrlRule:
    """`pattern` is searched in lower-cased host plus path; `tokens` occur whole in every match."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool


def site_rule(site: str, verdict: str) -> UrlRule:
    """A host with all its subdomains, from a path on: `org/`, `example.org/es/`."""
    host, slash, path = site.partition("/")
    whole = re.findall(r"/(?=([^/]+)/)", slash + path)
    tokens = _TOKEN.findall(host.translate(_LOWER)) + [t for part in whole for t in _TOKEN.findall(part.translate(_LOWER))]
    pattern = r"\A(?:[^/]*\.)?" + re.escape(host.translate(_LOWER)) + (re.escape(slash + path) if slash else r"(?:/|\Z)")
    return UrlRule(site, verdict, pattern, tuple(tokens), True)


def word_rule(word: str, verdict: str) -> UrlRule:
    """Any URL that holds the word, or words joined by a hyphen, between other characters than letters and digits."""
    word = word.translate(_LOWER)
    return UrlRule(word, verdict, rf"(?i:(?<![a-z0-9]){re.escape(word)}(?![a-z0-9]))", tuple(_TOKEN.findall(word)), False)


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands between `://` and the path, in lower case, and the path without query or fragment."""
    _, found, rest = (url or "").partition("://")
    rest = re.split(r"[?#]", rest, maxsplit=1)[0] if found else ""
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def _tokens(host: str, path: str) -> set[str]:
    return set(_TOKEN.findall(f"{host}{path.translate(_LOWER)}"))


def filed_rules(rules: Sequence[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; those without a literal token stand under the empty string."""
    filed = defaultdict(list)
    for rule in rules:
        filed[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(filed)


def token_counts(pages: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs; as many entries as the rules have tokens."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    tokens = pages.select(F.explode(F.array_distinct(F.split(F.lower(F.col("url").cast("string")), "[^a-z0-9]+"))).alias("token"))
    return {r["token"]: r["count"] for r in tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Whether to allow or block each page by its URL.

    `pages` needs `page_id` and `url`. Returns one row per input row:
    `page_id`, `host`, `path`, `rule` and `verdict`. Of the site rules that
    fit, the longest decides and is named in `rule`; without one, `rule` is
    null and a URL is blocked if a blocking word rule matches and none that
    allows, else allowed. A null URL or one without `://` has an empty host
    and path and is allowed.
    """
    index = filed_rules(rules, token_counts(pages, rules))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {token: [(re.compile(r.pattern), r) for r in found] for token, found in index.items()}
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column(1).to_pylist()]
            names, verdicts = [], []
            for host, path in parts:
                fitting = [rule for token in (compiled.keys() & {"", *_tokens(host, path)})
                           for pattern, rule in compiled[token] if pattern.search(host + path)]
                best = max((r for r in fitting if r.listed), key=lambda r: (len(r.name), r.name), default=None)
                words = {r.verdict for r in fitting}
                names.append(best and best.name)
                verdicts.append(best.verdict if best else "block" if words == {"block"} else "allow")
            yield pa.record_batch([batch.column(0), pa.array([p[0] for p in parts], pa.string()),
                                   pa.array([p[1] for p in parts], pa.string()), pa.array(names, pa.string()),
                                   pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string")
