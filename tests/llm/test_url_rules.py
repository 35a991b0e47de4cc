"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

from tidewell.llm.url_rules import filed_rules, host_and_path, judge_urls, site_rule, word_rule

SITES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
RULES = [site_rule(*s) for s in SITES] + [word_rule("casino", "block"), word_rule("news", "allow")]


def expected(url):
    host, path = host_and_path(url)
    fits = [(s, v) for s, v in SITES if (h := s.split("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(s[len(h):])]
    if fits:
        return max(fits, key=lambda f: len(f[0]))
    words = (host + path).lower().replace("/", " ").replace(".", " ").replace("-", " ").split()
    return None, "block" if "casino" in words and "news" not in words else "allow"


def test_verdicts(spark):
    urls = [f"{scheme}{host}{path}{tail}" for scheme in ("http://", "HTTPS://", "") for host in
            ("example.org", "M.Example.ORG", "anexample.org", "org", "a.com", "com", "example.com.net", "casino.net", "my-casino.news.net", "a.org:80", "")
            for path in ("", "/", "/es/", "/ES/", "/es", "/en/1", "/en/12/x", "/en/2", "/fr/x", "/de/", "/x/casino") for tail in ("", "?a=/es/", "#/de/")]
    urls += [None, "", "://", "no scheme", "http://a.com/x://b.org/"]
    rows = [(i, u, None) for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in sorted(got)] == [
        (i, *host_and_path(u), *expected(u)) for i, u, _ in rows]


def test_parts():
    assert host_and_path("HTTP://U@Example.ORG:80/A?b#c") == ("u@example.org:80", "/A")
    assert host_and_path("http://a.org?x=/y") == ("a.org", "") and host_and_path(None) == ("", "")


def test_rules_are_filed_by_their_rarest_token():
    filed = filed_rules([site_rule("example.org/en/1", "block"), site_rule("org/", "allow")], {"example": 9, "org": 9, "en": 3})
    assert {t: [r.name for r in rules] for t, rules in filed.items()} == {"en": ["example.org/en/1"], "org": ["org/"]}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
