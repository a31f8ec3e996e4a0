"""Site rules against a plain version, and pattern rules on hand-made addresses."""

import itertools
import re

from tagpulse.llm import url_rules


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in url_rules.SITE_RULES:
        site, slash, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


def test_site_rules_fit_hosts_subdomains_and_paths(spark):
    hosts = ["example.net", "a.Example.NET", "net", "xnet", "a.org", "org", "example.com", "m.example.com", "xexample.com", "", "example.net:80", "É.net"]
    paths = ["", "/", "/en/", "/en/x?q=1", "/en", "/fr/a", "/de/1#top", "?x/en/", "#/de/", "/DE/", "/a\nb"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no url", "://", "a://b://c.net/", "http:/net/"]
    table = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(urls * 2)], "page_id long, url string, host string, token string")
    rows = {r.page_id: r for r in url_rules.judge(table).collect()}
    assert len(rows) == 2 * len(urls)
    for i, url in enumerate(urls * 2):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == (verdict or "allow"), url


def test_patterns_decide_where_no_site_rule_fits(spark):
    urls = ["http://www.casino-royal.com/a", "http://a.com/porn/1", "http://a.com/porno", "http://cheap-pills.example.com/en/", "http://cheap-pills.example.com/de/"]
    found = [r.asDict() for r in url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert [r["verdict"] for r in found] == ["block", "block", "allow", "block", "block"]
    assert [r["pattern"] for r in found] == ["||casino-*.", "/porn/", None, "||cheap-pills.", None]


def test_rules_are_listed_under_tokens_that_stand_alone():
    assert url_rules.tokens("||net/") == ["net"]
    assert url_rules.tokens("||spam-*.") == ["spam"]
    assert url_rules.tokens("-casino.") == ["casino"]
    assert url_rules.tokens("casino") == []
