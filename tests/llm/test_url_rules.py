"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from roadpulse.llm.url_rules import apply_url_rules
from tests.helpers import make_df
from tests.llm.corpora import documents

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
HOSTS = [
    "test",
    "a.test",
    "ab.test",
    "b.a.test",
    "A.TEST",
    "a-b.test",
    "É.test",
    "é.test",
    "test.a",
    "x.b.a.test",
]
PATHS = ["", "/", "/a", "/a/", "/ab", "/a/b", "/A", "/😀", "/\uffff"]
EDGE_CASE_URLS = [
    None,
    "",
    "a.test/a",
    "://",
    "http://a.test:80/a",
    "http://a.test./",
    "x://a.test?u=http://b/",
    "x:///a\nb",
]


def match_rules_brute_force(
    page_id: int | None, url: str | None, rules: list[tuple]
) -> tuple:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for rule_host, rule_path, verdict in rules
        if rule_host and verdict
        for domain, prefix in [(rule_host.encode().lower().decode(), rule_path or "")]
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("unlisted", None))
    return page_id, host, path, rule, verdict


def test_verdicts_match_brute_force(either):
    rng = Random(0)
    rules = [
        (rng.choice(HOSTS), rng.choice(PATHS), rng.choice(["allow", "block"]))
        for _ in range(40)
    ]
    rules += [
        (None, "/", "block"),
        ("", "/", "block"),
        ("test.a", None, "block"),
        ("test", "/ab", None),
    ]
    suffixes = ("", "?/a", "#/a", "c")
    urls = [
        f"https://{host}{path}{suffix}"
        for host in [*HOSTS, "other"]
        for path in PATHS
        for suffix in suffixes
    ]
    urls += [
        *EDGE_CASE_URLS,
        f"http://{'a.' * 5_000}test/{'a/' * 50_000}",
        *["http://b.a.test/a/b"] * 250,
    ]
    pages = [
        *enumerate(urls),
        (1, urls[1]),
        (None, urls[5]),
        (None, urls[5]),
        (None, None),
    ]
    actual = apply_url_rules(
        documents(either, pages, PAGES),
        make_df(either, rules, RULES),
        default="unlisted",
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        match_rules_brute_force(*page, rules) for page in pages
    )
    assert len({row.rule for row in actual}) > 25


def test_handles_empty_rules_or_pages(spark):
    pages_df = documents(spark, [(1, "http://a.test/")], PAGES)
    rules_df = make_df(spark, [("test", "/", "block")], RULES)
    assert apply_url_rules(pages_df, rules_df.limit(0)).collect() == [
        (1, "a.test", "/", None, "allow")
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert apply_url_rules(pages_df.limit(0), rules_df.limit(0)).isEmpty()
