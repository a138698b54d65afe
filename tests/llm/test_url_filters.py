import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from sessionflow.llm import plans, plans_sql
from sessionflow.llm.url_filters import (
    classify_urls,
    compile_pattern_rules,
    build_rule_index,
    compile_site_rules,
)
from tests.llm.support import sort_rows
from tests.support import assert_same_rows, get_final_plan, make_df, run_sql

SITE_RULE_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs for these tests.
HOSTS = [
    "net",
    "a.NET",
    "internet",
    "example.net",
    "x.Example.net",
    "myexample.net",
    "a.net:80",
]
HOSTS += ["example.com", "net.example.org", "É.org", "", "a\n.net", "example-net"]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/de/x?y#z",
    "/fr/\n",
    "?/en/",
    "#/en/",
    "/x/://a.net/",
]
URLS = [f"http://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [None, "", "example.net/en/", "://net/", "a:b://org/fr/" + "long/" * 50_000]


def pages(spark, urls):
    df = make_df(spark, enumerate(urls), "page_id bigint, url string")
    return df.withColumns(
        dict.fromkeys(["host", "rule", "token", "verdict"], F.lit("mine"))
    )


def make_pattern_rules(spark, *rules):
    return compile_pattern_rules(
        make_df(spark, rules, "pattern string, verdict string")
    )


def reference_verdict(url, site_rules):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        host.encode().lower().decode(),
        re.split("[?#]", after_scheme[len(host) :])[0],
    )
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in site_rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_site_rules_match_brute_force_reference(spark):
    sites = [(site["host"], site["path"], site["verdict"]) for site in plans.SITES]
    sites += [
        ("example.com", "", "allow"),
        ("example.org", "/e", "block"),
        ("É.org", "/", "block"),
    ]
    rules = compile_site_rules(
        make_df(spark, [*sites, sites[0], (None, "/", "block")], SITE_RULE_SCHEMA)
    )
    classified = classify_urls(pages(spark, URLS), rules)
    expected = [
        (page_id, *reference_verdict(url, sites)) for page_id, url in enumerate(URLS)
    ]
    assert sort_rows(classified.drop("rule_kind")) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_final_plan(classified)
    )


def test_pattern_syntax_supports_anchors_separators_wildcards_and_literals(spark):
    urls_by_pattern = {
        "||ads.": ["ads.a.org/", "x.ADS.a.org"],
        "|start.org/x": ["start.org/xy"],
        ".exe|": ["a.org/setup.EXE", "a.org/b.exe#top"],
        "/login^": ["a.org/login", "a.org/login/", "a.org/login?to=1"],
        "/banner/*/img": ["a.org/banner/1/2/imgs"],
        "casino": ["a.org/megacasinos"],
        "/a+(b)[c]$\\E": ["a.org/a+(b)[c]$\\E"],
        None: [
            "bads.org/ads.",
            "re.start.org/x",
            "a.org/b.exe?",
            "a.org/logins",
            "a.org/aab",
        ],
    }
    expected = [
        (rule, f"https://{url}")
        for rule, urls in urls_by_pattern.items()
        for url in urls
    ]
    rules = make_pattern_rules(spark, *((rule, "block") for rule in urls_by_pattern))
    classified = classify_urls(pages(spark, [url for _, url in expected]), rules)
    assert [row.rule for row in classified.orderBy("page_id").collect()] == [
        r for r, _ in expected
    ]


def test_site_rules_override_patterns_and_ties_resolve_to_block(spark):
    rules = compile_site_rules(
        make_df(spark, [("a.org", None, "allow")], SITE_RULE_SCHEMA)
    ).union(
        make_pattern_rules(
            spark, ("/long/path/", "block"), ("/x/", "allow"), ("/y/", "block")
        )
    )
    rows = [
        (1, "h://a.org/long/path/"),
        (None, "h://b.org/y/x/"),
        *[(2, "h://b.org/")] * 2,
    ]
    classified = classify_urls(
        make_df(spark, rows, "page_id bigint, url string"), rules, default="review"
    )
    expected = [(1, "allow"), (2, "review"), (2, "review"), (None, "block")]
    assert sort_rows(classified.select("page_id", "verdict")) == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    postings = make_df(
        spark, [("com",)] * 9 + [("en",)] * 5 + [("shop",)], "token string"
    )
    rules = make_pattern_rules(
        spark, *((p, "block") for p in ("||shop.com/en/", "shop.com/en/*x^", "free"))
    )
    assert sort_rows(build_rule_index(rules, postings).select("rule", "token")) == [
        ("free", ""),
        ("shop.com/en/*x^", "en"),
        ("||shop.com/en/", "shop"),
    ]


@pytest.mark.parametrize("urls", [[], ["h://a.org/"]])
def test_handles_empty_pages_or_rules(spark, urls):
    classified = classify_urls(pages(spark, urls), make_pattern_rules(spark))
    assert [row.verdict for row in classified.collect()] == ["allow"] * len(urls)


def test_plan_blocks_unwanted_site_categories_without_false_positives(spark, tmp_path):
    # Synthetic URLs for this test.
    blocked = "m.casino-win free-bets POKER adult-x xxx cheap-pills buy-viagra".split()
    blocked += "ads ads-track eu.adserver tracker www.spam-farm".split()
    allowed = "alphabets downloads roads-north essex adult-education spillsbury track-club".split()
    expected = {f"https://{name}.example.com/en/1": "block" for name in blocked}
    expected |= {f"https://{name}.example.com/en/1": "allow" for name in allowed}
    expected |= {
        "https://example.casino:8080": "block",
        "https://example.com/wp-admin/": "block",
        "https://example.com/en/the-casino-heist.html?from=free-bets.example.com": "allow",
        "https://example.com/en/1?page=2&ref=x": "allow",
        "https://casino.example.org/fr/1": "allow",
    }
    pages(spark, expected).select("page_id", "url").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = plans.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert dict(zip(expected, (row.verdict for row in actual), strict=True)) == expected


def test_plan_matches_reference_sql(spark, medium_data):
    actual = plans.url_verdicts(spark, medium_data)
    assert_same_rows(actual, run_sql(medium_data, plans_sql.URL_VERDICTS))
