"""Test URL filters against a brute-force evaluation of every rule on every URL."""

import re
from itertools import product
from random import Random

from flightlake.llm import queries, urls
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    plan_uses_python,
    with_conflicting_columns,
    write_tables,
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "page_id long, url string")
    )


def parse_url(url: str | None) -> tuple[str, str, str]:
    match = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "")
    return (
        (match[1].encode().lower().decode(), match[2], match[3])
        if match
        else ("", "", "")
    )


def brute_force_classify_url(url: str | None, site_rules, pattern_rules) -> tuple:
    host, path, query = parse_url(url)
    matches = [
        (True, len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in site_rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    wildcard_regexes = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    for verdict, pattern in pattern_rules:
        regex = "(?isa)" + "".join(
            wildcard_regexes.get(char, re.escape(char)) for char in pattern
        )
        if re.search(regex, host + path + query):
            matches.append((False, len(pattern), verdict, pattern))
    is_site, _, verdict, name = max(
        matches, default=(False, 0, "allow" if host else "block", None)
    )
    return host, path, name if is_site else None, None if is_site else name, verdict


def build_edge_case_urls() -> list[str | None]:
    hosts = "example.com WWW.Example.COM a.www.example.com wwww.example.com notexample.com com net"
    hosts += " a.net a.net:80 anet a.org casino-win.a.org casino.com occasino.org É.net me@a.com"
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/es/1?to=://b.com/#x",
        "/fr/\n",
        "?/es/",
        "#/en/",
    ]
    edge_cases = [
        None,
        "",
        "example.com/en/",
        "://",
        "http:///en/",
        "a://b.net/es/" + "x/" * 50_000,
    ]
    return edge_cases + [
        f"https://{host}{path}" for host, path in product(hosts.split(), paths)
    ]


def test_policy_verdicts_match_brute_force(spark, tmp_path):
    page_urls = build_edge_case_urls()
    folder = write_tables(tmp_path, pages=create_pages_df(spark, enumerate(page_urls)))
    verdicts_df = queries.url_verdicts(spark, folder)
    rows = collect_by_id(
        verdicts_df.select("page_id", "host", "path", "rule", "pattern_rule", "verdict")
    )
    pattern_rules = [("block", pattern) for pattern in urls.UNWANTED_PATTERNS]
    results_by_url = {url: rows[n][1:] for n, url in enumerate(page_urls)}
    assert results_by_url == {
        url: brute_force_classify_url(url, queries.SITE_POLICY, pattern_rules)
        for url in page_urls
    }
    assert results_by_url["https://wwww.example.com/en/"][2:] == (
        "example.com/en/",
        None,
        "block",
    )
    assert results_by_url["https://casino-win.a.org/"][2:] == (
        None,
        "^casino^",
        "block",
    )
    assert results_by_url["https://casino.com/"][2:] == ("com/", None, "allow")
    assert not plan_uses_python(verdicts_df)


def test_random_rules_match_brute_force_without_broadcast_joins(spark, no_broadcasts):
    rng = Random(0)
    page_urls = build_edge_case_urls()[6:]
    verdicts = ["allow", "block"]
    parts = [*"^^**./?", "example", "com", "en", "E", "casino", "net", "a"]
    pattern_rules = [
        (rng.choice(verdicts), "".join(rng.choices(parts, k=4))) for _ in range(200)
    ]
    site_rules = [
        ("allow", "a.net", "/e"),
        ("block", "a.net", "/e"),
        ("block", "a.org", ""),
    ]
    site_rows = [*site_rules, ("block", None, "/")]
    sites_df = create_local_df(
        spark, site_rows, "verdict string, host string, path string"
    )
    pattern_rows = [*pattern_rules, (None, "a"), ("block", None)]
    patterns_df = create_local_df(spark, pattern_rows, "verdict string, pattern string")
    rules_df = urls.build_site_rules(sites_df).unionByName(
        urls.build_pattern_rules(patterns_df)
    )
    rows = collect_by_id(
        urls.classify_urls(create_pages_df(spark, enumerate(page_urls)), rules_df)
    )
    expected = [
        brute_force_classify_url(url, site_rules, pattern_rules) for url in page_urls
    ]
    assert [rows[n][1:] for n in sorted(rows)] == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rows = [("block", "^common^odd^"), ("block", "odd/common/od"), ("block", "part")]
    rules_df = urls.build_pattern_rules(
        create_local_df(spark, rows, "verdict string, pattern string")
    )
    tokens_df = create_local_df(
        spark, [("common",), ("common",), ("odd",), *[("",)] * 2], "token string"
    )
    index = dict(
        urls.index_rules(rules_df, tokens_df).select("name", "token").collect()
    )
    assert index == {"^common^odd^": "odd", "odd/common/od": "common", "part": ""}


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rules_df = urls.build_unwanted_rules(spark)
    rows = [(1, "a://poker.org"), (1, "a://poker.org"), (None, "a://b.org")]
    results = urls.classify_urls(create_pages_df(spark, rows), rules_df).collect()
    assert sorted(row.verdict for row in results) == ["allow", "block"]
    assert urls.classify_urls(create_pages_df(spark, []), rules_df).collect() == []
    assert (
        urls.classify_urls(create_pages_df(spark, rows[:1]), rules_df.limit(0))
        .first()
        .verdict
        == "allow"
    )
