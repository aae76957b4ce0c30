import random

from tallyhouse.llm import jobs
from tallyhouse.llm.tables import BROADCAST_LIMIT_CONF
from tallyhouse.llm.url_filter import evaluate_urls
from tests.llm.corpus import create_df, with_extra_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_multiset

PAGES_DDL = "page_id bigint, url string, html string"
RULES_DDL = "verdict string, host string, path string"
REDIRECTS_DDL = "url string, target string"


def test_sample_url_verdicts_match_sql(spark, sample_dir):
    assert assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), "url_verdicts", sample_dir
    )


def test_applies_longest_matching_rule_and_allows_unparseable_urls(spark):
    rules = [
        *jobs.URL_RULES,
        ("block", "ORG", "/fr/"),
        ("block", None, "/"),
        (None, "com", None),
    ]
    cases = [
        (
            "https://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://x.net?u=http://y.net/", "x.net", "", None, "allow"),
        ("http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
        *((url, "", "", None, "allow") for url in (None, "", "x.net/a")),
    ] * 2
    pages = with_extra_columns(
        create_df(spark, [(None, case[0], None) for case in cases], PAGES_DDL),
        "host",
        "rule",
    )
    actual = evaluate_urls(pages, create_df(spark, rules, RULES_DDL))
    assert to_multiset(actual, "host", "path", "rule", "verdict") == to_multiset(
        case[1:] for case in cases
    )


def test_blocks_propagate_through_declared_aliases_except_to_allowlisted_urls(spark):
    spam_url = "http://spam.example.net/x"
    canonical_tag = f'<link href="{spam_url}?utm_source=a#b" REL=Canonical>'
    cases = [
        ("http://a.example.com/1", canonical_tag, "block"),
        (
            "https://a.example.com/b/2",
            "<meta http-equiv=refresh content='0; URL=../1'>",
            "block",
        ),
        ("http://example.org/fr/3", canonical_tag, "allow"),
        (
            "http://example.com/4",
            "<base href='//example.org/fr/'><link rel=canonical href=3>",
            "block",
        ),
        (
            "http://example.com/5",
            f"<!-- {canonical_tag} --><body>{canonical_tag}",
            "allow",
        ),
        ("http://example.com/6", "<link rel=canonical href='http://[broken'>", "allow"),
        ("http://a.example.com/1?page=2", "", "allow"),
        (None, canonical_tag, "allow"),
    ]
    pages = create_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES_DDL
    )
    actual = sorted(
        evaluate_urls(pages, create_df(spark, jobs.URL_RULES, RULES_DDL)).collect()
    )
    assert [row.verdict for row in actual] == [verdict for *_, verdict in cases]
    assert (actual[1].rule, actual[1].blocked_alias) == (
        None,
        f"{spam_url}?utm_source=a#b",
    )


def test_redirect_chains_cycles_and_stars_match_flood_fill(spark, configure):
    configure({BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    sites = rng.choices(
        ["example.com", "example.net", "example.org/fr"], [30, 1, 3], k=300
    )
    urls = [f"http://{site}/{page_id}" for page_id, site in enumerate(sites)]
    edges = [
        *zip(urls[:30], urls[1:30] + urls[:1]),
        *((url, urls[30]) for url in urls[30:130]),
    ]
    edges += [tuple(rng.sample(urls[130:], 2)) for _ in range(70)] + [(urls[0], None)]
    reachable_urls = {url for url in urls if ".net" in url}
    for _ in urls:
        reachable_urls.update(
            *(edge for edge in edges if reachable_urls.intersection(edge))
        )
    pages = [(page_id, url, None) for page_id, url in enumerate(urls) if page_id % 4]
    rules = create_df(spark, jobs.URL_RULES, RULES_DDL)
    redirects = create_df(spark, edges, REDIRECTS_DDL)
    actual = evaluate_urls(create_df(spark, pages, PAGES_DDL), rules, redirects)
    expected = [
        (page_id, url in reachable_urls and ".org" not in url)
        for page_id, url, _ in pages
    ]
    assert_rows_equal(
        to_multiset(actual, "page_id", "verdict = 'block'"), to_multiset(expected)
    )


def test_empty_tables(spark):
    pages = create_df(spark, [(1, "http://net/", "")], PAGES_DDL)
    rules = create_df(spark, jobs.URL_RULES, RULES_DDL)
    assert to_multiset(evaluate_urls(pages, rules.limit(0)), "verdict") == to_multiset(
        [("allow",)]
    )
    assert evaluate_urls(pages.limit(0), rules).collect() == []
