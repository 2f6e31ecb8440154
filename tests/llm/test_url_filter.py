import random

import pytest

from fleet_telemetry.llm.url_filter import (
    CRAWL_POLICY,
    extract_declared_aliases,
    apply_url_rules,
    create_rule_table,
    url_verdicts,
)
from tests.llm.corpus import collect_by_id, with_colliding_columns
from tests.support import create_df, get_physical_plan, values

PAGE_SCHEMA = "url string, html string"
REDIRECT_SCHEMA = "url string, target string"
BLOCKED_URL = "http://a.example.org/es/1"


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def run_url_filter(spark, pages, redirects=(), rules=CRAWL_POLICY):
    pages = with_colliding_columns(create_df(spark, pages, PAGE_SCHEMA))
    return apply_url_rules(
        pages,
        create_rule_table(spark, rules),
        create_df(spark, redirects, REDIRECT_SCHEMA),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/Ä?x#y": (
            "www.example.org",
            "/es/Ä",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/fr/\n?u=a://b": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://{'a.' * 20_000}com/de/": (
            f"{'a.' * 20_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [(url, None) for url in expected] * 2).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == 2 * len(expected)


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "a.net/"),
        ("allow", "net/xy"),
        ("block", "B.net"),
        ("ban", "net/"),
        ("block", None),
    ]
    verdicts_df = run_url_filter(
        spark,
        [(f"http://{url}", "") for url in ("a.net/xy", "a.net/z", "b.net", "c.net/")],
        rules=rules,
    )
    assert values(verdicts_df, "verdict", by=["url"]) == [
        "allow",
        "block",
        "block",
        "allow",
    ]


def test_extracts_and_resolves_alias_links(spark):
    targets = {
        make_canonical_link("/x?a=1&amp;b=2"): "https://h.net/x?a=1&b=2",
        make_canonical_link("../y/./z"): "https://h.net/a/y/z",
        make_canonical_link("../../../y"): "https://h.net/y",
        make_canonical_link("//o.net/"): "https://o.net/",
        make_canonical_link("?q"): "https://h.net/a/b/c?q",
        "<LINK HREF=http://o.net/1 REL=canonical>": "http://o.net/1",
        """<meta content="0; URL='next'" http-equiv="Refresh">""": "https://h.net/a/b/next",
        "<p>" * 200_000 + make_canonical_link("/end"): "https://h.net/end",
        make_canonical_link("mailto:a@b"): None,
        make_canonical_link("#top"): None,
        '<link rel="stylesheet" href="/s.css">': None,
        f"<!-- {make_canonical_link('/no')} --><script>'{make_canonical_link('/no')}'</script>": None,
    }
    pages = [(f"https://h.net/a/b/c?{i:02d}", html) for i, html in enumerate(targets)]
    assert values(
        extract_declared_aliases(create_df(spark, pages, PAGE_SCHEMA)),
        "target",
        by=["url"],
    ) == list(targets.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        ("http://m.net/1", make_canonical_link(BLOCKED_URL)),
        ("https://M.net/1?utm_source=feed#top", None),
        ("http://m.net/1?page=2", None),
        ("http://short.net/x", None),
        ("http://ok.com/fr/1", make_canonical_link(BLOCKED_URL)),
        ("http://loop.net/", make_canonical_link("/")),
    ]
    redirects = [
        ("http://short.net/x", "http://hop.net/"),
        ("http://hop.net/", "http://m.net/1"),
        (None, BLOCKED_URL),
    ]
    rows_by_url = collect_by_id(run_url_filter(spark, pages, redirects), "url")
    assert [rows_by_url[url].verdict for url, _ in pages] == [
        "block",
        "block",
        "allow",
        "block",
        "allow",
        "allow",
    ]
    assert (
        rows_by_url["http://short.net/x"].rule,
        rows_by_url["http://short.net/x"].blocked_alias,
    ) == (None, BLOCKED_URL)


@pytest.mark.usefixtures("tight_limits")
def test_propagation_through_redirect_chains_and_hub_matches_flood_fill_without_broadcast(
    spark,
):
    urls = [f"https://s.net/{i}" for i in range(150)]
    rng = random.Random(1)
    redirects = [
        *zip(urls[:12], urls[1:13]),
        *((url, urls[50]) for url in urls[50:100]),
        (BLOCKED_URL, urls[0]),
    ]
    redirects += [(urls[12], urls[70])] + [
        tuple(rng.sample(urls[95:], 2)) for _ in range(25)
    ]
    reachable = {BLOCKED_URL}
    for _ in redirects:
        reachable |= {
            url for edge in redirects if reachable & set(edge) for url in edge
        }
    verdicts_df = run_url_filter(spark, [(url, "") for url in urls], redirects)
    assert set(values(verdicts_df.filter("verdict = 'block'"), "url")) == reachable - {
        BLOCKED_URL
    }


def test_handles_empty_pages_and_rules(spark):
    assert run_url_filter(spark, []).collect() == []
    assert values(run_url_filter(spark, [(BLOCKED_URL, "")], rules=[]), "verdict") == [
        "allow"
    ]


def test_job_evaluates_every_page_without_python_udfs(spark, small_fleet):
    verdicts_df = url_verdicts(spark, small_fleet)
    assert verdicts_df.count() == 50 and set(values(verdicts_df, "verdict")) == {
        "allow",
        "block",
    }
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )
