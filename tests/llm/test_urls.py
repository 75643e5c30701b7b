"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

import pytest

from feedhouse.llm import queries, tables
from feedhouse.llm.urls import apply_url_rules
from tests.compare import assert_matches_sql, rows, table
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_url_verdicts_match_sql_on_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), queries.URL_VERDICTS_SQL, data_dir
    )


def test_url_parsing_and_rule_precedence(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/fr/" + "b/" * 20_000
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/http://com/": ("net", "/es/http://com/", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        f"://{long_host}{long_path}": (long_host, long_path, "net/fr/", "block"),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        table(spark, PAGES, list(enumerate(cases)) * 2), "host", "verdict"
    )
    result_df = apply_url_rules(pages, table(spark, RULES, queries.URL_RULES * 2))
    expected = sorted(
        [(page_id, *outcome) for page_id, outcome in enumerate(cases.values())] * 2
    )
    assert rows(result_df, "page_id", "host", "path", "rule", "verdict") == expected
    assert_columns_preserved(result_df)


@pytest.mark.parametrize(("prefix_bytes", "broadcast_bytes"), [(1, 0), (4, 10**6)])
def test_resolves_hash_prefix_collisions_by_full_digest(
    spark, monkeypatch, prefix_bytes, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_host_path():
        host = ".".join(rng.choices("abcde", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    pages = [generate_host_path() for _ in range(400)]
    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matches = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((page_id, *max(matches, default=(0, "block", None))[1:]))
    urls = table(
        spark, PAGES, enumerate(f"http://{host}{path}" for host, path in pages)
    )
    result_df = apply_url_rules(urls, table(spark, RULES, rules), "block", prefix_bytes)
    assert rows(result_df, "page_id", "verdict", "rule") == expected


def test_edge_case_rules_and_empty_tables(spark):
    pages = table(
        spark, PAGES, [(None, "http://a.test"), (1, "http://b.test/"), (2, None)]
    )
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("b.test", "/", None)]
    rules = table(spark, RULES, [("A.test", None, "block"), *invalid_rules])
    assert rows(apply_url_rules(pages, rules), "page_id", "verdict") == [
        (None, "block"),
        (1, "allow"),
        (2, "allow"),
    ]
    assert (
        rows(apply_url_rules(pages, rules.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 3
    )
    assert rows(apply_url_rules(pages.limit(0), rules)) == []
