import random

import pytest

from ledgerlake.llm.recipe import URL_RULES
from ledgerlake.llm.url_filter import filter_allowed_pages, classify_urls
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_as_dict, sort_rows, rows


def pages(spark, urls):
    return add_conflicting_columns(
        create_local_df(spark, urls, "page_id long, url string")
    )


def make_rules_df(spark, rules):
    return create_local_df(spark, rules, "host string, path string, verdict string")


def test_url_parsing_and_rule_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        "a/b://com/de/?u=http://org/": ("com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, enumerate(expected)), make_rules_df(spark, URL_RULES)
    )
    assert sorted(rows(classified_df)) == [
        (n, *outcome) for n, outcome in enumerate(expected.values())
    ]


def test_full_digest_resolves_hash_prefix_collisions(spark, any_size):
    rng = random.Random(0)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [generate_host_and_path(6) for _ in range(300)]
    classified_df = classify_urls(
        pages(spark, enumerate(f"x://{h}{p}" for h, p in url_parts)),
        make_rules_df(spark, rules),
        prefix_bytes=1,
    )
    for page_id, host, path, rule, verdict in rows(classified_df):
        matching_rules = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (host, path) == url_parts[page_id]
        assert (verdict, rule) == max(matching_rules, default=(0, "allow", None))[1:]


def test_handles_nulls_duplicates_and_long_urls(spark):
    rules_df = make_rules_df(
        spark,
        [
            ("A.org", None, "allow"),
            (None, "/", "allow"),
            ("", "", "allow"),
            ("b.org", "/", None),
        ],
    )
    allowed = [
        (None, "x://a.org"),
        (1, "x://" + "w." * 50_000 + "a.org/" + "p" * 100_000),
        *[(2, "x://a.org/")] * 2,
    ]
    pages_df = pages(spark, [*allowed, (3, "x://b.org/"), (4, None)])
    filtered_df = filter_allowed_pages(pages_df, rules_df, default="block")
    assert filtered_df.columns == pages_df.columns
    assert rows(filtered_df, "page_id", "url") == sort_rows(allowed)


def test_handles_empty_input_and_rejects_invalid_default(spark):
    assert rows(classify_urls(pages(spark, []), make_rules_df(spark, URL_RULES))) == []
    assert collect_as_dict(
        classify_urls(pages(spark, [(1, "x://a/")]), make_rules_df(spark, [])),
        "page_id",
        "verdict",
    ) == {1: "allow"}
    with pytest.raises(ValueError, match="default"):
        classify_urls(pages(spark, []), make_rules_df(spark, []), default="maybe")
