"""Tests for URL rules and learned path templates on synthetic sites."""

import re

import pytest
from pyspark.sql.functions import col

from reviewmill.llm.queries import URL_RULES
from reviewmill.llm.url_filter import Rule, classify_urls, contains_spam_words
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_synthetic_word
from tests.rows import make_df, get_query_plan

PAGE_SCHEMA = "page_id bigint, url string, bad boolean"


def run_url_filter(spark, labelled_urls, rules=()):
    rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    return classify_urls(documents(spark, rows, PAGE_SCHEMA), col("bad"), rules)


def test_parses_host_and_path_and_applies_longest_matching_rule(
    spark, either_ansi_mode
):
    expected = {
        "http://A.Example.NET/de/X?q=/en/": ("a.example.net", "/de/X", "net/", "block"),
        "http://a.example.net/en/1#x/y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://example.com/de/a\nb://c": (
            "example.com",
            "/de/a\nb://c",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://deep" + "/a" * 2000: ("deep", "/a" * 2000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, [(url, None) for url in expected], URL_RULES)
    assert_same_rows(
        [row[:5] for row in result_df.collect()],
        [(page_id, *row) for page_id, row in enumerate(expected.values())],
    )


def test_templates_propagate_labels_to_unlabelled_urls(spark, as_if_large):
    names = [make_synthetic_word(i) for i in range(100, 130)]
    labelled_urls = [
        *((f"http://forum/user/{name}/{name[::-1]}", True) for name in names),
        *((f"http://forum/user/staff/note{i}", False) for i in range(8)),
        *(
            (f"http://forum/{section}/{i}.html", False)
            for section in ("news", "help")
            for i in range(6)
        ),
        *(
            (f"http://shop/{language}/item/{i}", True)
            for language in ("en", "de")
            for i in range(5)
        ),
        *((f"http://blog/post/{i}", False) for i in range(9)),
        ("http://blog/odd", True),
    ]
    expected = {
        "http://forum/user/newcomer/hello": ("/user/*/*", "block"),
        "http://forum/user/staff/note99/": ("/user/staff/note{n}", "allow"),
        "http://forum/news/77.html": ("/news/{n}.html", "allow"),
        "http://shop/de/item/500": ("/*/item/{n}", "block"),
        "http://blog/odd?again": ("/odd", "allow"),
        "http://other/de/item/9233a8ec-f7c5-b09f-e594": ("/de/item/{id}", "allow"),
    }
    result_df = run_url_filter(
        spark, [*((url, None) for url in expected), *labelled_urls]
    )
    rows = result_df.orderBy("page_id").collect()
    assert [(row.template, row.verdict) for row in rows[: len(expected)]] == list(
        expected.values()
    )
    # Ten bad labels plus two pseudo-counts at the host's smoothed bad rate of 10/12.
    assert rows[3].purity == pytest.approx((10 + 2 * 10 / 12) / 12)
    assert len(rows) == len(expected) + len(labelled_urls) and not re.search(
        "Python|InArrow", get_query_plan(result_df)
    )


@pytest.mark.parametrize("levels", [3, 5])
def test_merges_nested_variable_segments_into_wildcards(spark, levels):
    paths = (
        "/".join(make_synthetic_word(100 * level + i) for level in range(levels))
        for i in range(31)
    )
    unlabelled_url, *spam_urls = (f"http://forum/user/{path}" for path in paths)
    news_rows = [(f"http://forum/news/{i}", False) for i in range(30)]
    rows = run_url_filter(
        spark, [(unlabelled_url, None), *((url, True) for url in spam_urls), *news_rows]
    ).collect()
    assert sum(row.verdict == "block" for row in rows) == 31
    expected = {("/user" + "/*" * levels, "block"), ("/news/{n}", "allow")}
    assert {(row.template, row.verdict) for row in rows} == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "http://a/1", True)] * 9
    assert [
        row.verdict
        for row in classify_urls(
            documents(spark, rows, PAGE_SCHEMA), col("bad")
        ).collect()
    ] == ["block"] * 9
    assert run_url_filter(spark, []).collect() == []


def test_merges_last_segment_of_very_deep_paths(spark):
    prefix = "/a/b" * 25_000
    labelled_urls = [
        (f"http://deep{prefix}/{leaf}", True) for leaf in ("left", "right")
    ] * 5
    result_df = run_url_filter(
        spark, [*labelled_urls, (f"http://other{prefix}/left", None)]
    ).select("host", "template", "verdict")
    assert set(result_df.collect()) == {
        ("deep", f"{prefix}/*", "block"),
        ("other", f"{prefix}/left", "allow"),
    }


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, [], [Rule("deny", "net", "/")])


def test_spam_label_matches_whole_words_and_is_null_for_empty_content(spark):
    pages_df = make_df(
        spark, "html string", [("<p>Cheap-PILLS</p>",), ("oil spills",), ("",), (None,)]
    )
    assert [
        row[0] for row in pages_df.select(contains_spam_words(col("html"))).collect()
    ] == [True, False, None, None]
