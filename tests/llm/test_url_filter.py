import pickle
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citymetrics.llm import url_filter
from citymetrics.llm.queries import URL_RULES
from citymetrics.llm.url_filter import UrlRule, build_trie, classify_urls, longest_match
from tests.llm.corpus import make_df

RULES = list(map(UrlRule.parse, URL_RULES))
VERDICTS = st.sampled_from(["allow", "block"])
HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("x/", max_size=4).map("/".__add__)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.builds(UrlRule, VERDICTS, HOSTS, PATHS)), HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_match = max(
        matching_rules,
        key=lambda r: (len(r.host), len(r.path), r.verdict),
        default=None,
    )
    expected = best_match and (best_match.host + best_match.path, best_match.verdict)
    assert longest_match(build_trie(rules), host, path) == expected


def test_large_blocklist_serializes_compactly():
    trie = build_trie(
        UrlRule("block", f"site{number}.example", "/") for number in range(10_000)
    )
    assert len(pickle.dumps(trie)) < 20 * 10_000
    assert longest_match(trie, "www.site7.example", "/a") == ("site7.example/", "block")


def test_classifies_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 100_000
    expected = [
        (
            "HTTP://W.Example.ORG/en/17?q=/",
            "w.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27#/es/", "example.org", "/en/27", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("://com/de/?to=http://org/", "com", "/de/", "com/de/", "block"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")),
    ]
    conflicting_columns = ("host", "path", "rule", "verdict")
    pages = make_df(
        spark, [case[:1] for case in expected], "url string", *conflicting_columns
    )
    assert Counter(map(tuple, classify_urls(pages, RULES).collect())) == Counter(
        expected
    )


def test_handles_empty_inputs_and_enforces_rule_limits(spark, monkeypatch):
    pages = make_df(spark, [("http://example.org/",)], "url string")
    assert classify_urls(pages.limit(0), RULES).collect() == []
    assert classify_urls(pages, [], default="block").first().verdict == "block"
    monkeypatch.setattr(url_filter, "MAX_CHARACTERS", 20)
    with pytest.raises(ValueError, match="At most 20 characters"):
        classify_urls(pages, RULES)
    monkeypatch.setattr(url_filter, "MAX_RULES", 4)
    with pytest.raises(ValueError, match="At most 4"):
        classify_urls(pages, RULES)
