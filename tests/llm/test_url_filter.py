"""Test URL parsing, rule precedence and held-out accuracy. All URLs are synthetic."""

import itertools

from holdfast.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from holdfast.runtime import create_small_df
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

NEUTRAL_MODEL = UrlModel((0.0, 0.0))


def judged(spark, urls, model, rules=(), columns=("verdict",)):
    urls_df = create_small_df(spark, enumerate(urls), "n int, url string")
    result = classify_urls(
        with_conflicting_columns(urls_df, "host", "rule", "features"), model, rules
    )
    assert not uses_python_udf(result) and result.columns.count("host") == 1
    return [tuple(row[name] for name in columns) for row in sorted(result.collect())]


def test_parses_host_and_path(spark):
    cases = {
        "https://WWW.Example.COM/A/b?q=/x#f": ("www.example.com", "/A/b"),
        "http://Ünï.example:80": ("Ünï.example:80", ""),
        "x://a?next=http://b/c": ("a", ""),
        "://#": ("", ""),
        "ftp://a/line\nbreak": ("a", "/line\nbreak"),
        "example.com/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert judged(spark, cases, NEUTRAL_MODEL, columns=("host", "path")) == list(
        cases.values()
    )


def test_longest_matching_rule_wins_and_ties_block(spark):
    rules = [
        UrlRule("block", "net", "/"),
        UrlRule("allow", "example.net", "/en/"),
        UrlRule("allow", "a.org", "/"),
        UrlRule("block", "org", "/xy"),
    ]
    cases = {
        "http://shop.example.net/en/1": ("example.net/en/", "allow"),
        "http://example.net/english": ("net/", "block"),
        "http://notexample.net/en/1": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "http://planet/": (None, "allow"),
        "http://a.org/xy": ("org/xy", "block"),
    }
    assert judged(spark, cases, NEUTRAL_MODEL, rules, ("rule", "verdict")) == list(
        cases.values()
    )


def test_model_generalises_to_unseen_hosts_and_paths(spark):
    blocked_by_topic = {
        "casino": True,
        "pills": True,
        "garden": False,
        "library": False,
        "museum": False,
    }

    def build_labelled_urls(*words):
        templates = [
            "http://{0}-{1}.example/a",
            "http://{1}.example/{0}/b",
            "http://{1}{0}.example/",
        ]
        combinations = itertools.product(blocked_by_topic, words, templates)
        return [
            (template.format(topic, word), blocked_by_topic[topic])
            for topic, word, template in combinations
        ]

    training = [
        *build_labelled_urls("best", "my", "city"),
        (None, False),
        ("http://garden.example", None),
    ] * 2
    model = fit_url_model(
        create_small_df(spark, training, "url string, blocked boolean"), buckets=4096
    )
    held_out = [
        *build_labelled_urls("royal", "24"),
        ("http://royal-casino.example/" + "z1/" * 50_000, True),
    ]
    verdicts = judged(spark, [url for url, _ in held_out], model)
    assert verdicts == [("block" if blocked else "allow",) for _, blocked in held_out]


def test_allows_all_urls_without_training_labels(spark):
    model = fit_url_model(
        create_small_df(spark, [], "url string, blocked boolean"), buckets=8
    )
    assert judged(spark, ["http://casino.example/", None], model) == [("allow",)] * 2
    assert judged(spark, [], model) == []
