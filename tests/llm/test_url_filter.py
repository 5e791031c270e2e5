"""Tests for the URL filter rules and classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.fitting import minimize
from rollbook.llm.url_filter import UrlModel, UrlRule, classify_urls, train_url_model
from tests.llm.corpus import collect_by_id, documents, get_executed_plan, random_words

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("allow", "tie.test"),
    UrlRule("block", "tie.test"),
]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/" + "é" * 200_000
    expected = {
        "https://A.Example.COM/en/X?q=/a#b": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://É.com:80/a\nb://c": ("É.com:80", "/a\nb://c", None, "block"),
        "://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        f"http://x.com{long_path}": ("x.com", long_path, "com/", "allow"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    urls_df = documents(spark, [(url,) for url in expected] * 2, "url string")
    urls_df = urls_df.withColumns(dict.fromkeys(["host", "rule", "verdict"], F.lit(1)))
    classified_df = classify_urls(urls_df, UrlModel((1.0, 1.0)), RULES)
    assert (
        collect_by_id(classified_df, "host", "path", "rule", "verdict", key="url")
        == expected
    )
    assert classified_df.count() == 2 * len(expected)
    assert not any(
        keyword in get_executed_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas", "Join")
    )


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(5)

    def make_example(is_blocked):
        topic = rng.choice(
            ["casino", "pills"] if is_blocked else ["school", "museum", "news"]
        )
        prefix, suffix, path = random_words(rng, 3)
        return f"https://{prefix}{topic}{suffix}.test/{path}", is_blocked

    examples = [make_example(n % 3 == 0) for n in range(500)]
    train_rows = [*examples[:300], (None, True), ("https://casino.test/", None)]
    model = train_url_model(
        documents(spark, train_rows, LABELLED_URLS_SCHEMA), buckets=2048, steps=8
    )
    classified_df = classify_urls(
        documents(spark, examples[300:], LABELLED_URLS_SCHEMA), model
    )
    assert classified_df.where("(verdict = 'block') != blocked").count() <= 2


def test_model_trained_on_empty_input_allows_all_urls(spark):
    empty_df = documents(spark, [], LABELLED_URLS_SCHEMA)
    model = train_url_model(empty_df, buckets=16)
    row = classify_urls(
        documents(spark, [("http://a.test/", True)], LABELLED_URLS_SCHEMA), model
    ).first()
    assert (row.block_probability, row.verdict) == (0.5, "allow")
    assert classify_urls(empty_df, model).isEmpty()


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 1.0])

    def loss_and_gradient(x):
        return curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)

    assert minimize(loss_and_gradient, np.zeros(3), steps=50) == pytest.approx(
        optimum, abs=1e-4
    )
