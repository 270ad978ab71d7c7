"""Tests for URL rules and the n-gram classifier. All sites are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from pricelake.llm import queries
from pricelake.llm.urls import fit_url_model, classify_urls
from tests.llm.made_up import generate_text

LABELLED_SCHEMA = "url string, blocked boolean"
# Each case is a URL followed by its expected host, path, rule and verdict.
RULE_CASES = [
    (
        "https://A.Example.COM/en/X?y#z",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, "allow"),
    ("a://net/fr/b://c\n#d", "net", "/fr/b://c\n", "net/fr/", "block"),
    ("http://É.example.net/de/", "É.example.net", "/de/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        "x://a.net/es/" + "é" * 300_000,
        "a.net",
        "/es/" + "é" * 300_000,
        "net/es/",
        "block",
    ),
]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        spark.createDataFrame([(None, True), ("http://a.org/", None)], LABELLED_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    pages_df = spark.createDataFrame([row[:1] for row in RULE_CASES * 2], "url string")
    classified_df = classify_urls(
        pages_df.withColumn("host", lit(0)), untrained, queries.URL_RULES
    )
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == RULE_CASES * 2
    )
    assert classify_urls(pages_df.limit(0), untrained).isEmpty()


def test_model_classifies_unseen_sites_by_host_and_path(spark):
    rng, rows = random.Random(0), []
    for page_id in range(900):
        site = generate_text(page_id, 1).strip(".")
        path = generate_text(-page_id - 1, 1).strip(".")
        category = page_id % 3
        site += rng.choice(["-casino", "pills", "-bets"]) if category == 1 else ""
        path += "/keygen" if category == 2 else ""
        rows.append(
            (page_id, f"https://{site}.example.org/{path}/{page_id}", category > 0)
        )
    pages_df = spark.createDataFrame(rows, f"page_id long, {LABELLED_SCHEMA}")
    verdicts_df = queries.classify_page_urls(
        pages_df.filter("page_id >= 600"), pages_df.filter("page_id < 600")
    )
    is_correct = [
        (row.verdict == "block") == rows[row.page_id][2]
        for row in verdicts_df.collect()
    ]
    assert len(is_correct) == 300 and sum(is_correct) >= 294
