import random

import pytest

from rillet.llm.url_filter import RULE_SCHEMA, apply_url_rules
from rillet.plans.small import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("example.com", "/priv", "block"),
    ("tie.example", "/", "allow"),
    ("tie.example", "/", "block"),
    ("whole.example", None, "block"),
]

LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/b" * 50_000

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "http://A.example.NET/en/x?q=/de#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://net.example/r?u=http://a.net/", "net.example", "/r", None, "allow"),
    ("://.net/\n", ".net", "/\n", "net/", "block"),
    (
        "http://É.example.com/private",
        "É.example.com",
        "/private",
        "example.com/priv",
        "block",
    ),
    ("http://tie.example/", "tie.example", "/", "tie.example/", "block"),
    ("http://whole.example", "whole.example", "", "whole.example", "block"),
    (f"x://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judge(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string")
    )
    return apply_url_rules(pages, create_small_df(spark, rules, RULE_SCHEMA), **options)


def test_url_parsing_and_rule_precedence(spark):
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    result_df = judge(
        spark, [(page_id, case[0]) for page_id, case in indexed_cases], RULES
    )
    assert_same_rows(
        result_df, [(page_id, *case[1:]) for page_id, case in indexed_cases]
    )


def test_matches_brute_force_with_prefix_collisions_and_no_broadcast(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(0)

    def generate_address(max_labels):
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [(*generate_address(3), rng.choice(["allow", "block"])) for _ in range(600)]
    addresses = [generate_address(4) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(rule[0] + rule[1]), len(rule[0]), rule[2], rule[0] + rule[1])
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(addresses)
    ]
    assert_same_rows(
        judge(spark, pages, rules, default="block", prefix_bytes=1), expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert judge(spark, [], RULES).count() == 0
    assert_same_rows(
        judge(spark, [(1, "http://a.net/")], []), [(1, "a.net", "/", None, "allow")]
    )


def test_rejects_invalid_rules(spark):
    with pytest.raises(ValueError, match="3 rules"):
        judge(
            spark,
            [],
            [(None, "/", "block"), ("net", "/", None), ("a.net/x", "/", "allow")],
        )
