import random
import re

import pytest

from showbill.llm.jobs import SITE_RULES
from showbill.llm.url_filter import index_rules, classify_urls, parse_rules
from tests.llm.samples import LOWER_ASCII, table

pytestmark = pytest.mark.side_by_side

RULES = "host string, path string, verdict string"


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = table(spark, list(enumerate(urls)), "page_id long, url string")
    return [
        tuple(row)[1:]
        for row in sorted(
            classify_urls(pages_df, table(spark, rules, RULES), **options).collect()
        )
    ]


def brute_force_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(LOWER_ASCII), slash + path

    def compile_glob(pattern):
        return re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)

    domains = [host, *(host[i + 1 :] for i, char in enumerate(host) if char == ".")]
    matches = [
        (
            len(host_pattern + path_prefix),
            verdict == "block",
            host_pattern + path_prefix,
            verdict,
        )
        for host_pattern, path_prefix, verdict in rules
        if any(map(compile_glob(host_pattern).fullmatch, domains))
        and compile_glob(path_prefix).match(path)
    ]
    return host, path, *max(matches, default=(0, 0, None, "allow"))[2:]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://a.com?to=http://b.com/de/": ("a.com", "", None, "allow"),
        "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
        "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    lines = [(line,) for line in (*SITE_RULES, "# block org/", "", None)]
    rules = parse_rules(table(spark, lines, "value string")).collect()
    assert len(rules) == len(SITE_RULES)
    assert get_url_verdicts(spark, list(expected), rules) == list(expected.values())


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def rand_str(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    rules = [
        (
            rand_str(["a", "b", ".", "-", "*", "é"], 3),
            rng.choice(["", "/" + rand_str("ab/*.(+", 3)]),
            verdict,
        )
        for verdict in ["allow", "block"] * 60
    ]
    urls = [
        f"x://{rand_str('abB.-é', 5)}/{rand_str('ab/.(+?', 5)}" for _ in range(500)
    ] + ["x://a/" + "b/" * 50_000]
    assert get_url_verdicts(spark, urls, rules) == [
        brute_force_verdict(url, rules) for url in urls
    ]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [
        ("shop.com", "/cart/it", "block"),
        ("*shop.com", "/", "block"),
        ("*", "/x", "block"),
    ]
    tokens_df = spark.createDataFrame(
        [("com",)] * 3 + [("shop",)] * 2 + [("cart",)], "token string"
    )
    index_df = index_rules(table(spark, rules, RULES), tokens_df)
    assert dict(index_df.select("rule", "token").collect()) == {
        "shop.com/cart/it": "cart",
        "*shop.com/": "com",
        "*/x": "",
    }


def test_handles_nulls_duplicates_and_conflicting_rules(spark):
    rules = [
        ("A.com", None, "allow"),
        ("a.com", "", "block"),
        (None, "/", "allow"),
        ("a.com", "/x", None),
    ]
    pages_df = table(
        spark,
        [(1, "x://a.com/x"), (1, "x://a.com/x"), (None, "x://b.com")],
        "page_id long, url string",
    )
    actual = (
        classify_urls(pages_df, table(spark, rules, RULES), default="review")
        .orderBy("page_id")
        .collect()
    )
    assert [(row.page_id, row.verdict) for row in actual] == [
        (None, "review"),
        (1, "block"),
        (1, "block"),
    ]


def test_empty_tables(spark):
    assert get_url_verdicts(spark, [], [("org", "/", "block")]) == []
    assert get_url_verdicts(spark, ["x://a.com/"], []) == [
        ("a.com", "/", None, "allow")
    ]
