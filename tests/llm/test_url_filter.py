import random
import re

import pytest

from pubsync.llm.url_filter import compile_rules, classify_urls
from tests.llm.corpus import (
    get_physical_plan,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)

RULES = "host string, path string, verdict string"
PAGES = "page_id bigint, url string"


def collect_verdicts(spark, rules, urls, **options):
    index = compile_rules(table(spark, rules, RULES), **options)
    result = classify_urls(table(spark, enumerate(urls), PAGES), index).orderBy(
        "page_id"
    )
    return [(row.host, row.path, row.rule, row.verdict) for row in result.collect()]


def test_returns_expected_host_path_and_verdict(spark):
    rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("É.test", "/ü", "block"),
    ]
    cases = {
        "HTTP://M.Example.NET/en/A?x=/#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "a://net/b://c/\nd": ("net", "/b://c/\nd", "net/", "block"),
        "http://É.TEST/über": ("É.test", "/über", "É.test/ü", "block"),
        "http://é.test/über": ("é.test", "/über", None, "allow"),
        "http://net/" + "x" * 200_000: ("net", "/" + "x" * 200_000, "net/", "block"),
        f"http://{'a.' * 500_000}net/": ("a." * 500_000 + "net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_verdicts(spark, rules, cases) == list(cases.values())


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_matches_brute_force_even_with_hash_collisions(spark, digest_bits):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, 4)))
        return host, "".join(rng.choices(["/x", "/xy", "/"], k=rng.randint(0, 3)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    host_path_pairs = [generate_host_and_path() for _ in range(600)]

    def build_expected_row(host, path):
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )

    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    urls = [f"https://{host}{path}" for host, path in host_path_pairs]
    result = collect_verdicts(
        spark, rule_rows, urls, segment_rules=40, digest_bits=digest_bits
    )
    assert result == [build_expected_row(*pair) for pair in host_path_pairs]
    assert {rule is None for _, _, rule, _ in result} == {True, False}


def test_handles_conflicting_duplicate_and_malformed_rules(spark):
    rules = [
        ("both.test", "/", "allow"),
        ("BOTH.test", "/", "block"),
        ("whole.test", None, "block"),
        ("whole.test", None, "block"),
        ("open.tes", "t/", "block"),
        ("open.test/", "", "block"),
        ("open.test", "/", None),
        (None, "/", "block"),
    ]
    urls = ["x://both.test/", "x://whole.test", "x://open.test/"]
    actual = [row[2:] for row in collect_verdicts(spark, rules, urls)]
    assert actual == [("both.test/", "block"), ("whole.test", "block"), (None, "allow")]


def test_handles_empty_rules_and_empty_pages(spark):
    assert collect_verdicts(spark, [], ["x://a/"]) == [("a", "/", None, "allow")]
    assert collect_verdicts(spark, [("a", "/", "block")], []) == []


def test_persisted_index_classifies_duplicate_rows_with_conflicting_columns_in_one_pass(
    spark, tmp_path
):
    compile_rules(table(spark, [("a", "/", "allow")], RULES), tmp_path / "rules")
    index = compile_rules(table(spark, [], RULES), tmp_path / "rules")
    pages_df = table(spark, [(None, "x://a/"), (None, "x://a/"), (1, "x://b/")], PAGES)
    result = classify_urls(
        add_conflicting_columns(pages_df, "host", "verdict"), index, default="block"
    )
    assert collect_sorted_rows(result.select("verdict")) == [
        ("allow",),
        ("allow",),
        ("block",),
    ]
    assert result.first()["row"] == {1: "row"}
    assert re.findall("ArrowEvalPython|Exchange", get_physical_plan(result)) == [
        "ArrowEvalPython"
    ]


def test_index_works_on_filesystem_accessible_only_through_spark(spark, mounted_folder):
    actual = collect_verdicts(
        spark, [("a", "/", "block")], ["x://b.a/"], output=mounted_folder
    )
    assert actual == [("b.a", "/", "a/", "block")]
