import random

from pyspark.sql.functions import lit, spark_partition_id

from retailtide.llm.prefix_sweep import with_prefix_stack
from retailtide.llm.url_filters import Rule, classify_urls, create_rules_df
from tests.building import values
from tests.llm.building import assert_ignores_extra_columns, make_df

# All hosts in this file are fictitious.
RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "NET", "/en/a-very-long-path/"),
    Rule("allow", "twice.org", None),
    Rule("block", "twice.org", ""),
    Rule("block", None, "/"),
    Rule("perhaps", "org", "/"),
]


def make_pages_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "HTTP://É.Example.NET/en/A#b?c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "http://example.net./en/": ("example.net.", "/en/", None, "allow"),
        "http://internet/x://a.net/": ("internet", "/x://a.net/", None, "allow"),
        "://a.twice.org": ("a.twice.org", "", "twice.org", "block"),
        f"ftp://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en/a-very-long-path/": (
            "example.net",
            "/en/a-very-long-path/",
            "net/en/a-very-long-path/",
            "block",
        ),
    }
    classified_df = classify_urls(
        make_pages_df(spark, [*expected] * 2), create_rules_df(spark, RULES)
    )
    assert [row[2:] for row in sorted(classified_df.collect())] == [
        *expected.values()
    ] * 2


def test_nested_rules_and_skewed_urls_match_brute_force(strained):
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    def classify_brute_force(host, path):
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return max(matching_rules, default=(0, 0, "block", None))[2:]

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_address()) for _ in range(120)
    ]
    addresses = [generate_address() for _ in range(400)] + [("a.b", "/x")] * 200
    pages_df = make_pages_df(
        strained, [f"https://{host}{path}" for host, path in addresses]
    )
    classified_df = classify_urls(
        pages_df, create_rules_df(strained, rules), default="block"
    )
    expected = [
        (page_id, *classify_brute_force(*address))
        for page_id, address in enumerate(addresses)
    ]
    assert values(classified_df, "page_id", "verdict", "rule") == expected


def test_hot_key_is_split_across_partitions_with_same_prefix_stack(strained):
    prefixes_df = make_df(
        strained,
        [(prefix, prefix) for prefix in ("", "a", "abc", "abd")],
        "prefix string, value string",
    )
    result_df = with_prefix_stack(strained.range(2000), lit("abc"), prefixes_df)
    partition_counts = (
        result_df.groupBy("stack", spark_partition_id()).count().collect()
    )
    assert {tuple(row.stack) for row in partition_counts} == {("", "a", "abc")}
    assert max(row["count"] for row in partition_counts) < 1200


def test_handles_empty_input_and_column_name_collisions(spark):
    rules_df = create_rules_df(spark, RULES)
    pages_df = make_pages_df(spark, ["http://a.net/"])
    assert classify_urls(make_pages_df(spark, []), rules_df).collect() == []
    assert values(
        classify_urls(pages_df, create_rules_df(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert_ignores_extra_columns(lambda df: classify_urls(df, rules_df), pages_df)
