"""Allow or block URLs using host and path rules, in pure Spark SQL.

With its labels reversed, as in ``com.example.www.``, a host is prefixed by the key of every domain
it belongs to. One prefix sweep therefore finds the most specific domain that has rules, and a
second finds that domain's rules, including inherited ones, that match the path. Rules are never
broadcast and URL rows never fan out, so a rule list can have millions of hosts, or millions of
paths on one host.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
)

from retailtide.llm.columns import unpack_row
from retailtide.llm.literals import constant_array
from retailtide.llm.prefix_sweep import with_prefix_stack

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a small collection of rules."""
    records = [rule._asdict() for rule in rules]
    schema = "struct<verdict: string, host: string, path: string>"
    return spark.range(1, numPartitions=1).select(
        inline(constant_array(records, schema))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict``.

    The host follows the first ``://``, with A to Z lowercased and any port kept. The path runs from
    there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule
    matches, ``rule`` is null and the verdict is ``default``. All rows are returned, including
    duplicates, and empty input gives empty output.

    ``rules`` has columns ``verdict``, ``host`` and ``path``, and may be empty. A rule's name and
    length come from its concatenated host and path. Ties on length go to the more specific host,
    then to ``block``. A null path matches all paths. Rules with a missing host or a verdict other
    than ``allow`` or ``block`` are ignored.
    """
    rules = _deduplicate_rules(rules)
    domains = rules.select(
        col("domain").alias("prefix"), col("domain").alias("value")
    ).distinct()
    url_col = coalesce(col(url).cast("string"), lit(""))
    parsed = pages.select(
        struct("*").alias("page"),
        _lowercase_host(regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 1)).alias(
            "host"
        ),
        regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    with_domain = with_prefix_stack(parsed, _reverse_host(col("host")), domains)
    longest_domain = coalesce(try_element_at("stack", lit(-1)), lit(""))
    with_domain = with_domain.withColumn("domain", longest_domain).drop("stack")
    with_rules = with_prefix_stack(
        with_domain, _path_key("domain"), _resolve_rules_by_path(rules, domains)
    )
    best_rule = array_max("stack")
    verdict = coalesce(best_rule["verdict"], lit(default))
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": best_rule["name"],
        "verdict": verdict,
    }
    return unpack_row(with_rules, "page", new_columns)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    host = _lowercase_host(col("host"))
    path = coalesce("path", lit(""))
    ranked_rule = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        col("verdict"),
        concat(host, path).alias("name"),
    )
    group_keys = [_reverse_host(host).alias("domain"), path.alias("path")]
    return valid_rules.groupBy(*group_keys).agg(F.max(ranked_rule).alias("rule"))


def _resolve_rules_by_path(rules: DataFrame, domains: DataFrame) -> DataFrame:
    """Return the highest-priority rule per domain and path, including parent domains' rules."""
    ancestors = with_prefix_stack(
        domains.select(col("value").alias("heir")), col("heir"), domains
    )
    inherited_rules = ancestors.select("heir", explode("stack").alias("domain")).join(
        rules, "domain"
    )
    return inherited_rules.groupBy(_path_key("heir").alias("prefix")).agg(
        F.max("rule").alias("value")
    )


def _path_key(domain_col: str) -> Column:
    """Build a ``domain?path`` key. Hosts contain no ``?``, so keys never match across domains."""
    return concat(col(domain_col), lit("?"), col("path"))


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lowercase_host(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
