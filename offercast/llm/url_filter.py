"""Allow or block URLs based on hashed host and path rules, using only built-in Spark SQL functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    create_map,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from offercast.llm.expressions import ascii_lower, let
from offercast.sizing import prepare_lookup_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small mapping such as `{"example.com/private/": "block"}`."""
    rules = create_map(
        *(lit(part) for entry in verdicts.items() for part in entry)
    ).cast("map<string,string>")
    return spark.range(1, numPartitions=1).select(
        explode(rules).alias("rule", "verdict")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Assign each (`page_id`, `url`) row the verdict of its longest matching rule, or `default` if none matches.

    `rules` can be any size and has the columns `rule` (a host followed by a path) and `verdict`. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. Ties in rule length go to the longer host,
    then to the blocking rule. Null rules and rules with a null or unknown verdict are ignored.

    Each URL is expanded into the cross product of its host suffixes and path prefixes, limited to the host depths
    and path lengths found in the rules. These are joined with the rules using the first four bytes of their SHA-256
    as the join key, and each match is verified against the full digest.

    Returns `page_id`, `host`, `path`, `rule` (null if none matches) and `verdict`, with one row per input row,
    including duplicates and null ids. The host runs from the first `://` to the next `/`, `?` or `#`, with A to Z
    lowercased. The path continues to `?` or `#` and is never truncated. Null URLs and URLs without `://` get an
    empty host and path and the default verdict. Extra columns are ignored, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    rule_index = prepare_lookup_table(_hash_rules(rules))
    rule_sizes = rule_index.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()
    depths, path_lengths = (
        lit(sorted(values)).cast("array<int>") for values in rule_sizes
    )

    url = coalesce(col("url"), lit(""))
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        struct("page_id", host.alias("host"), path.alias("path")).alias("page")
    )

    expressions = _build_url_expressions(
        col("page.host"), col("page.path"), depths, path_lengths
    )
    expanded = parsed.select(
        "page",
        explode(transform(expressions, lambda text: sha2(text, 256))).alias("own"),
    )
    candidates = expanded.join(rule_index, _hash_prefix(col("own")) == col("prefix"))
    verified_match = when(
        col("own") == col("digest"),
        struct(F.length("rule"), "depth", "verdict", "rule"),
    )
    best_matches = candidates.groupBy("page").agg(F.max(verified_match).alias("winner"))

    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return parsed.join(best_matches, "page", "left").select(
        "page.*", "winner.rule", verdict
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    valid_rules = rules.filter(
        col("rule").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    size_columns = size(split(host, r"\.")).alias("depth"), F.length(path).alias(
        "path_length"
    )
    distinct_rules = valid_rules.select(
        concat(host, path).alias("rule"), "verdict", *size_columns
    ).distinct()
    return distinct_rules.withColumn("digest", sha2("rule", 256)).withColumn(
        "prefix", _hash_prefix(col("digest"))
    )


def _build_url_expressions(
    host: Column, path: Column, depths: Column, path_lengths: Column
) -> Column:
    def get_host_suffixes(labels: Column) -> Column:
        valid_depths = F.filter(
            depths, lambda depth: (depth <= size(labels)) & (host != "")
        )
        return transform(
            valid_depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
        )

    def append_path_prefixes(suffix: Column) -> Column:
        valid_lengths = F.filter(path_lengths, lambda length: length <= F.length(path))
        return transform(
            valid_lengths, lambda length: concat(suffix, left(path, length))
        )

    return flatten(
        transform(let(split(host, r"\."), get_host_suffixes), append_path_prefixes)
    )


def _hash_prefix(digest: Column) -> Column:
    return conv(substring(digest, 1, _PREFIX_HEX_DIGITS), 16, 10).cast("long")
