"""URL allowlist and blocklist matching by host and path, using only built-in DataFrame functions.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. These are joined to
the rules on a four-byte SHA-256 prefix, so a rule list of any size needs one equi-join rather than a pattern scan.
Matches are then verified against the full digest and resolved by precedence.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.tables import join_lookup, collection_literal, lookup
from feedhouse.sources.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` parsed from each page's `url`, the matching `rule`, and its `verdict`.

    `rules` has `host`, `path` and `verdict` ('allow' or 'block'). A rule matches its host and all subdomains when its
    path is a prefix of the URL's. The longest rule takes precedence, and 'block' wins ties. If no rule matches,
    `rule` is null and the verdict is `default`. `prefix_bytes` (1 to 7) does not affect the result.

    The host extends from the first '://' to '/', '?', '#' or the end, including any port or username, with ASCII
    letters lowercased. The path continues to '?', '#' or the end. Both are empty if the URL is null or lacks '://'.
    A rule with a null path covers the whole host; rules without a host or a valid verdict are ignored. Duplicate
    rules have no effect, and duplicate pages get the same result. There is no limit on URL length, and empty input
    returns no rows.
    """
    if default not in ("allow", "block") or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default must be 'allow' or 'block', and a prefix must have 1 to 7 bytes."
        )
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    )
    valid_rules = valid_rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    hashed_rules = materialize(_with_digest(valid_rules.distinct(), prefix_bytes))
    rule_sizes = hashed_rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    label_counts, path_lengths = (sorted(sizes) or [0] for sizes in rule_sizes)

    url_parts = [
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    ]
    pages = pages.withColumns(
        {"host": _ascii_lower(url_parts[0]), "path": url_parts[1]}
    )
    # Deduplicate on the longest host suffix and path prefix any rule uses, so pages sharing them are evaluated once.
    join_key = _url_expression(
        F.col("host"), F.col("path"), F.lit(label_counts[-1]), F.lit(path_lengths[-1])
    )
    expressions = _expand_url_expressions(
        pages.select(join_key.alias("key")).distinct(), label_counts, path_lengths
    )
    verdicts = materialize(
        _resolve_verdicts(_with_digest(expressions, prefix_bytes), hashed_rules)
    )
    joined = join_lookup(
        pages,
        join_key,
        verdicts,
        payload=2 * F.octet_length(F.col("key").cast("string")),
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_expression(
    host: Column, path: Column, label_count: Column, path_length: Column
) -> Column:
    suffix = F.call_function("substring_index", host, F.lit("."), -label_count)
    return F.struct(suffix.alias("host"), F.left(path, path_length).alias("path"))


def _expand_url_expressions(
    url_keys: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Generate every host-suffix and path-prefix combination, limited to the lengths used by the rules."""
    host, path = F.col("key.host"), F.col("key.path")
    suffix_lengths = F.filter(
        collection_literal(label_counts, "array<int>"),
        lambda count: count <= F.size(F.split(host, r"\.")),
    )
    prefix_lengths = F.filter(
        collection_literal(path_lengths, "array<int>"),
        lambda length: length <= F.length(path),
    )
    exploded = url_keys.withColumn("labels", F.explode(suffix_lengths)).withColumn(
        "length", F.explode(prefix_lengths)
    )
    expression = _url_expression(host, path, F.col("labels"), F.col("length"))
    return exploded.select("key", expression.alias("expression")).select(
        "key", "expression.*"
    )


def _with_digest(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    # '#' is an unambiguous delimiter because it cannot appear in a URL's host or path.
    hashed = expressions.withColumn(
        "digest", F.sha2(F.concat("host", F.lit("#"), "path"), 256)
    )
    return hashed.withColumn(
        "prefix",
        F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("bigint"),
    )


def _resolve_verdicts(expressions: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.select(
        "prefix",
        F.col("digest").alias("listed"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    matches = lookup(
        expressions.drop("host", "path"),
        rules,
        "prefix",
        payload=64 + F.octet_length("rule"),
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = (
        matches.where("digest = listed")
        .groupBy("key")
        .agg(F.max(precedence).alias("winner"))
    )
    return best_matches.select("key", "winner.rule", "winner.verdict")
