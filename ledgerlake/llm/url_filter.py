"""Allow or block pages using host and path rules, matched on short hash prefixes.

Each URL is expanded into the expressions a rule could match: every host suffix combined with every path prefix.
This turns pattern matching into an equi-join, so it scales to rule lists of any size.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when the URL's
    path starts with the rule's path. The longest match wins, ``block`` wins ties, and ``default`` applies when no rule
    matches. A rule with a null path matches every path; rules without a host or a valid verdict are ignored.

    The host follows the first ``://``, is ASCII-lowercased and keeps any port. A null URL or one without ``://``
    has an empty host and path, and matches no rule. Duplicate rows and null ids are classified normally, other columns
    are ignored, and empty input returns no rows.
    """
    classified = _with_verdicts(
        pages.select("page_id", "url"), rules, default, prefix_bytes
    )
    return classified.select("row.page_id", "host", "path", "rule", "verdict")


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all columns."""
    return (
        _with_verdicts(pages, rules, default, prefix_bytes)
        .filter(F.col("verdict") == "allow")
        .select("row.*")
    )


def _with_verdicts(
    pages: DataFrame, rules: DataFrame, default: str, prefix_bytes: int
) -> DataFrame:
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    best_rules = _best_matching_rules(
        parsed.select("host", "path"), _normalise_rules(rules), prefix_bytes
    )
    return lookup_join(parsed, best_rules, ["host", "path"]).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    return valid_rules.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )


def _best_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each distinct host and path with a match."""
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    # "block" sorts after "allow", so max() picks the stricter verdict.
    by_digest = rules.groupBy(
        _digest("host", "path").alias("digest"), F.concat("host", "path").alias("rule")
    )
    by_prefix = by_digest.agg(F.max("verdict").alias("verdict")).groupBy(prefix)
    rule_index = by_prefix.agg(
        F.collect_list(F.struct("digest", "rule", "verdict")).alias("listed")
    )

    # An expression can only match if its host label count and path length occur in the rules.
    rule_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    expressions = urls.withColumn(
        "digest", F.explode(_expression_digests(*rule_lengths))
    ).select("*", prefix)
    digest_matches = F.filter("listed", lambda rule: rule.digest == F.col("digest"))
    matches = lookup_join(expressions, rule_index, ["prefix"], "inner").select(
        "host", "path", F.inline(digest_matches)
    )

    precedence = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _expression_digests(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    counts, lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in (label_counts, path_lengths)
    )
    hosts = F.array_distinct(
        F.transform(counts, lambda count: _last_labels(F.col("host"), count))
    )
    paths = F.array_distinct(
        F.transform(lengths, lambda length: F.left("path", length))
    )
    return F.flatten(
        F.transform(
            hosts, lambda host: F.transform(paths, lambda path: _digest(host, path))
        )
    )


def _last_labels(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)


def _digest(host: Column | str, path: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
