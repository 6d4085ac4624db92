"""Allow or block URLs by host and path prefix, for rule sets of any size."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import text_or_empty, with_struct_fields, join_lookup
from martwright.llm.prefix_join import join_prefixes
from martwright.sources.workspace import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Delimiter for composite keys. It cannot occur in a host or a path.
_SEPARATOR = "?"


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column | str) -> Column:
    """Extract ``host`` (from the first ``://`` to ``/``, ``?`` or ``#``) and ``path`` (from there to ``?`` or ``#``).

    The host is ASCII-lowercased and keeps any port or username. Both fields are empty for null or a missing ``://``.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _host_key(host_col: str) -> Column:
    """``www.example.org`` as ``org.example.www.``, which starts with the key of each domain that it belongs to."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one verdict per host and path, dropping those that can never match."""
    verdict_error = F.raise_error(
        F.format_string("a verdict must be allow or block, not %s", "verdict")
    )
    normalized = rules.filter(F.col("host").rlike(r"\A[^/?#]+\z")).select(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    return (
        normalized.filter(~F.col("path").rlike("[?#]"))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def _best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and ``verdict`` for distinct (host, path) rows, omitting unmatched rows."""
    domains = rules.select(
        _host_key("host").alias("key"), F.col("host").alias("value")
    ).distinct()
    by_host = urls.withColumn("key", F.concat_ws(_SEPARATOR, _host_key("host"), "path"))
    domain_matches = materialize(join_prefixes(by_host, domains))

    # The host is appended only to keep join keys distinct when many hosts in a domain share a path.
    by_path = domain_matches.select(
        "host", "path", F.concat_ws(_SEPARATOR, "value", "path", "host").alias("key")
    )
    paths = rules.select(
        F.concat_ws(_SEPARATOR, "host", "path").alias("key"),
        F.concat_ws(_SEPARATOR, "host", "path", "verdict").alias("value"),
    )
    host, path, verdict = (
        F.split_part("value", F.lit(_SEPARATOR), F.lit(part)) for part in (1, 2, 3)
    )
    rule = F.concat(host, path)
    best_match = F.max_by(
        F.struct(rule.alias("rule"), verdict.alias("verdict")),
        F.struct(F.length(rule), F.length(host)),
    )
    best_matches = (
        join_prefixes(by_path, paths)
        .groupBy("host", "path")
        .agg(best_match.alias("winner"))
    )
    return best_matches.select("host", "path", "winner.*")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best ``rule`` and its ``verdict``. Unmatched rows get a null rule and ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest rule takes precedence, then the longer host, then ``block``. A null rule
    path matches every path, a rule without a host is ignored, and an unknown verdict raises an error. Null URLs never
    match.

    Reversing hosts makes each domain a contiguous key range, and each path prefix a range within its domain. Matching
    therefore takes two range joins: URLs to the domains that have rules, then those pairs to the rule paths. Both run
    on deduplicated URLs and spread skewed hosts across tasks.
    """
    if default not in VERDICTS:
        raise ValueError(f"a verdict must be allow or block, not {default}")
    parsed_df = with_struct_fields(pages, split_url(url))
    matches = _best_matching_rules(
        materialize(parsed_df.select("host", "path").distinct()),
        materialize(_normalize_rules(rules)),
    )
    joined_df = join_lookup(
        parsed_df, {"host": F.col("host"), "path": F.col("path")}, matches
    )
    return joined_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
