"""Fuzzy matching of customer names within edit distance 1, without pairwise comparisons.

Deleting one character from a name gives a deletion variant. Two names differ by one substitution if and only if
they share a variant at the same position, and by one insertion if and only if one is a variant of the other.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.frames import repartition_by_row_count
from martwright.operators.keys import number_rows
from martwright.sources.workspace import materialize

_DIGEST_BYTES = 32


def _key(text: Column) -> Column:
    """Encode short strings as bytes and hash long ones with SHA-256, to bound the size of variant keys."""
    return F.when(F.octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        F.unhex(F.sha2(text, 256))
    )


def _generate_variants(spellings: DataFrame) -> DataFrame:
    """Generate a deletion variant (``form``) for each spelling and position, partitioned by variant.

    Position 0 is the spelling itself. All positions in a run of repeated characters give the same variant;
    ``opens_run`` flags the first of them.
    """
    variant_count = spellings.agg(F.sum(F.length("plain") + 1)).first()[0] or 0
    text, pos = F.col("plain"), F.col("position")
    all_positions = F.explode(F.sequence(F.lit(0), F.length(text)))
    exploded = repartition_by_row_count(
        spellings, variant_count, "spelling"
    ).withColumn("position", all_positions)
    variant = F.concat(F.left(text, pos - 1), F.substr(text, pos + 1))
    is_run_start = F.when(
        pos > 1, text.substr(pos, F.lit(1)) != text.substr(pos - 1, F.lit(1))
    ).otherwise(pos == 1)
    variants = exploded.select(
        "spelling", "names", pos, is_run_start.alias("opens_run"), variant.alias("form")
    )
    return repartition_by_row_count(
        variants.withColumn("form", _key(F.col("form"))), variant_count, "form"
    )


def _find_fuzzy_matches(variants: DataFrame) -> DataFrame:
    """For each spelling and variant, count the names one edit away and find the best rank, including its own."""
    # Window partitions are bounded: at most one spelling per combination of position and character.
    variant_window = Window.partitionBy("form")
    position_window = Window.partitionBy("form", "position")
    is_original = F.col("position") == 0
    is_run_start = F.col("opens_run")

    def aggregate_indel_matches(
        agg_func: Callable[[Column], Column], column: str
    ) -> Column:
        longer, shorter = (
            agg_func(F.when(cond, F.col(column))).over(variant_window)
            for cond in (is_run_start, is_original)
        )
        return F.when(is_original, longer).when(is_run_start, shorter)

    substitution_matches = variants.withColumns(
        {
            "matches": F.sum("names").over(position_window) - F.col("names"),
            "best": F.min("spelling").over(position_window),
        }
    )
    return substitution_matches.select(
        "spelling",
        (
            F.col("matches")
            + F.coalesce(aggregate_indel_matches(F.sum, "names"), F.lit(0))
        ).alias("matches"),
        F.least("best", aggregate_indel_matches(F.min, "spelling")).alias("best"),
    )


def match_names(orders: DataFrame) -> DataFrame:
    """Return each name with its ``order_rows``, the number of other names that match it, and a ``suggested_name``.

    Names match if they are equal or one insertion, deletion or substitution apart after trimming spaces and
    lowercasing ASCII letters. Names containing only spaces match nothing. The suggestion is the most frequent among
    a name and its matches, with ties broken by name order. Matching is not transitive.
    """
    normalized = F.translate(
        F.trim("customer_name"), string.ascii_uppercase, string.ascii_lowercase
    )
    name_counts = (
        orders.dropna(subset="customer_name")
        .groupBy("customer_name")
        .agg(F.count("*").alias("order_rows"))
    )
    # Each name explodes into one variant per character, so use its rank as a compact id instead of the full string.
    names = number_rows(
        name_counts, [F.desc("order_rows"), "customer_name"], "place"
    ).withColumn("plain", normalized)
    by_spelling = names.filter("plain <> ''").groupBy("plain")
    spellings = materialize(
        by_spelling.agg(F.min("place").alias("spelling"), F.count("*").alias("names"))
    )

    exact_matches = spellings.select(
        "spelling",
        (F.col("names") - 1).alias("matches"),
        F.col("spelling").alias("best"),
    )
    matches = exact_matches.unionByName(
        _find_fuzzy_matches(_generate_variants(spellings))
    ).filter("matches > 0")
    totals = materialize(
        matches.groupBy("spelling").agg(
            F.sum("matches").alias("matches"), F.min("best").alias("best")
        )
    )

    # Hint sort-merge joins to prevent auto-broadcast: strings can be far larger in memory than on disk.
    name_lookup = names.select(
        F.col("place").alias("best"), F.col("customer_name").alias("suggestion")
    )
    suggestions = totals.join(spellings.hint("merge"), "spelling").join(
        name_lookup.hint("merge"), "best"
    )
    return names.join(suggestions.hint("merge"), "plain", "left").select(
        "customer_name",
        "order_rows",
        F.coalesce("matches", F.lit(0)).alias("match_count"),
        F.coalesce("suggestion", "customer_name").alias("suggested_name"),
    )
