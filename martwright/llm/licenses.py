"""Detect the licence of every file in a directory tree using built-in Spark functions.

In-file notices and licence files are matched against templates by the cosine similarity of sparse TF-IDF vectors.
A file that declares no licence inherits one from the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.columns import (
    let,
    materialize_any,
    text_or_empty,
    with_struct_fields,
    join_lookup,
)
from martwright.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from martwright.sources.workspace import fresh_name, materialize

UNRECOGNISED = "NOASSERTION"

# Similarities are rounded to six decimal places, so a score this far below a threshold may still meet it.
_ROUNDING_TOLERANCE = 1e-6

_LICENSE_FILE = r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?\z"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?])\s+"
_COMMENT_LINE = r"[ \t]*+(?:[#*;%]|/[/*]|--)"


def _extract_notices(
    text: Column, is_license_file: Column, squared_weights: Column, threshold: float
) -> Column:
    """Extract candidate licence passages from anywhere in a text, ordered from coarsest to finest granularity.

    Candidates are the full text of a licence file, plus each comment block, paragraph and sentence that is in a
    licence file or may match a template. A text contains all the terms of its passages, so it is only split if it
    passes the prefilter itself.
    """

    def is_candidate(passage: Column) -> Column:
        return is_license_file | _may_match(passage, squared_weights, threshold)

    def split_passages(lower_text: Column) -> Column:
        comments = F.regexp_replace(lower_text, rf"(?md)^(?!{_COMMENT_LINE}).+", "")
        passages = F.concat(
            F.array(F.when(is_license_file, lower_text)),
            F.split(comments, r"\n\n+"),
            F.split(lower_text, _PARAGRAPH_BREAK),
            F.split(lower_text, _SENTENCE_BREAK),
        )
        return F.when(
            is_candidate(lower_text), F.array_distinct(F.filter(passages, is_candidate))
        )

    return let(F.lower(text), split_passages)


def _extract_terms(passage: Column) -> Column:
    """Return the unigrams and bigrams of a lowercase passage, including duplicates."""

    def with_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized = F.replace(passage, F.lit("licenc"), F.lit("licens"))
    return let(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]++(?:\.\d++)?"), 0),
        with_bigrams,
    )


def _term_frequencies(passages: DataFrame, key_col: str) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each ``term`` in each lowercase ``passage``.

    Terms are sorted and counted within the row, so a task holds only one passage's terms at a time.
    """

    def count_terms(terms: Column) -> Column:
        def to_frequencies(run_ends: Column) -> Column:
            def to_frequency(run_end: Column, index: Column) -> Column:
                count = run_end - F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
                return F.struct(
                    terms[run_end].alias("term"), (1 + F.log(count)).alias("frequency")
                )

            return F.transform(run_ends, to_frequency)

        end_indices = F.transform(
            terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)
        )
        return let(F.array_compact(end_indices), to_frequencies)

    return passages.select(
        key_col,
        F.inline(let(F.sort_array(_extract_terms(F.col("passage"))), count_terms)),
    )


def _build_vocabulary(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template term with its IDF (``rarity``) and its L2-normalized TF-IDF ``weights`` per template."""
    template_texts = F.posexplode(F.lit([text.lower() for _, text in templates])).alias(
        "template", "passage"
    )
    frequencies = _term_frequencies(
        spark.range(1).select(template_texts).coalesce(1), "template"
    )
    idf = F.log((len(templates) + 1) / F.count("*").over(Window.partitionBy("term")))
    weighted = frequencies.withColumn("rarity", idf).withColumn(
        "weight", F.col("frequency") * F.col("rarity")
    )
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    normalized = weighted.withColumn("weight", F.col("weight") / norm)
    return normalized.groupBy("term", "rarity").agg(
        F.collect_list(F.struct("template", "weight")).alias("weights")
    )


def _squared_term_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> Column:
    """Build a constant lookup of each term's squared weight (``share``) per ``template``.

    Its size is bounded by the templates. Spark map lookups are linear scans, so the terms are bucketed by CRC-32 into
    an array of small maps.
    """
    vocabulary = _build_vocabulary(spark, templates).select("term", "weights").collect()
    buckets = [{} for _ in range(len(vocabulary) + 1)]
    for term, weights in vocabulary:
        squared_weights = [
            {"template": template, "share": weight**2} for template, weight in weights
        ]
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = squared_weights
    return F.from_json(
        F.lit(json.dumps(buckets)),
        "array<map<string, array<struct<template: int, share: double>>>>",
    )


def _may_match(passage: Column, squared_weights: Column, threshold: float) -> Column:
    """Prefilter a lowercase passage: false only if its cosine similarity to every template is below ``threshold``.

    By the Cauchy-Schwarz inequality, the similarity is at most the norm of the template's unit vector restricted to
    the shared terms. This upper bound is computed within the row, so most text is never shuffled.
    """

    def lookup_weights(term: Column) -> Column:
        return F.try_element_at(
            F.get(
                squared_weights, (F.crc32(term) % F.size(squared_weights)).cast("int")
            ),
            term,
        )

    def make_state(template: Column, total: Column, max_total: Column) -> Column:
        return F.struct(
            template.alias("template"),
            total.alias("share"),
            F.greatest(total, max_total).alias("best"),
        )

    def accumulate_weight(acc: Column, entry: Column) -> Column:
        prev_total = F.when(
            acc["template"] == entry["template"], acc["share"]
        ).otherwise(0.0)
        return make_state(entry["template"], prev_total + entry["share"], acc["best"])

    shared_terms = F.array_distinct(
        F.filter(_extract_terms(passage), lambda term: lookup_weights(term).isNotNull())
    )
    by_template = F.sort_array(F.flatten(F.transform(shared_terms, lookup_weights)))
    squared_bound = F.aggregate(
        by_template, make_state(F.lit(-1), F.lit(0.0), F.lit(0.0)), accumulate_weight
    )["best"]
    return F.sqrt(squared_bound) >= threshold - _ROUNDING_TOLERANCE


def match_passages(
    passages: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return the best ``license`` match and its ``similarity`` for each ``passage``, keyed by a unique ``passage_id``.

    Dot products cover only the terms that a passage shares with a template. Out-of-vocabulary terms get an IDF of 1,
    so they add to the passage's norm without letting a name or a year outweigh the licence text.
    """
    # Safe to broadcast: the size is bounded by the templates, which are already in driver memory.
    vocabulary = F.broadcast(_build_vocabulary(passages.sparkSession, templates))
    terms = _term_frequencies(passages, "passage_id").join(vocabulary, "term", "left")
    weight = F.col("frequency") * F.coalesce("rarity", F.lit(1.0))
    # Compute each passage's squared norm in the same aggregation, as a dot product with itself under a null template.
    self_weight = F.array(
        F.struct(F.lit(None).cast("int").alias("template"), weight.alias("weight"))
    )
    exploded_weights = F.inline(
        F.coalesce(F.concat(self_weight, "weights"), self_weight)
    )
    pairs = terms.select("passage_id", weight.alias("own"), exploded_weights)
    dot_products = pairs.groupBy("passage_id", "template").agg(
        F.sum(F.col("own") * F.col("weight")).alias("product")
    )

    template = F.col("template")
    product = F.round("product", 9)
    best = F.max(
        F.when(
            template.isNotNull(),
            F.struct(product.alias("product"), (-template).alias("place")),
        )
    )
    norm = F.sqrt(F.max(F.when(template.isNull(), product)))
    license_names = F.lit([name for name, _ in templates])
    return dot_products.groupBy("passage_id").agg(
        F.get(license_names, -best["place"]).alias("license"),
        F.round(best["product"] / norm, 6).alias("similarity"),
    )


def _match_notices(
    notices: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best match for each distinct ``notices`` array, keyed by ``digest``."""
    distinct_notices = notices.filter(F.size("notices") > 0).distinct()
    exploded = distinct_notices.select(
        "digest", F.posexplode("notices").alias("position", "passage")
    )
    passages = materialize(
        exploded.withColumn("passage_id", F.unhex(F.sha2("passage", 256)))
    )
    distinct_passages = passages.groupBy("passage_id").agg(
        F.first("passage").alias("passage")
    )
    matches = match_passages(distinct_passages, templates).filter(
        F.col("similarity") >= threshold
    )
    matched = passages.join(materialize(matches), "passage_id")
    sort_key = F.struct(
        F.col("license") != ALL_RIGHTS_RESERVED, "similarity", -F.col("position")
    )
    return matched.groupBy("digest").agg(
        F.max_by(F.struct("license", "similarity"), sort_key).alias("stated")
    )


def _directory(path: Column) -> Column:
    """Return the parent directory with its trailing slash, or an empty string for a top-level path."""
    return F.regexp_extract(path, r"(?s)\A(?:.*/)?", 0)


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Resolve the licence of each ``directory`` from the nearest licence file in it or an ancestor, if there is one."""
    license_info = F.struct(
        F.coalesce("stated.license", F.lit(UNRECOGNISED)).alias("license"),
        F.col("stated.similarity").alias("similarity"),
        F.col("path").alias("license_path"),
    )
    sort_key = F.struct(
        F.col("stated").isNull(), -F.col("stated.similarity"), "path", "stated.license"
    )
    license_files = files.filter(F.col("path").rlike(_LICENSE_FILE)).withColumn(
        "ancestor", _directory(F.col("path"))
    )
    dir_licenses = materialize(
        license_files.groupBy("ancestor").agg(
            F.min_by(license_info, sort_key).alias("granted")
        )
    )

    directory = F.col("directory")
    depths = F.sequence(F.lit(0), F.regexp_count(directory, F.lit("/")))

    def get_ancestor(depth: Column) -> Column:
        prefix = F.call_function("substring_index", directory, F.lit("/"), depth)
        return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")

    directories = files.select(_directory(F.col("path")).alias("directory")).distinct()
    ancestors = directories.select(
        directory, F.explode(F.transform(depths, get_ancestor)).alias("ancestor")
    )
    nearest = F.max_by("granted", F.length("ancestor"))
    return (
        ancestors.join(dir_licenses, "ancestor")
        .groupBy(directory)
        .agg(nearest.alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Replace each file's text column with ``license``, ``similarity``, ``license_path`` and ``origin``.

    ``templates`` holds (licence, template text) pairs. A file's best passage determines its licence if the cosine
    similarity meets ``threshold``; ``origin`` is then ``notice`` or ``license_file``. Any licence takes precedence
    over "All rights reserved", and ties prefer the coarser, earlier passage and the earlier template. Other files use
    the best licence file in the nearest ancestor directory, with origin ``inherited``. If there is none, all four
    columns are null.

    An unmatched licence file, such as an empty one, yields ``NOASSERTION``. This is inherited too, so its directory
    never falls back to an ancestor's licence. Null and empty texts declare no licence, and a null path inherits none.
    Duplicate rows are preserved. Identical notices are scored once, and each directory is resolved once regardless of
    its size.
    """
    if not templates:
        raise ValueError("there must be at least one template")
    notices, digest, declared, inherited = map(
        fresh_name, ("notices", "digest", "stated", "inherited")
    )
    is_license_file = F.col(path_col).rlike(_LICENSE_FILE)
    squared_weights = _squared_term_weights(files.sparkSession, templates)
    passages = let(
        squared_weights,
        lambda w: _extract_notices(
            text_or_empty(text_col), is_license_file, w, threshold
        ),
    )
    scanned = materialize_any(files.withColumn(notices, passages).drop(text_col))

    # Give files without a notice salted join keys that never match, to avoid skew on a single null key.
    salt = F.xxhash64(path_col).cast("string")
    keyed = scanned.withColumn(
        digest,
        F.when(F.size(notices) > 0, F.sha2(F.to_json(notices), 256)).otherwise(salt),
    )
    matches = _match_notices(
        keyed.select(digest, notices).toDF("digest", "notices"), templates, threshold
    )
    scored = join_lookup(
        keyed.drop(notices), {digest: F.col(digest)}, matches.toDF(digest, declared)
    ).drop(digest)
    scored = materialize_any(scored)
    nearest = _resolve_directory_licenses(
        scored.select(path_col, declared).toDF("path", "stated")
    ).toDF("directory", inherited)
    resolved = join_lookup(scored, {"directory": _directory(F.col(path_col))}, nearest)

    declared_license = F.struct(
        F.coalesce(F.col(declared)["license"], F.lit(UNRECOGNISED)).alias("license"),
        F.col(declared)["similarity"].alias("similarity"),
        F.col(path_col).alias("license_path"),
        F.when(is_license_file, "license_file").otherwise("notice").alias("origin"),
    )
    inherited_license = F.col(inherited).withField("origin", F.lit("inherited"))
    license_info = F.when(
        F.col(declared).isNotNull() | is_license_file, declared_license
    ).otherwise(inherited_license)
    return with_struct_fields(resolved, license_info).drop(declared, inherited)
