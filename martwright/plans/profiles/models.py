"""Models that learn labels from subscriber attributes to replace the random placeholders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.draws import DEFAULT_SEED, RandomDraw
from martwright.operators.joins import join_all
from martwright.plans.profiles.feeds import (
    ATTRIBUTES,
    HIGH_INCOME,
    JOIN_KEY,
    LOW_INCOME,
    MIDDLE_INCOME,
)
from martwright.sources.workspace import materialize

# Maps each income category to its income bands in the demographics feed.
INCOME_BANDS = {
    LOW_INCOME: ("0-4999", "5000-10000"),
    MIDDLE_INCOME: ("10001-20000", "20001-30000"),
    HIGH_INCOME: ("30001-50000", "50001+"),
}

_HOLDOUT_MODULUS = 5
_NUM_HASH_FEATURES = 2**14

Mode = tuple[str | None, ...]


def build_subscribers(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per id present in every feed, resolving conflicts with the minimum non-null value."""
    min_exprs = {
        feed: [F.min(name).alias(name) for name in ATTRIBUTES[feed]] for feed in feeds
    }
    return join_all(
        (df.groupBy(JOIN_KEY).agg(*min_exprs[feed]) for feed, df in feeds.items()),
        JOIN_KEY,
    )


def predict_income(subscribers: DataFrame) -> DataFrame:
    """Predict each subscriber's income category from usage and lifestyle attributes using naive Bayes.

    One in five ids is held out of training so that accuracy can be evaluated from the output.
    """
    feature_cols = [*ATTRIBUTES["usage"], *ATTRIBUTES["lifestyle"]]
    known_category = F.coalesce(
        *(
            F.when(F.col("monthly_income").isin(*bands), name)
            for name, bands in INCOME_BANDS.items()
        )
    )
    is_held_out = (F.col(JOIN_KEY) % _HOLDOUT_MODULUS == 0).alias("is_held_out")
    labelled = materialize(
        subscribers.select(
            JOIN_KEY, known_category.alias("known_category"), is_held_out, *feature_cols
        )
    )
    encoded = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(labelled)

    training = encoded.filter(
        ~F.col("is_held_out") & F.col("known_category").isNotNull()
    )
    categories = sorted(
        name for (name,) in training.select("known_category").distinct().collect()
    )
    if len(categories) < 2:
        predicted = F.lit(categories[0] if categories else MIDDLE_INCOME)
    else:
        label = F.array_position(F.lit(categories), F.col("known_category")) - 1
        encoded = (
            NaiveBayes().fit(training.withColumn("label", label)).transform(encoded)
        )
        predicted = F.get(F.lit(categories), F.col("prediction").cast("int"))
    return encoded.select(
        JOIN_KEY, "known_category", "is_held_out", predicted.alias("predicted_category")
    )


def _count_matching_attributes(mode: Mode) -> Column:
    """Count the attributes in a row's ``values`` that match the mode."""
    return sum(
        F.col("values")[index].eqNullSafe(mode_value).cast("int")
        for index, mode_value in enumerate(mode)
    )


def _initialize_modes(df: DataFrame, num_segments: int, seed: int) -> list[Mode]:
    """Select initial modes by density and distance from the modes already chosen (Cao, Liang and Bai, 2009).

    A subscriber's density is the sum of the frequencies of their attribute values across all subscribers.
    """
    values = df.select(JOIN_KEY, F.posexplode("values").alias("attribute", "value"))
    frequencies = materialize(values.groupBy("attribute", "value").count())
    densities = (
        values.join(frequencies, ["attribute", "value"])
        .groupBy(JOIN_KEY)
        .agg(F.sum("count").alias("typical"))
    )
    candidates = materialize(df.join(densities, JOIN_KEY, "left"))
    modes: list[Mode] = []
    for _ in range(num_segments):
        min_distance = (
            F.array_min(
                F.array(
                    *(len(mode) - _count_matching_attributes(mode) for mode in modes)
                )
            )
            if modes
            else F.lit(1)
        )
        score = F.struct(
            F.col("typical") * min_distance,
            RandomDraw(seed, (JOIN_KEY,), "segments").bits(),
            JOIN_KEY,
        )
        modes.append(tuple(candidates.agg(F.max_by("values", score)).first()[0]))
    return modes


def _nearest_mode(modes: Sequence[Mode]) -> Column:
    """Return the index of the mode that best matches a row's ``values``, breaking ties by highest index."""
    scores = (
        F.struct(
            _count_matching_attributes(mode).alias("same"), F.lit(index).alias("index")
        )
        for index, mode in enumerate(modes)
    )
    return F.array_max(F.array(*scores))["index"]


def _refit_modes(df: DataFrame, modes: Sequence[Mode]) -> list[Mode]:
    """Recompute each mode as the most frequent value of each attribute among the rows assigned to it."""
    counts = (
        df.withColumn("segment", _nearest_mode(modes))
        .select("segment", F.posexplode("values").alias("attribute", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("segment", "attribute", "value")
        .count()
    )
    most_frequent = counts.groupBy("segment", "attribute").agg(
        F.max_by("value", F.struct("count", "value"))
    )
    new_values = {
        (segment, attribute): value
        for segment, attribute, value in most_frequent.collect()
    }
    return [
        tuple(
            new_values.get((segment, attribute), old_value)
            for attribute, old_value in enumerate(mode)
        )
        for segment, mode in enumerate(modes)
    ]


def cluster_subscribers(
    subscribers: DataFrame, num_segments: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each subscriber to one of ``num_segments`` segments using k-modes on the full dataset.

    Initialization uses all subscribers, and iteration stops when a set of modes repeats. Only integer
    arithmetic is used, so the result does not depend on partitioning.
    """
    features = materialize(
        subscribers.select(
            JOIN_KEY, F.array(*subscribers.drop(JOIN_KEY).columns).alias("values")
        )
    )
    if features.isEmpty():
        return features.select(JOIN_KEY, F.lit(0).alias("segment"))
    modes = _initialize_modes(features, num_segments, seed)
    seen_modes = []
    while modes not in seen_modes:
        seen_modes.append(modes)
        modes = _refit_modes(features, modes)
    return features.select(JOIN_KEY, _nearest_mode(modes).alias("segment"))
