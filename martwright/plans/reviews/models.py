"""Rating models trained on review data."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.sources.json_lines import parse_lines
from martwright.sources.workspace import materialize

LOWEST_STARS, HIGHEST_STARS = 1.0, 5.0

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']+"


def _valid_stars() -> Column:
    return F.when(F.col("stars").between(LOWEST_STARS, HIGHEST_STARS), F.col("stars"))


def compute_debiased_ratings(
    review_lines: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Compute business ratings adjusted for user bias.

    A rating is modelled as the global mean plus a business bias plus a user bias. Each iteration fits
    the business biases with the user biases fixed, then the reverse. ``damping`` acts as that many extra
    ratings at the mean, shrinking biases estimated from few ratings towards zero.
    """
    ratings = parse_lines(
        review_lines, {"business_id": "string", "user_id": "string", "stars": "double"}
    )
    pairs = materialize(
        ratings.withColumn("stars", _valid_stars())
        .dropna(subset=["business_id", "user_id", "stars"])
        .groupBy("business_id", "user_id")
        .agg(F.count("*").alias("ratings"), F.sum("stars").alias("stars_sum"))
    )
    global_mean = F.lit(
        pairs.agg(F.sum("stars_sum") / F.sum("ratings")).first()[0]
    ).cast("double")

    def fit_bias(
        key: str, fixed_bias: DataFrame | None, *extra_aggs: Column
    ) -> DataFrame:
        with_bias = (
            pairs.withColumn("offset", F.lit(0.0))
            if fixed_bias is None
            else pairs.join(fixed_bias, fixed_bias.columns[0])
        )
        residual = F.col("stars_sum") - F.col("ratings") * (
            global_mean + F.col("offset")
        )
        return with_bias.groupBy(key).agg(
            (F.sum(residual) / (F.sum("ratings") + damping)).alias("offset"),
            *extra_aggs,
        )

    user_bias = None
    for _ in range(iterations - 1):
        user_bias = materialize(
            fit_bias("user_id", materialize(fit_bias("business_id", user_bias)))
        )
    businesses = fit_bias(
        "business_id",
        user_bias,
        F.sum("ratings").alias("ratings"),
        (F.sum("stars_sum") / F.sum("ratings")).alias("avg_rating"),
    )
    return businesses.select(
        "business_id",
        "ratings",
        "avg_rating",
        (global_mean + F.col("offset")).alias("adjusted_rating"),
    )


def predict_stars(texts: DataFrame, num_features: int = 2**18) -> DataFrame:
    """Replace ``text`` with ``predicted_stars``, training on rows that have ``stars`` and are not ``is_held_out``.

    The model is a ridge regression on L1-normalized term frequencies. Feature hashing keeps the model size
    fixed and lets scoring run without a shuffle.
    """
    tokenized = texts.withColumn(
        "_words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    term_counts = HashingTF(
        inputCol="_words", outputCol="_counts", numFeatures=num_features
    ).transform(tokenized)
    normalized = Normalizer(inputCol="_counts", outputCol="_shares", p=1.0).transform(
        term_counts
    )
    passthrough_columns = texts.drop("text").columns
    # Materialize the features so that the four training and scoring passes do not re-read the text.
    features = materialize(normalized.select(*passthrough_columns, "_shares"))
    training = features.filter(~F.col("is_held_out") & F.col("stars").isNotNull())
    if training.isEmpty():
        return features.select(
            *passthrough_columns,
            F.lit((LOWEST_STARS + HIGHEST_STARS) / 2).alias("predicted_stars"),
        )

    regression = LinearRegression(
        featuresCol="_shares",
        labelCol="stars",
        regParam=1e-4,
        standardization=False,
        solver="l-bfgs",
        maxIter=20,
    )
    scored = regression.fit(training.select("_shares", "stars")).transform(features)
    clamped_prediction = F.least(
        F.greatest("prediction", F.lit(LOWEST_STARS)), F.lit(HIGHEST_STARS)
    )
    return scored.select(
        *passthrough_columns, clamped_prediction.alias("predicted_stars")
    )


def score_review_texts(review_lines: DataFrame) -> DataFrame:
    """Predict the star rating of every review with text, holding out the latest delivery from training."""
    is_latest = (
        F.col("delivered_on") == review_lines.agg(F.max("delivered_on")).scalar()
    )
    texts = (
        parse_lines(review_lines, {"text": "text", "stars": "double"})
        .filter(F.col("text").isNotNull())
        .select(
            "line_id",
            "text",
            _valid_stars().alias("stars"),
            is_latest.alias("is_held_out"),
        )
    )
    return predict_stars(texts)
