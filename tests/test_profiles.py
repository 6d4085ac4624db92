from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from martwright.plans.profiles import duckdb_sql, export, models, reports
from martwright.plans.profiles.feeds import ATTRIBUTES, INCOME_CATEGORIES, SEGMENTS
from martwright.sources.datasets import load_table
from martwright.sources.workspace import materialize
from tests.support.compare import (
    assert_rows,
    assert_distribution,
    physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)


def load_feeds(spark, data_dir):
    return {
        feed: load_table(spark, data_dir, f"subscriber_{feed}") for feed in ATTRIBUTES
    }


@pytest.fixture(scope="module")
def people(spark, medium_dir):
    return materialize(models.build_subscribers(load_feeds(spark, medium_dir)))


@pytest.mark.parametrize("dataset", ["small_dir", "awkward_dir"])
def test_export_preserves_all_attributes_and_is_idempotent(
    request, spark, dataset, tmp_path
):
    data_dir = request.getfixturevalue(dataset)
    export.land_feeds(load_feeds(spark, data_dir), str(tmp_path))
    first_run_rows = collect_sorted_rows(
        export.export_profiles(spark, str(tmp_path), str(tmp_path / "export"))
    )
    rerun_df = export.export_profiles(spark, str(tmp_path), str(tmp_path / "export"))
    assert (
        len(rerun_df.columns) == 30 and collect_sorted_rows(rerun_df) == first_run_rows
    )
    assert_rows(
        rerun_df.select(rerun_df.columns[:28]),
        fetch_sql_rows(data_dir, duckdb_sql.UNLABELLED_PROFILES),
    )
    assert len({(row[0], *row[28:]) for row in first_run_rows}) == len(
        {row[0] for row in first_run_rows}
    )


def test_merge_feeds_distributes_hot_key_across_partitions(spark):
    def make_feed_df(column):
        return spark.range(1000).selectExpr(
            "greatest(id, 199) AS customer_id", f"id % 2 AS {column}"
        )

    merged_df = export.merge_feeds(map(make_feed_df, "abc")).withColumn(
        "task", F.spark_partition_id()
    )
    counts_df = materialize(
        merged_df.groupBy(
            "task", (F.col("customer_id") == 199).alias("hot"), *"abc"
        ).count()
    )
    assert_rows(
        counts_df.filter("hot").groupBy(*"abc").sum("count"),
        [(*values, 100**3) for values in product((0, 1), repeat=3)],
    )
    assert_rows(counts_df.filter("NOT hot").groupBy().sum("count"), [(800,)])
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                counts_df.groupBy("task").sum("count")
            )
        )
        < 200**3 / 3
    )


def test_rare_segment_forms_separate_cluster(spark):
    category = (
        F.when(F.col("id") < 2, "rare")
        .when(F.col("id") % 2 == 0, "even")
        .otherwise("odd")
    )
    subscribers_df = spark.range(5000).select(
        F.col("id").alias("customer_id"), *(category.alias(name) for name in "abc")
    )
    assert_rows(
        models.cluster_subscribers(subscribers_df)
        .groupBy("segment")
        .count()
        .drop("segment"),
        [(2,), (2499,), (2499,)],
    )


def test_labels_are_uniform_and_independent(spark):
    labelled_rows = collect_sorted_rows(
        export.with_labels(spark.range(30_000).toDF("customer_id"))
    )
    assert_distribution(
        [row[1:] for row in labelled_rows], list(product(INCOME_CATEGORIES, SEGMENTS))
    )


def test_clusters_meet_size_and_cost_thresholds_and_are_independent_of_partitioning(
    people,
):
    def compute_kmodes_cost(rows):
        value_counts = [
            Counter(value for value in column if value is not None)
            for column in zip(*rows)
        ]
        return sum(counts.total() - max(counts.values()) for counts in value_counts)

    segment_by_customer = dict(collect_sorted_rows(models.cluster_subscribers(people)))
    rows_by_segment = defaultdict(list)
    for customer_id, *values in collect_sorted_rows(people):
        rows_by_segment[segment_by_customer[customer_id]].append(values)
    all_rows = [values for members in rows_by_segment.values() for values in members]
    assert rows_by_segment.keys() == {0, 1, 2}
    assert min(map(len, rows_by_segment.values())) >= 0.05 * len(all_rows)
    assert sum(
        map(compute_kmodes_cost, rows_by_segment.values())
    ) <= 0.85 * compute_kmodes_cost(all_rows)
    assert segment_by_customer == dict(
        collect_sorted_rows(models.cluster_subscribers(people.repartition(5)))
    )


def test_income_prediction_beats_majority_baseline_without_label_leakage(people):
    predictions = collect_sorted_rows(models.predict_income(people))
    majority_class = Counter(
        label for _, label, held_out, _ in predictions if label and not held_out
    ).most_common(1)[0][0]
    holdout = [
        (label, prediction)
        for _, label, held_out, prediction in predictions
        if label and held_out
    ]
    assert len(holdout) >= 500
    assert sum(
        (label == prediction) - (label == majority_class)
        for label, prediction in holdout
    ) >= 0.2 * len(holdout)

    perturbed_income = F.when(F.col("customer_id") % 5 == 0, "0-4999").otherwise(
        F.col("monthly_income")
    )
    perturbed_predictions = collect_sorted_rows(
        models.predict_income(people.withColumn("monthly_income", perturbed_income))
    )
    assert [row[3] for row in perturbed_predictions] == [row[3] for row in predictions]
    assert {row[3] for row in predictions} == set(INCOME_CATEGORIES)


def test_audience_cube_does_not_broadcast_even_small_feeds(spark, small_dir):
    cube_df = reports.audience_cube(load_feeds(spark, small_dir))
    assert cube_df.collect()
    assert "Broadcast" not in physical_plan(cube_df)
