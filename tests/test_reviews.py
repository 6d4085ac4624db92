"""Tests for the reviews pipeline. All data is synthetic, and some lines are intentionally malformed."""

from __future__ import annotations

import json
import logging
import math
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from martwright.plans.reviews import (
    business_history,
    feed_audits,
    ingest,
    latest_reviews,
    mart,
    models,
    queries,
)
from martwright.plans.reviews.feeds import (
    BUSINESS,
    REVIEW,
    parse_listings,
    read_delivery,
)
from martwright.session import session_settings
from martwright.sources.deliveries import OutOfOrderDeliveryError
from martwright.sources.json_lines import write_lines
from tests.support.compare import assert_rows, physical_plan, collect_sorted_rows
from tests.support.frames import make_df, json_lines, stopping_at_commit

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
FIRST = datetime(2025, 1, 1)
SECOND = datetime(2025, 2, 1)

HISTORY = [
    (1, "a", "Alder", "Reno", FIRST, SECOND, False),
    (2, "b", "Birch", "Boise", FIRST, None, True),
    (3, "c", "Cedar", "Tucson", FIRST, None, True),
    (4, "d", "Dogwood", None, FIRST, None, True),
    (5, "e", "Elm", "Reno", FIRST, None, True),
    (6, "a", "Alder", "Tampa", SECOND, None, True),
    (7, "f", "Fir", "Boise", SECOND, None, True),
]
MART = [("a", 6, 4.5, 3), ("b", 2, 3.0, 1)]


def to_json_lines(fields, *rows):
    return [json.dumps(dict(zip(fields.split(), row))) for row in rows]


@pytest.fixture
def business_lines(spark):
    fields = "business_id name city"
    january_lines = to_json_lines(
        fields, *(row[1:4] for row in HISTORY[:5]), ("nameless", None, "Reno")
    )
    february_lines = to_json_lines(
        fields,
        ("a", "Alder", "overruled by the next line"),
        ("a", "Alder", "Tampa"),
        ("b", "Birch Two", "Boise"),
        ("c", "Cedar", None),
        ("d", "Dogwood", "Reno"),
        ("f", "Fir", "Boise"),
    )
    return json_lines(
        spark, {JANUARY: [*january_lines, '{"cut": "of'], FEBRUARY: february_lines}
    )


@pytest.fixture
def review_lines(spark):
    fields = "review_id business_id stars"
    january_lines = to_json_lines(
        fields, ("r1", "a", 5), ("r3", "a", None), ("r6", "z", 1)
    )
    february_lines = to_json_lines(
        fields, ("r1", "a", 4), ("r4", "b", 2), (None, "b", 4)
    )
    return json_lines(spark, {JANUARY: january_lines, FEBRUARY: [*february_lines, " "]})


def test_history_merge_resumes_after_failure_and_rejects_out_of_order_deliveries(
    business_lines, store
):
    with stopping_at_commit(2):
        business_history.merge_pending_deliveries(business_lines, store)
    assert store.read(business_history.DIMENSION).count() == 5
    assert_rows(
        business_history.merge_pending_deliveries(business_lines, store), HISTORY
    )

    listings_df = parse_listings(business_lines, "city")
    with store.transaction() as transaction:
        assert_rows(
            business_history.merge_deliveries(transaction, listings_df, [FEBRUARY]),
            HISTORY,
        )
        with pytest.raises(OutOfOrderDeliveryError):
            business_history.merge_deliveries(transaction, listings_df, [JANUARY])


def test_build_mart_uses_stored_dimension(
    spark, business_lines, review_lines, store, namespace
):
    for day in (JANUARY, FEBRUARY):
        mart_df = mart.build_mart(
            business_lines.filter(F.col("delivered_on") == day),
            review_lines,
            store,
            namespace,
        )
        if day == JANUARY:
            assert_rows(
                store.read("business_rejects").select("reason"),
                [("malformed",), ("missing_name",)],
            )
    assert_rows(mart_df, MART)
    assert_rows(spark.table(f"{namespace}.dim_business"), HISTORY)
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables(namespace)
    }
    assert table_types == dict.fromkeys(
        ["business_raw", "review_raw", "dim_business", "rating_mart"], "EXTERNAL"
    )


def test_run_deliveries_is_resumable_and_idempotent(
    spark, business_lines, review_lines, store, namespace, tmp_path
):
    def run_pipeline(run_date):
        return mart.run_deliveries(
            business_lines,
            review_lines,
            str(tmp_path / "raw"),
            store,
            namespace,
            run_date,
        )

    expected_log = [(JANUARY, 7, 3, 5, 5, 1, 2), (FEBRUARY, 6, 4, 6, 7, 2, 4)]
    assert_rows(run_pipeline(JANUARY), expected_log[:1])
    with stopping_at_commit():
        run_pipeline(FEBRUARY)
    for _ in range(2):
        assert_rows(run_pipeline(FEBRUARY), expected_log)
    assert_rows(spark.table(f"{namespace}.{mart.MART}"), MART)
    assert store.read("review_raw").count() == 6


def test_partially_landed_delivery_is_not_loaded(business_lines, store, tmp_path):
    mart.land_delivery(business_lines, BUSINESS, str(tmp_path), JANUARY)
    with pytest.raises(FileNotFoundError, match="review delivery"):
        mart.load_delivery(str(tmp_path), store, JANUARY)


def test_review_upsert_is_idempotent_and_order_independent(review_lines, store):
    latest_reviews.upsert_delivery(review_lines, store, FEBRUARY)
    latest_df = latest_reviews.upsert_deliveries(review_lines, store)
    assert_rows(
        latest_df.filter("review_id = 'r1'"),
        [("r1", "a", 4.0, None, JANUARY, FEBRUARY, 2)],
    )
    assert_rows(
        store.read(latest_reviews.REJECTS).select("reason"),
        [("blank",), ("missing_review_id",)],
    )


def test_raw_ingest_preserves_nested_values_and_is_idempotent(
    spark, tmp_path, namespace, caplog
):
    lines = ['{"business_id":"a","hours":{"open":7,"open":8},"tags":["x"]}']
    lines += ["", '[{"stray":1}]', '{"hours":"text"} tail']
    write_lines(json_lines(spark, {JANUARY: lines}), str(tmp_path / "raw/business"))
    for _ in range(2):
        with caplog.at_level(logging.INFO, "martwright"):
            report_df = ingest.ingest_raw_feeds(
                spark, str(tmp_path / "raw"), str(tmp_path), namespace, ["business"]
            )
    assert_rows(report_df, [("business", 3, 2, 1, "business_id,hours,tags")])
    raw_df = spark.table(f"{namespace}.raw_business")
    assert raw_df.dropna(how="all", subset=raw_df.columns[:3]).collect() == [
        ("a", (8,), ["x"], None)
    ]
    assert raw_df.exceptAll(spark.read.parquet(str(tmp_path / "business"))).isEmpty()
    assert spark.catalog.getTable(f"{namespace}.raw_business").tableType == "MANAGED"
    assert "struct<open:bigint>" in caplog.text and "begins with" in caplog.text


@pytest.mark.parametrize(
    "ids", [["1" * 23, "1" * 22 + "2"], ["1.5", "1.50"], ['"100.0"', "1e2"]]
)
def test_raw_ingest_distinguishes_ids_that_collide_as_doubles(
    spark, tmp_path, namespace, ids
):
    lines = [
        f'{{"business_id":{business_id},"a.b":"x","A.b":1,"found":true}}'
        for business_id in ids
    ]
    write_lines(json_lines(spark, {JANUARY: lines}), str(tmp_path / "raw/business"))
    report_df = ingest.ingest_raw_feeds(
        spark, str(tmp_path / "raw"), str(tmp_path), namespace, ["business"]
    )
    assert_rows(report_df, [("business", 2, 0, 2, "A.b,a.b,business_id,found")])


def test_load_with_declared_schema_overwrites_table(
    spark, review_lines, tmp_path, namespace
):
    for day in (JANUARY, FEBRUARY):
        write_lines(
            review_lines.filter(F.col("delivered_on") == day), str(tmp_path / "raw")
        )
        reviews_df = ingest.load_with_declared_schema(
            spark, REVIEW, str(tmp_path / "raw"), str(tmp_path), namespace
        )
        assert reviews_df.count() == 3
    assert_rows(reviews_df.select("review_id"), [("r1",), ("r4",), (None,)])
    assert_rows(spark.read.parquet(str(tmp_path / "review_rejects")), [("blank", " ")])


def test_line_ids_follow_file_order_across_input_splits(spark, tmp_path):
    lines = [f'{{"n": {line_id}}}' for line_id in range(1, 401)]
    (tmp_path / "a.json").write_text("\n".join(lines[:90]))
    (tmp_path / "b.json").write_text("\n".join(lines[90:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        delivery_df = read_delivery(spark, str(tmp_path), JANUARY)
    assert_rows(
        delivery_df,
        [(line_id, JANUARY, line) for line_id, line in enumerate(lines, start=1)],
    )


def test_schema_audits_infer_types_from_json_literals(spark):
    line = (
        '{"twice":1,"twice":"a\\":","huge":%s,"sci":1e2,"deep":{"a":{"b":[{"c":1}],"n":null}}}'
        % ("9" * 60)
    )
    feeds = {"feed": json_lines(spark, {JANUARY: [line]})}
    expected_types = {
        "twice": "string",
        "huge": "bigint",
        "sci": "double",
        "deep": "struct",
        "deep.a": "struct",
    }
    expected_types |= {"deep.a.b": "array", "deep.a.n": "string"}
    assert_rows(
        feed_audits.build_schema_report(feeds).drop("feed"), expected_types.items()
    )
    expected_kinds = {
        "twice": "string",
        "huge": "number",
        "sci": "number",
        "deep": "object",
    }
    assert_rows(
        feed_audits.detect_schema_drift(feeds).select("field_name", "json_kind"),
        expected_kinds.items(),
    )


def test_schema_report_job_count_does_not_scale_with_nesting_depth(spark):
    sc, job_counts = spark.sparkContext, []
    for depth in (2, 40):
        sc.setJobGroup(f"depth {depth}", "schema report")
        line = '{"a":' * depth + "1" + "}" * depth
        report_df = feed_audits.build_schema_report(
            {"feed": json_lines(spark, {JANUARY: [line]})}
        )
        field_paths = [".".join("a" * level) for level in range(1, depth + 1)]
        assert_rows(
            report_df.drop("feed"),
            zip(field_paths, ["struct"] * (depth - 1) + ["bigint"]),
        )
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] <= job_counts[0] + 2


def test_schema_audits_handle_long_escaped_strings(spark):
    feeds = {
        "feed": json_lines(spark, {JANUARY: [json.dumps({"text": 'é"' * 100_000})]})
    }
    assert_rows(feed_audits.build_schema_report(feeds), [("feed", "text", "string")])


def test_quarantine_is_partitioned_by_feed_and_delivery_date(
    business_lines, review_lines, tmp_path
):
    for _ in range(2):
        assert (
            feed_audits.quarantine_invalid_lines(
                business_lines, review_lines, str(tmp_path)
            ).count()
            == 4
        )
    partitions = {str(path.relative_to(tmp_path)) for path in tmp_path.glob("feed=*/*")}
    assert partitions == {
        f"feed=business/delivered_on={JANUARY}",
        f"feed=review/delivered_on={FEBRUARY}",
    }


def test_rating_trend_parses_each_line_once(spark, small_dir):
    assert (
        physical_plan(queries.business_rating_trend(spark, small_dir)).count(
            "from_json("
        )
        == 1
    )


def test_stars_model_beats_mean_baseline_on_holdout_set(spark, medium_dir):
    predictions = collect_sorted_rows(queries.review_stars_model(spark, medium_dir))
    train_mean = fmean(
        stars for _, stars, is_held_out, _ in predictions if stars and not is_held_out
    )
    holdout = [
        (stars, predicted)
        for _, stars, is_held_out, predicted in predictions
        if stars and is_held_out
    ]
    rmse = math.sqrt(fmean((stars - predicted) ** 2 for stars, predicted in holdout))
    assert len(holdout) >= 400
    assert rmse <= 0.75 * math.sqrt(
        fmean((stars - train_mean) ** 2 for stars, _ in holdout)
    )
    assert all(1 <= predicted <= 5 for *_, predicted in predictions)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], 3),
        ([("", 4.0), ("!", 4.0)], 4),
        ([("", 1.0), ("?", 3.0)], 2),
        ([("good", 5.0), ("bad", 1.0)] * 20, 5),
    ],
)
def test_predictions_ignore_case_and_holdout_labels(spark, training, expected):
    rows = [(*row, False) for row in training] + [
        ("good", 1.0, True),
        ("GOOD", 1.0, True),
    ]
    predictions_df = models.predict_stars(
        make_df(spark, "text string, stars double, is_held_out boolean", rows)
    )
    ((predicted,),) = collect_sorted_rows(
        predictions_df.filter("is_held_out").select("predicted_stars").distinct()
    )
    assert predicted == pytest.approx(expected, abs=0.1)
