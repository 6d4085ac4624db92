"""Check each stream against its batch SQL, using edge-case data in three micro-batches with injected failures."""

from __future__ import annotations

import os
import random
import time

import pyarrow.parquet as pq
import pytest

from martwright.plans.hosts import duckdb_sql as hosts_sql
from martwright.plans.ledger import duckdb_sql as ledger_sql
from martwright.plans.reviews import duckdb_sql as reviews_sql
from martwright.plans.reviews.business_history import DIMENSION
from martwright.plans.reviews.feeds import LINES_SCHEMA
from martwright.sources.datasets import load_table
from martwright.streaming import hosts, ledger, reviews
from martwright.streaming.micro_batches import LAST_BATCH_ID_KEY, read_arrivals
from tests.support.compare import assert_matches_sql
from tests.support.frames import stopping_at_commit


def shuffled(table):
    indices = random.Random(4).sample(range(len(table)), len(table))
    return [table.take(indices[batch_index::3]) for batch_index in range(3)]


def by_delivery(table):
    days = table["delivered_on"].to_pylist()
    first, *middle, last = sorted(set(days))
    return [
        table.filter([day in batch_days for day in days])
        for batch_days in ([first, middle[0]], middle[1:], [last])
    ]


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    def create_stream(table_name, schema, split_batches=shuffled):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_index, batch in enumerate(
            split_batches(pq.read_table(f"{awkward_dir}/{table_name}.parquet"))
        ):
            pq.write_table(batch, input_dir / f"{batch_index}.parquet")
            os.utime(
                input_dir / f"{batch_index}.parquet",
                (time.time() - 60 + batch_index,) * 2,
            )
        return read_arrivals(spark, str(input_dir), schema, files_per_batch=1)

    return create_stream


def run_with_restarts(store, start_query):
    """Run the query with two injected failures, so Spark replays a committed batch and then an uncommitted one."""
    for fail_after_commit in (True, False):
        with stopping_at_commit(after_it=fail_after_commit):
            start_query().awaitTermination()
        assert store.snapshot().progress[LAST_BATCH_ID_KEY] == 0
    final_query = start_query()
    final_query.awaitTermination()
    assert (
        store.snapshot().progress[LAST_BATCH_ID_KEY] == 2
        and not final_query.lastProgress.stateOperators
    )


def test_readings_are_appended_exactly_once_to_daily_partitions(
    spark, arrivals, awkward_dir, tmp_path, monkeypatch
):
    texts_df = arrivals("host_texts", hosts.TEXTS_SCHEMA)
    output_dir = str(tmp_path / "target")
    original_start_batches = hosts.start_batches

    def start_failing_batches(stream_df, checkpoint, process_batch, trigger_interval):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_start_batches(
            stream_df, checkpoint, process_batch_then_fail, trigger_interval
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(hosts, "start_batches", start_failing_batches)
        hosts.append_daily_readings(texts_df, output_dir).awaitTermination()
    hosts.append_daily_readings(texts_df, output_dir).awaitTermination()

    assert_matches_sql(
        hosts.daily_readings(spark, output_dir), awkward_dir, hosts_sql.USAGE_READINGS
    )
    partitions = {path.name for path in tmp_path.glob("target/readings/*=*")}
    assert partitions == {"sample_day=2025-03-29", "sample_day=2025-03-30"}


def test_late_readings_update_hourly_aggregates(arrivals, awkward_dir, store):
    texts_df = arrivals("host_texts", hosts.TEXTS_SCHEMA)
    run_with_restarts(store, lambda: hosts.maintain_hourly_cpu(texts_df, store))
    assert_matches_sql(hosts.hourly_cpu(store), awkward_dir, hosts_sql.HOURLY_CPU)


def test_ratings_count_each_line_once(arrivals, awkward_dir, store):
    lines_df = arrivals("review_json", LINES_SCHEMA)
    run_with_restarts(store, lambda: reviews.maintain_ratings(lines_df, store))
    assert_matches_sql(
        reviews.read_business_ratings(store), awkward_dir, reviews_sql.BUSINESS_RATINGS
    )
    rejects_df = store.read(reviews.REJECTS_TABLE)
    assert rejects_df.count() == rejects_df.select("line_id").distinct().count() > 0


def test_replay_does_not_drop_or_duplicate_history_versions(
    arrivals, awkward_dir, store
):
    lines_df = arrivals("business_json", LINES_SCHEMA, by_delivery)
    run_with_restarts(store, lambda: reviews.maintain_business_history(lines_df, store))
    assert_matches_sql(
        store.read(DIMENSION), awkward_dir, reviews_sql.BUSINESS_HISTORY_MERGE
    )


def test_older_patch_does_not_overwrite_newer_patch(
    spark, arrivals, awkward_dir, store
):
    requests_df = arrivals("shop_requests", ledger.REQUESTS_SCHEMA)
    customers_df = load_table(spark, awkward_dir, "shop_customers")
    run_with_restarts(
        store, lambda: ledger.maintain_latest_values(requests_df, customers_df, store)
    )
    assert_matches_sql(
        ledger.read_latest_values(store), awkward_dir, ledger_sql.LATEST_PATCHES
    )


def test_lines_join_to_orders_regardless_of_arrival_order(
    spark, arrivals, awkward_dir, store
):
    requests_df = arrivals("shop_requests", ledger.REQUESTS_SCHEMA)
    products_df = load_table(spark, awkward_dir, "shop_products")
    run_with_restarts(
        store, lambda: ledger.maintain_orders(requests_df, products_df, store)
    )
    assert_matches_sql(
        ledger.read_assembled_orders(store), awkward_dir, ledger_sql.ASSEMBLED_ORDERS
    )
