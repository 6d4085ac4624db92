from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pytest

from martwright import cli
from martwright.registry import QUERIES
from martwright.sources.csv_files import read_csv
from martwright.sources.store import TableStore
from tests.support.compare import assert_rows
from tests.support.frames import stopping_at_commit

NEW_APPLICATION_SCRIPT = """
import sys
from martwright import cli, session
settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.warehouse.dir": sys.argv[1]}
spark = session.build_session("again", "local[2]", settings)
for line in sys.argv[3:]:
    cli.main(line.split(), spark)
print([spark.table(name).count() for name in sys.argv[2].split()])
"""


@pytest.fixture
def run(spark, tmp_path, small_dir, namespace):
    def run_command(command):
        cli.main(
            command.format(tmp=tmp_path, data=small_dir, namespace=namespace).split(),
            spark,
        )

    return run_command


def test_list_shows_every_query_with_description(run, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


def test_query_prints_or_writes_result(spark, run, tmp_path, capsys):
    run("query --name next_load_window --data {data}")
    assert "2025-04-18 00:00:00" in capsys.readouterr().out
    run("query --name next_load_window --data {data} --output {tmp}/window")
    assert spark.read.parquet(f"{tmp_path}/window").count() == 1


@pytest.mark.parametrize(
    "line",
    [
        "query --name unheard_of --data x",
        "generate --table cars --rows 1",
        "log-metrics",
    ],
)
def test_exits_on_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_exports_profiles_from_generated_feeds(spark, run, tmp_path):
    run("generate --table subscribers --rows 40 --output {tmp}/feeds")
    run("export-profiles --feeds {tmp}/feeds --output {tmp}/profiles --seed 7")
    assert read_csv(spark, f"{tmp_path}/profiles").count() == 40


def test_build_mart_retains_reviews_across_daily_loads(spark, run, tmp_path, namespace):
    command = "build-mart --target {tmp}/mart --namespace {namespace} --business {tmp}/business --reviews {tmp}/review"
    daily_loads = [
        ("2025-01-01", '{"business_id": "a", "name": "Alder"}\n', 5, (5.0, 1)),
        ("2025-01-02", "", 1, (3.0, 2)),
    ]
    for day, business_json, stars, expected in daily_loads:
        (tmp_path / "business").write_text(business_json)
        (tmp_path / "review").write_text(
            json.dumps({"business_id": "a", "review_id": day, "stars": stars})
        )
        with stopping_at_commit(after_it=stars == 1):
            run(f"{command} --delivered-on {day}")
        run(f"{command} --delivered-on {day}")
        assert_rows(spark.table(f"{namespace}.rating_mart"), [("a", 1, *expected)])


def test_new_spark_application_reruns_jobs_and_registers_existing_tables(
    spark, run, tmp_path, namespace
):
    (tmp_path / "business").write_text('{"business_id": "a", "name": "Alder"}\n')
    (tmp_path / "review").write_text(
        '{"business_id": "a", "review_id": "r", "stars": 4}\n' * 2
    )
    (tmp_path / "orders.csv").write_text(
        "order_id,customer_name,product,amount,order_date\n" + "1,007,,2.5,\n" * 3
    )
    rerun_commands = [
        "ingest-feeds --raw {tmp} --processed {tmp}/processed --namespace {namespace}",
        "build-mart --target {tmp}/mart --namespace {namespace} --business {tmp}/business --reviews {tmp}/review"
        " --delivered-on 2025-01-01",
    ]
    for command in rerun_commands:
        run(command)
    run(
        "refresh-star-csv --source {tmp}/orders.csv --target {tmp}/star --namespace {namespace} --no-multi-line"
    )
    customers_df = read_csv(
        spark,
        f"{tmp_path}/star/csv/dim_customer",
        "customer_name string, customer_id int",
    )
    assert_rows(customers_df, [("007", 1)])

    tables = "{namespace}.raw_review {namespace}.rating_mart kept.fact_sales"
    arg_templates = [
        "{tmp}/catalog",
        tables,
        *rerun_commands,
        "register-store --store {tmp}/star --namespace kept",
    ]
    args = [
        template.format(tmp=tmp_path, namespace=namespace) for template in arg_templates
    ]
    result = subprocess.run(
        [sys.executable, "-c", NEW_APPLICATION_SCRIPT, *args],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.splitlines()[-1:] == ["[2, 1, 3]"], result.stderr


def test_warehouse_syncs_after_ledger_bootstrap_and_update(spark, run, namespace):
    ledger_args = " --ledger {tmp} --namespace {namespace}"
    run(
        "bootstrap-ledger --extracts {data} --warehouse-namespace {namespace}_dwh"
        + ledger_args
    )
    initial_order_count = spark.table(f"{namespace}.orders").count()
    run(
        "apply-batch --requests {data}/shop_requests.parquet --load-time 2025-04-18T00:00"
        + ledger_args
    )
    run("write-back-totals" + ledger_args)
    assert (
        spark.table(f"{namespace}.orders").filter("total_amount IS NOT NULL").count()
        > initial_order_count
    )

    warehouse_args = " --target {tmp}/warehouse --namespace {namespace}_dwh"
    run("load-warehouse --ledger {data}" + warehouse_args)
    run("sync-warehouse --ledger {tmp}" + warehouse_args)
    order_items_df = spark.table(f"{namespace}.order_items").filter(
        "order_id IS NOT NULL"
    )
    assert order_items_df.join(
        spark.table(f"{namespace}_dwh.fact_sales"), "order_item_id", "left_anti"
    ).isEmpty()


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("restate-profit --ledger {data}", "profit_fact"),
        ("stream --job ratings --source {data}/review_json.parquet", "rating_totals"),
        (
            "stream-requests --job orders --source {data}/shop_requests.parquet --ledger {data}",
            "order_sums",
        ),
        (
            "run-deliveries --business {data}/business_json.parquet --reviews {data}/review_json.parquet"
            " --raw {tmp}/raw --namespace {namespace} --run-date 2024-01-01",
            "delivery_runs",
        ),
    ],
)
def test_job_populates_target_table(spark, run, tmp_path, line, table):
    run(line + " --target {tmp}/target")
    assert not TableStore(spark, f"{tmp_path}/target").read(table).isEmpty()


def test_metrics_are_logged(run, tmp_path):
    run("log-metrics --source {data}/host_texts.parquet --logs {tmp}")
    assert any(tmp_path.glob("logs/host=*/log_name=data_log_*.txt/*.txt"))
