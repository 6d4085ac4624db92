"""Tests for the host monitoring pipeline. All hosts and command output are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from martwright.plans.hosts import duckdb_sql, queries, reports
from martwright.plans.hosts.daily_logs import DailyLogs
from martwright.plans.hosts.log_folders import RECORDS, load_log_folder
from martwright.plans.hosts.readings import derive_metrics
from martwright.plans.hosts.records import parse_logs
from tests.support.compare import (
    assert_rows,
    physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.frames import make_df, stopping_at_commit

START = datetime(2025, 4, 3, 10, 0, 1)

RECORD = """\
======== Thu Apr  3 10:00:01 UTC 2025 ========
CPU Usage:
12.3%
Memory Usage:
3000/7953 MB (37.7216%)
Disk Usage:
41% of 100G

"""
EMPTY_RECORD = "======== Thu Apr  3 10:15:01 UTC 2025 ========\nCPU Usage:\n\nMemory Usage:\n\nDisk Usage:\n\n\n"

SAMPLE = [
    (0, "top", "%Cpu(s): 10.0 us,  2.3 sy,  0.0 ni, 87.7 id,  0.0 wa\n"),
    (0, "free", "total used\nMem:   7953   3000   4000\n"),
    (0, "df", "Filesystem Size\n/dev/sda1   100G   41G   59G   41% /\n"),
]


def make_host_texts_df(spark, outputs):
    """Build a DataFrame of raw text for one host from (minutes after START, origin, body) tuples."""
    rows = [
        (n, "web", START + timedelta(minutes=minutes), *output)
        for n, (minutes, *output) in enumerate(outputs)
    ]
    return make_df(
        spark,
        "text_id bigint, host string, captured_at timestamp_ntz, origin string, body string",
        rows,
    )


def read_log_files(base_dir):
    return sorted(
        path.read_text()
        for path in base_dir.glob("logs/host=web/log_name=data_log_20250403.txt/*.txt")
    )


def test_later_runs_append_eight_line_records_to_the_same_log(spark, tmp_path):
    logs = DailyLogs(spark, str(tmp_path / "new"))
    logs.append(make_host_texts_df(spark, SAMPLE))
    logs.append(make_host_texts_df(spark, [*SAMPLE, (15, "top", "top: failed\n")]))
    assert read_log_files(tmp_path / "new") == [RECORD, EMPTY_RECORD]


@pytest.mark.parametrize(("commit", "after_it"), [(1, False), (1, True), (2, False)])
def test_restart_logs_each_sample_exactly_once_at_subsecond_intervals(
    spark, tmp_path, commit, after_it
):
    logs = DailyLogs(spark, str(tmp_path))
    logs.append(make_host_texts_df(spark, SAMPLE))
    batch_df = make_host_texts_df(
        spark,
        [
            *((0.001, *output) for _, *output in SAMPLE),
            (15, "df", None),
            (15.001, "df", None),
        ],
    )
    with stopping_at_commit(commit, after_it):
        logs.append(batch_df)
    logs.append(batch_df)
    assert "".join(read_log_files(tmp_path)) == RECORD * 2 + EMPTY_RECORD * 2


def test_late_arriving_output_is_quarantined_once(spark, tmp_path):
    logs = DailyLogs(spark, str(tmp_path))
    for outputs in (SAMPLE[:1], SAMPLE[1:2], SAMPLE[:2]):
        logs.append(make_host_texts_df(spark, outputs))
    assert_rows(logs.read().select("cpu_pct", "mem_used_mb"), [(12.3, None)])
    expected = {"mem_used_mb": "3000", "mem_total_mb": "7953"}
    assert_rows(
        logs.late_readings(),
        [("web", START, *reading, "after_its_record") for reading in expected.items()],
    )


def test_load_log_folder_handles_new_appended_truncated_and_deleted_files(
    spark, tmp_path, store, namespace
):
    log_dir = tmp_path / "the logs"

    def write_logs(**body_by_host):
        for host, body in body_by_host.items():
            (log_dir / host).mkdir(parents=True, exist_ok=True)
            (log_dir / host / "data_log_20250402.txt").write_text(body)

    write_logs(
        growing=RECORD[:70],
        emptied=RECORD,
        garbled=RECORD,
        rotated=RECORD,
        **{"a+b %2F 100": EMPTY_RECORD},
    )
    (log_dir / "growing/notes.txt").write_text(RECORD)
    assert load_log_folder(str(log_dir), store).count() == 5

    write_logs(growing=RECORD * 2, emptied="", garbled="no record", new=RECORD)
    (log_dir / "rotated/data_log_20250402.txt").unlink()
    with stopping_at_commit():
        load_log_folder(str(log_dir), store)
    for _ in range(2):
        load_log_folder(str(log_dir), store)

    day = date(2025, 4, 2)
    readings = (START, 12.3, 3000, 7953, 37.7216, 41, "100G")
    expected = [
        (host, day, n, *readings)
        for host, n in [("growing", 1), ("growing", 2), ("rotated", 1), ("new", 1)]
    ]
    expected += [("a+b / 100", day, 1, START + timedelta(minutes=15), *[None] * 6)]
    store.snapshot().register(namespace)
    assert_rows(
        spark.table(f"{namespace}.{RECORDS}").select(store.read(RECORDS).columns),
        expected,
    )


def test_large_outputs_and_logs_are_parsed_without_truncation(spark):
    padding = "9" * 200_000
    outputs = [
        (0, "top", f"{padding}\nCpu(s): {padding} us, 75.0 id\n"),
        (0, "log", RECORD * 20_000),
    ]
    assert_rows(
        derive_metrics(make_host_texts_df(spark, outputs)).select("cpu_pct"), [(25.0,)]
    )
    records_df = parse_logs(make_host_texts_df(spark, outputs))
    assert_rows(
        records_df.groupBy("logged_at", "mem_pct").count(), [(START, 37.7216, 20_000)]
    )


def test_sampling_gap_must_exceed_twenty_minutes(spark):
    gaps_df = reports.find_sampling_gaps(
        make_host_texts_df(
            spark, [(minutes, "df", None) for minutes in (0, 20, 20, 40.001)]
        )
    )
    assert_rows(
        gaps_df,
        [
            (
                "web",
                START + timedelta(minutes=20),
                START + timedelta(minutes=40.001),
                1200,
            )
        ],
    )


def test_sampling_gaps_query_prunes_body_column(spark, small_dir):
    assert "body" not in physical_plan(queries.host_sampling_gaps(spark, small_dir))


def test_overload_episode_spans_partitions_and_ends_at_low_reading_or_gap(strained):
    idle_by_minute = {
        **dict.fromkeys(range(30), 10),
        7: 1,
        9: "unreadable",
        30: 10.1,
        31: 0,
        32: 0,
        53: 0,
        73: 0,
        93: 5,
    }
    outputs = [
        (minutes, "top", f"Cpu(s): {value} id\n")
        for minutes, value in idle_by_minute.items()
    ]
    expected = [(0, 29, 29, 99.0), (53, 93, 3, 100.0)]
    assert_rows(
        reports.find_overload_episodes(make_host_texts_df(strained, outputs)),
        [
            (
                "web",
                START + timedelta(minutes=start),
                START + timedelta(minutes=end),
                *stats,
            )
            for start, end, *stats in expected
        ],
    )


def test_disk_usage_forecast_extrapolates_linear_trend(spark):
    outputs = [
        (day * 24 * 60, "df", f"/dev/a 9G 1G 1G {90 + 2 * day}% /\n")
        for day in range(3)
    ]
    assert_rows(
        reports.forecast_disk_usage(make_host_texts_df(spark, outputs)),
        [("web", 3, START + timedelta(days=2), 94.0, 108.0)],
    )


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    request, spark, dataset
):
    data_dir = request.getfixturevalue(dataset)
    sql = f"SELECT host, list(cpu_pct ORDER BY cpu_pct) FROM ({duckdb_sql.CPU_READINGS}) GROUP BY host"
    readings_by_host = dict(fetch_sql_rows(data_dir, sql))
    estimates = collect_sorted_rows(queries.approx_cpu_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        host: len(values) for host, values in readings_by_host.items()
    }
    for host, count, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [
                rank
                for rank, value in enumerate(readings_by_host[host], start=1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )
