from __future__ import annotations

import json
import random
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from martwright.session import run_in_parallel, session_settings
from martwright.sources import catalog, workspace
from martwright.sources import store as store_module
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.json_lines import parse_lines, read_lines, write_lines
from martwright.sources.store import TableStore
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.frames import make_df

PAIRS_SCHEMA = "id bigint, value string"


def test_csv_round_trip_preserves_all_strings_except_empty(spark, tmp_path):
    values = [
        'a "b", c',
        " padded ",
        "two\nlines",
        "a\r\nb",
        "\r",
        "NA",
        "null",
        "1\\2\\",
        '"',
        "#x",
        "\0",
        "🌿",
        None,
    ]
    output_dir = str(tmp_path / "export")
    write_csv(
        make_df(spark, PAIRS_SCHEMA, [(-1, "replaced by the next write")]), output_dir
    )
    write_csv(make_df(spark, PAIRS_SCHEMA, list(enumerate([*values, ""]))), output_dir)
    assert_rows(read_csv(spark, output_dir, PAIRS_SCHEMA), enumerate([*values, None]))


def test_csv_doubles_quotes_and_infers_types(spark, tmp_path):
    write_csv(
        make_df(spark, PAIRS_SCHEMA, [(1, 'a "b" \\')]).coalesce(1),
        str(tmp_path / "export"),
    )
    assert (
        next((tmp_path / "export").glob("*.csv")).read_text()
        == 'id,value\n1,"a ""b"" \\"\n'
    )
    assert read_csv(spark, str(tmp_path / "export")).dtypes == [
        ("id", "int"),
        ("value", "string"),
    ]


def test_csv_header_must_match_schema_ignoring_case(spark, tmp_path):
    (tmp_path / "good.csv").write_text("Id,Value\r\n1,a\r\n")
    (tmp_path / "swapped.csv").write_text("value,id\n1,2\n")
    assert_rows(read_csv(spark, str(tmp_path / "good.csv"), PAIRS_SCHEMA), [(1, "a")])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "swapped.csv"), PAIRS_SCHEMA).collect()


def test_parse_lines_requires_one_strict_json_object_per_line(spark, tmp_path):
    # These lines are intentionally invalid.
    invalid = [
        "",
        "null",
        "3",
        "[]",
        '[{"a":"x"}]',
        '{"a":"x"} tail',
        '{"a":"x"}}',
        '{"a":"x"}]',
        "{},{}",
        "{}{}",
    ]
    invalid += [
        "{'a':'x'}",
        '{"a":"x",}',
        '{"z":NaN}',
        '{"a":"\\q,"b":1}',
        '{"z":"\\q"}',
        '{"a":"x\ty"}',
        '{"z":01}',
    ]
    invalid += [
        '{"a":"x"}],"z":[1',
        '{"a":"x"}],"closed":true} junk',
        '],"values":[{}',
        "{}]}",
        "{1:2}",
        "{true:2}",
    ]
    valid = [
        "{}",
        ' {"a":"x"}\r',
        '{"a":\n"x"}',
        '{"error":1,"values":2}',
        '{"z":{"k":1,"k":2}}',
    ]
    write_lines(
        make_df(spark, "json_text string", [(line,) for line in invalid + valid]),
        str(tmp_path / "lines"),
    )
    parsed_df = parse_lines(read_lines(spark, str(tmp_path / "lines")), {"a": "string"})
    assert_rows(
        parsed_df.drop("a"),
        [(line.replace("\n", "\r"), line in valid) for line in invalid + valid],
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    timestamp = datetime(2024, 3, 31, 2, 30)
    cases = {
        '{"s":"\\u00e9","t":"x","d":4,"i":-3,"w":"2024-03-31 02:30:00"}': (
            "é",
            "x",
            4.0,
            -3,
            timestamp,
        ),
        '{"d":"4","i":"3","t":5,"w":5,"s":{"k": [1]}}': (
            '{"k":[1]}',
            None,
            None,
            None,
            None,
        ),
        '{"d":"NaN","i":3.0,"s":true,"S":"other"}': ("true", None, None, None, None),
        '{"d":1e2,"i":2147483648,"s":"first","s":"last"}': (
            "last",
            None,
            100.0,
            None,
            None,
        ),
        '{"s":"kept","d":{"a":1,"a":2},"t":{"a":1,"a":2}}': (
            "kept",
            None,
            None,
            None,
            None,
        ),
        '{"s":1.50,"t":"{not an object}","d":true}': (
            "1.50",
            "{not an object}",
            None,
            None,
            None,
        ),
        '{"s":[1e2, -0, false],"t":"true","i":1e2}': (
            "[1e2,-0,false]",
            "true",
            None,
            None,
            None,
        ),
    }
    lines_df = make_df(spark, "json_text string", [(line,) for line in cases])
    parsed_df = parse_lines(
        lines_df,
        {"s": "string", "t": "text", "d": "double", "i": "int", "w": "timestamp"},
    )
    assert_rows(parsed_df, [(line, True, *values) for line, values in cases.items()])


def test_parse_lines_matches_strict_parser_on_fuzzed_input(spark):
    class NumberLiteral(str):
        """A JSON number stored as its original text."""

    def reject_constant(constant):
        raise ValueError(constant)

    def build_expected_row(line):
        try:
            parsed = json.loads(
                line,
                parse_int=NumberLiteral,
                parse_float=NumberLiteral,
                parse_constant=reject_constant,
            )
        except ValueError:
            parsed = None
        value = parsed.get("a") if isinstance(parsed, dict) else None
        number = float(value) if isinstance(value, NumberLiteral) else None
        text = value if type(value) is str else None
        return (
            line,
            isinstance(parsed, dict),
            value if isinstance(value, str) else None,
            number,
            text,
        )

    rng = random.Random(11)
    values = [
        "1.50",
        "-0",
        "1E+2",
        "9" * 1100,
        '"7"',
        '"\\"}]"',
        '"[x"',
        "true",
        "null",
        "[{} ]",
        '{"a":1,"a":[]}',
    ]
    fuzz_tokens = [
        *'{}[]",:\\ \t-+.e07',
        "}]",
        "],",
        '"a":',
        "NaN",
        "null",
        "\\u00e9",
        "/**/",
        "\xa0",
        "\N{BOM}",
        "\0",
    ]

    def generate_fuzzed_line():
        line = (
            "{"
            + ", ".join(
                f'"{rng.choice("ab")}": {rng.choice(values)}'
                for _ in range(rng.randrange(4))
            )
            + "}"
        )
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(line), rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", *fuzz_tokens])
                + line[pos + rng.randrange(2) :]
            )
        return line

    fuzzed_lines = sorted({generate_fuzzed_line() for _ in range(20_000)})
    lines_df = make_df(spark, "json_text string", [(line,) for line in fuzzed_lines])
    for field_type in ("string", "double", "text"):
        lines_df = parse_lines(
            lines_df.drop("is_object"), {"a": field_type}
        ).withColumnRenamed("a", field_type)
    number_or_text_col = F.when(
        F.coalesce(F.col("double").cast("string"), "text").isNotNull(), F.col("string")
    )
    assert_rows(
        lines_df.select("json_text", "is_object", number_or_text_col, "double", "text"),
        map(build_expected_row, fuzzed_lines),
    )


def test_csv_is_split_across_partitions_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "id,value\n" + "".join(f'{row_id},"a,""b"\n' for row_id in range(500))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, str(tmp_path), PAIRS_SCHEMA, multi_line=False)
        assert df.select(F.spark_partition_id(), "value").distinct().count() > 3
        assert_rows(df, [(row_id, 'a,"b') for row_id in range(500)])


def test_failed_write_rolls_back_transaction(spark, store):
    with store.transaction() as transaction:
        transaction.replace("first", make_df(spark, PAIRS_SCHEMA, [(1, "old")]))
    with pytest.raises(
        Exception, match="broken row"
    ), store.transaction() as transaction:
        transaction.replace("first", make_df(spark, PAIRS_SCHEMA, [(1, "new")]))
        transaction.progress["done"] = True
        transaction.replace(
            "second", spark.range(3).filter(F.raise_error("broken row").isNull())
        )
    snapshot = TableStore(spark, store.folder).snapshot()
    assert_rows(snapshot.read("first"), [(1, "old")])
    assert "second" not in snapshot and snapshot.progress == {}


def test_overwriting_table_from_itself_keeps_previous_version_readable(spark, store):
    with store.transaction() as transaction:
        previous_df = transaction.replace("numbers", spark.range(2))
    with store.transaction() as transaction:
        transaction.replace(
            "numbers", transaction.read("numbers").withColumn("id", F.col("id") + 10)
        )
    assert_rows(previous_df, [(0,), (1,)])
    assert_rows(store.read("numbers"), [(10,), (11,)])
    assert_rows(spark.read.parquet(*store.snapshot().unused_folders()), [(0,), (1,)])


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_transaction:
        slow_transaction.progress["writer"] = "slow"
        with store.transaction() as fast_transaction:
            fast_transaction.progress["writer"] = "fast"
    assert store.snapshot().progress == {"writer": "fast"}


def test_transaction_starts_from_latest_commit(store):
    for commit_count in range(20):
        with store.transaction() as transaction:
            assert transaction.progress.get("count", 0) == commit_count
            transaction.progress["count"] = commit_count + 1


def test_upserts_survive_compaction_in_store_and_catalog(spark, store, namespace):
    expected = {}
    with mock.patch.object(store_module, "MERGE_EVERY", 2):
        for step in range(6):
            changes = {step: f"v{step}", step // 2: None if step == 4 else f"v{step}"}
            expected.update(changes)
            with store.transaction() as transaction:
                transaction.upsert(
                    "table", make_df(spark, PAIRS_SCHEMA, list(changes.items())), ["id"]
                )
            store.snapshot().register(namespace)
            assert_rows(store.read("table"), expected.items())
            assert_rows(spark.table(f"{namespace}.table"), expected.items())
            assert len(store.snapshot().folders("table")) == 1 + step.bit_count()


def test_append_rejects_schema_mismatch(spark, store):
    with store.transaction() as transaction:
        transaction.create("table", PAIRS_SCHEMA)
        with pytest.raises(ValueError, match="columns"):
            transaction.append("table", spark.range(1))


def test_read_falls_back_to_empty_only_for_missing_table(spark, store):
    assert store.read("table", or_empty=PAIRS_SCHEMA).dtypes == [
        ("id", "bigint"),
        ("value", "string"),
    ]
    with pytest.raises(LookupError):
        store.read("table")
    with store.transaction() as transaction:
        transaction.replace("table", make_df(spark, PAIRS_SCHEMA, [(1, "a")]))
    for path in store.read("table").inputFiles():
        Path(path.removeprefix("file://")).write_text("damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read("table", or_empty=PAIRS_SCHEMA).collect()


def test_register_syncs_catalog_with_table_changes(spark, store, namespace):
    df = make_df(spark, PAIRS_SCHEMA, [(1, "a")])
    changes = [
        (lambda transaction: transaction.create("things", PAIRS_SCHEMA), 0, "EXTERNAL"),
        (lambda transaction: transaction.append("things", df), 1, "EXTERNAL"),
        (lambda transaction: transaction.append("things", df), 2, "VIEW"),
        (lambda transaction: transaction.compact("things"), 2, "EXTERNAL"),
        (
            lambda transaction: transaction.replace(
                "things", df, partition_by=["value"]
            ),
            1,
            "EXTERNAL",
        ),
        (
            lambda transaction: transaction.replace("things", df.union(df)),
            2,
            "EXTERNAL",
        ),
    ]
    for apply_change, row_count, table_type in changes:
        with store.transaction() as transaction:
            apply_change(transaction)
        store.snapshot().register(namespace, "things")
        assert_rows(spark.table(f"{namespace}.things"), [(1, "a")] * row_count)
        assert spark.catalog.getTable(f"{namespace}.things").tableType == table_type


def test_dropping_namespace_preserves_stored_data(spark, store, namespace):
    with store.transaction() as transaction:
        transaction.replace("things", spark.range(1))
    store.snapshot().register(namespace)
    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    store.snapshot().register(namespace)
    assert_rows(spark.table(f"{namespace}.things"), [(0,)])


def test_managed_table_is_created_once_and_never_dropped(spark, tmp_path, namespace):
    table_name = f"{namespace}.things"
    catalog.create_namespace(spark, namespace, str(tmp_path / "it's here"))
    catalog.create_table(spark, table_name, PAIRS_SCHEMA)
    make_df(spark, PAIRS_SCHEMA, [(1, "a")]).write.insertInto(table_name)
    catalog.create_table(spark, table_name, PAIRS_SCHEMA)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.replace_external_table(
            spark.range(1), table_name, str(tmp_path / "other")
        )
    assert_rows(spark.table(table_name), [(1, "a")])


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = workspace.materialize(spark.range(1))
    with workspace.scratch_scope(spark):
        (scoped_df,) = run_in_parallel(
            spark, lambda: workspace.materialize(spark.range(1))
        )
        files = [Path(path.removeprefix("file://")) for path in scoped_df.inputFiles()]
        assert all(
            path.exists()
            and path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in files
        )
    assert files and not any(path.exists() for path in files)
    assert collect_sorted_rows(unscoped_df) == [(0,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_spark)
