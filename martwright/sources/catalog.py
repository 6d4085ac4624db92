"""Manage namespaces and tables in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources import filesystem
from martwright.sources.datasets import as_struct
from martwright.sources.workspace import new_scratch_path


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_table_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"


def _namespace_path(parent_dir: str, namespace: str) -> str:
    return f"{parent_dir}/{namespace}.db"


def create_namespace(
    spark: SparkSession, namespace: str, parent_dir: str | None = None
) -> None:
    """Create a namespace if it does not exist, with a directory for its managed tables under ``parent_dir``.

    Dropping a namespace deletes its directory, so it gets a dedicated one that holds no other data.
    """
    location = (
        _location_clause(spark, _namespace_path(parent_dir, namespace))
        if parent_dir
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_table_name(namespace)} {location}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a Parquet table if it does not exist: external at ``path`` if given, otherwise managed and empty."""
    columns = as_struct(schema).toNullable().toDDL()
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    location = _location_clause(spark, path) if path else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_table_name(name)} ({columns}) USING parquet {partitioning} {location}"
    )
    if path and partition_by:
        spark.catalog.recoverPartitions(_quote_table_name(name))


def replace_managed_table(
    df: DataFrame, namespace: str, table: str, parent_dir: str
) -> DataFrame:
    """Overwrite a managed table in a namespace created under ``parent_dir``, and return the table.

    A non-persistent catalog leaves an orphaned table directory when its application exits, and Spark cannot create
    a managed table over existing files. In that case, the table is created in a scratch location and pointed at
    its old directory before being overwritten.
    """
    spark = df.sparkSession
    name = f"{namespace}.{table}"
    namespace_dir = _namespace_path(parent_dir, namespace)
    if filesystem.exists(
        spark, f"{namespace_dir}/{table}"
    ) and not spark.catalog.tableExists(_quote_table_name(name)):
        namespace_info = dict(
            spark.sql(f"DESCRIBE NAMESPACE {_quote_table_name(namespace)}").collect()
        )
        if namespace_info["Location"] == filesystem.qualify_path(spark, namespace_dir):
            alter_prefix = f"ALTER NAMESPACE {_quote_table_name(namespace)} SET "
            spark.sql(
                alter_prefix
                + _location_clause(spark, new_scratch_path(spark, "namespace"))
            )
            try:
                create_table(spark, name, df.schema)
            finally:
                spark.sql(alter_prefix + _location_clause(spark, namespace_dir))
            spark.sql(
                f"ALTER TABLE {_quote_table_name(name)} SET {_location_clause(spark, f'{namespace_dir}/{table}')}"
            )
    df.write.saveAsTable(_quote_table_name(name), format="parquet", mode="overwrite")
    return spark.table(_quote_table_name(name))


def replace_external_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite a Parquet directory, register it as an external table if needed, and return the table."""
    spark = df.sparkSession
    df.write.parquet(path, mode="overwrite")
    register_table_or_view(spark, name, df.schema, [path])
    return spark.table(_quote_table_name(name))


def _build_view_query(
    spark: SparkSession,
    schema: StructType,
    paths: Sequence[str],
    key_columns: Sequence[str],
) -> str:
    columns = ", ".join(map(_quote_identifier, schema.names))
    quoted_paths = (
        _quote_identifier(filesystem.qualify_path(spark, path)) for path in paths
    )
    scans = [
        f"SELECT {columns}, {index} AS _folder FROM parquet.{quoted_path}"
        for index, quoted_path in enumerate(quoted_paths)
    ]
    query = f"SELECT {columns} FROM ({' UNION ALL '.join(scans)})"
    if not key_columns:
        return query
    quoted_keys = ", ".join(map(_quote_identifier, key_columns))
    latest_changes = f"SELECT {quoted_keys}, max(_folder) AS _latest FROM ({' UNION ALL '.join(scans[1:])}) GROUP BY {quoted_keys}"
    return f"{query} LEFT JOIN ({latest_changes}) USING ({quoted_keys}) WHERE _folder = coalesce(_latest, 0)"


def register_table_or_view(
    spark: SparkSession,
    name: str,
    schema: StructType,
    paths: Sequence[str],
    partition_by: Sequence[str] = (),
    key_columns: Sequence[str] = (),
) -> None:
    """Register ``name`` as an external table over one Parquet directory, or as a union view over several.

    With ``key_columns``, the view returns each key's rows from the last directory that contains it. Only catalog
    entries change. An existing managed table of that name is rejected, since dropping it would delete its data.
    """
    table = _quote_table_name(name)
    existing_type = (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )
    if existing_type not in (None, "EXTERNAL", "VIEW"):
        raise ValueError(f"{name} exists and is not an external table")

    if existing_type == "EXTERNAL":
        columns = [
            (column.name, column.dataType, column.isPartition)
            for column in spark.catalog.listColumns(table)
        ]
        schema_matches = columns == [
            (field.name, field.dataType.simpleString(), False) for field in schema
        ]
        if len(paths) == 1 and schema_matches and not partition_by:
            spark.sql(f"ALTER TABLE {table} SET {_location_clause(spark, paths[0])}")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")

    if len(paths) > 1:
        spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS {_build_view_query(spark, schema, paths, key_columns)}"
        )
        return
    if existing_type == "VIEW":
        spark.sql(f"DROP VIEW {table}")
    create_table(spark, name, schema, paths[0], partition_by)
