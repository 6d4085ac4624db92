"""Declarative, database-style table constraints, validated in bulk."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import repartition_by_row_count
from martwright.session import TASK_ROWS
from martwright.sources.workspace import materialize

VIOLATIONS = "violations"
VIOLATIONS_TYPE = "array<struct<column_name: string, rule: string>>"


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the table that non-null values must reference."""

    name: str
    data_type: str = "string"
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def parents(self) -> set[str]:
        return {field.parent for field in self.fields if field.parent}

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to their declared types."""
        return df.select(
            *(F.col(field.name).cast(field.data_type) for field in self.fields)
        )


@dataclass(frozen=True, eq=False)
class Check:
    """A validation rule for a column. A row violates it when ``broken`` is true."""

    column: str
    rule: str
    broken: Column


def with_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Append each row's failed checks to ``violations``, an array of (column_name, rule)."""
    no_violations = F.array().cast(VIOLATIONS_TYPE)
    violations = [F.col(VIOLATIONS) if VIOLATIONS in df.columns else no_violations]
    for check in checks:
        violation = F.array(F.struct(F.lit(check.column), F.lit(check.rule))).cast(
            VIOLATIONS_TYPE
        )
        violations.append(F.when(check.broken, violation).otherwise(no_violations))
    return df.withColumn(VIOLATIONS, F.concat(*violations))


def filter_by_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Drop rows that fail any check, without recording the violations."""
    for check in checks:
        df = df.filter(~F.coalesce(check.broken, F.lit(False)))
    return df


def _find_orphan_keys(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``column`` that are missing from the parent's first column."""
    foreign_keys = df.select(column, F.lit(False).alias("_known")).filter(
        F.col(column).isNotNull()
    )
    grouped_keys = foreign_keys.union(
        parent.select(parent.columns[0], F.lit(True))
    ).groupBy(column)
    return materialize(
        grouped_keys.agg(F.bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .select(column)
    )


def check_fields(
    df: DataFrame, fields: Iterable[Field], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check the ``not_null``, ``length``, ``precision`` and ``foreign_key`` rules for the fields present in ``df``.

    ``parents`` maps names to parent tables, each with its key as the first column. Only distinct foreign key
    values are compared with the parent, and ``df`` is joined only to the orphan keys. As long as there are few
    orphans, ``df`` is not shuffled, regardless of key skew. Each foreign key adds one more scan of ``df``.
    """
    checks, orphan_cols, flagged = [], [], df
    input_cols = set(df.columns)
    for field in (field for field in fields if field.name in input_cols):
        value = F.col(field.name)
        if field.required:
            checks.append(Check(field.name, "not_null", value.isNull()))
        if field.max_length is not None:
            checks.append(
                Check(field.name, "length", F.length(value) > field.max_length)
            )
        if field.data_type.startswith("decimal"):
            overflows = value.isNotNull() & value.try_cast(field.data_type).isNull()
            checks.append(Check(field.name, "precision", overflows))
        if field.parent:
            orphan_col = f"_unknown_{field.name}"
            orphan_keys = _find_orphan_keys(df, field.name, parents[field.parent]).toDF(
                orphan_col
            )
            flagged = flagged.join(orphan_keys, value == F.col(orphan_col), "left")
            checks.append(
                Check(field.name, "foreign_key", F.col(orphan_col).isNotNull())
            )
            orphan_cols.append(orphan_col)
    return with_checks(flagged, checks).drop(*orphan_cols)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that occur more than once, scaling the number of tasks with the row count."""

    def find_duplicates(keys: DataFrame) -> DataFrame:
        return keys.groupBy(key).count().filter(F.col("count") > 1).select(key)

    keys = df.select(key)
    row_count = df.count()
    rows_per_task = TASK_ROWS.value(df.sparkSession)
    if row_count <= rows_per_task:
        return find_duplicates(keys)
    # Keys frequent enough to skew a task show up as duplicates in a sample. All other keys are counted exactly.
    sampled_duplicates = materialize(
        find_duplicates(keys.sample(fraction=rows_per_task / row_count, seed=0))
    )
    remaining = keys.join(
        sampled_duplicates.toDF("_evident"),
        F.col(key).eqNullSafe(F.col("_evident")),
        "left_anti",
    )
    return sampled_duplicates.union(
        find_duplicates(repartition_by_row_count(remaining, row_count, key))
    )


def check_table(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check the field rules and the ``primary_key`` rule, which flags every row with a null or duplicate key."""
    key = F.col(spec.key)
    duplicate_keys = materialize(
        find_duplicate_keys(df, spec.key).select(key.alias("_repeated"))
    )
    flagged = df.join(duplicate_keys, key == F.col("_repeated"), "left")
    checked = with_checks(
        flagged,
        [Check(spec.key, "primary_key", key.isNull() | F.col("_repeated").isNotNull())],
    )
    return check_fields(checked.drop("_repeated"), spec.fields, parents)


def get_valid_rows(checked: DataFrame) -> DataFrame:
    """Return the checked rows that have no violations."""
    return checked.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


def get_rejected_rows(checked: DataFrame, key: str) -> DataFrame:
    """Return the key, ``violations`` and full record (``row_json``) of each row that failed a check."""
    row_struct = F.struct(*(name for name in checked.columns if name != VIOLATIONS))
    row_json = F.to_json(
        row_struct, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return checked.filter(F.size(VIOLATIONS) > 0).select(
        key, VIOLATIONS, row_json.alias("row_json")
    )


def with_defaults(
    df: DataFrame, defaults: Mapping[str, Column], omitted_col: str | None = None
) -> DataFrame:
    """Apply defaults to columns that are missing from ``df`` or listed in a row's ``omitted_col`` array.

    As with SQL column defaults, explicit nulls are preserved.
    """
    column_exprs = {}
    for name, default in defaults.items():
        if name not in df.columns:
            column_exprs[name] = default
        elif omitted_col:
            column_exprs[name] = F.when(
                F.array_contains(omitted_col, name), default
            ).otherwise(F.col(name))
    return df.withColumns(column_exprs)
