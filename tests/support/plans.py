"""Helpers for detecting unscalable physical plans at any step of a job."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame

# Plan checks apply only to sessions that set this config key.
CHECK_PLANS_KEY = "martwright.test.checkPlans"

_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\([^,]+ (ASC|DESC)"
)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not _UNSCALABLE_PLAN_PATTERN.search(
        plan
    ), f"this plan does not scale:\n{plan}"


@contextmanager
def checking_plans() -> Iterator[None]:
    """Check the plan of every DataFrame written or collected, since a job's result often just scans its output."""
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect

    def check_plan(df: DataFrame) -> DataFrame:
        if df.sparkSession.conf.get(CHECK_PLANS_KEY, None):
            assert_scalable_plan(df)
        return df

    with (
        mock.patch.object(
            DataFrame, "write", property(lambda df: original_write(check_plan(df)))
        ),
        mock.patch.object(
            DataFrame, "collect", lambda df: original_collect(check_plan(df))
        ),
    ):
        yield


@contextmanager
def shuffled_columns() -> Iterator[list[dict[str, str]]]:
    """Yield a list that captures the schema of each shuffle planned for the DataFrames written in the block."""
    original_write = DataFrame.write.fget
    shuffle_schemas = []

    def visit(node) -> None:
        if node.nodeName() == "Exchange":
            shuffle_schemas.append(
                {
                    field.name(): field.dataType().simpleString()
                    for field in node.schema().fields()
                }
            )
        elif node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        children = node.children()
        for index in range(children.size()):
            visit(children.apply(index))

    def record_shuffles(df: DataFrame) -> DataFrame:
        visit(df._jdf.queryExecution().executedPlan())
        return df

    with mock.patch.object(
        DataFrame, "write", property(lambda df: original_write(record_shuffles(df)))
    ):
        yield shuffle_schemas
