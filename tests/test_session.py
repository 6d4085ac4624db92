from __future__ import annotations

from functools import partial
from threading import Barrier

import pytest
from pyspark.errors import AnalysisException

from martwright.session import (
    GROUP_ROWS,
    run_in_parallel,
    create_isolated_session,
    session_settings,
    enable_skew_join_optimization,
)
from martwright.sources.datasets import load_table
from martwright.sources.workspace import materialize
from tests.support.plans import CHECK_PLANS_KEY, checking_plans


def test_parallel_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_and_read_properties(value):
        sc.setLocalProperty("test.own", value)
        barrier.wait()
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    sc.setLocalProperty("test.inherited", "yes")
    assert run_in_parallel(
        spark,
        partial(set_and_read_properties, "a"),
        partial(set_and_read_properties, "b"),
    ) == [("yes", "a"), ("yes", "b")]


def test_parallel_action_error_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_skew_join_optimization_preserves_user_settings(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(skew_factor_key, "9")
    enable_skew_join_optimization(session)
    assert session.conf.get(skew_factor_key) == "9"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_threshold_is_validated_and_restored(spark):
    with session_settings(spark, {GROUP_ROWS.setting: "1"}), pytest.raises(
        ValueError, match="at least 2"
    ):
        GROUP_ROWS.value(spark)
    assert GROUP_ROWS.value(spark) == GROUP_ROWS.default


def test_load_table_and_isolated_session_do_not_modify_caller_conf(spark, small_dir):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS.setting, "5")
    original_conf = session.conf.getAll
    load_table(session, small_dir, "shop_orders")
    isolated_session = create_isolated_session(
        session, {"spark.sql.caseSensitive": "true"}
    )
    assert session.conf.getAll == original_conf
    assert (
        GROUP_ROWS.value(isolated_session),
        isolated_session.conf.get("spark.sql.caseSensitive"),
    ) == (5, "true")


def test_isolated_session_skips_inherited_static_conf_and_rejects_static_overrides(
    spark, tmp_path
):
    session = spark.newSession()
    static_conf = {"spark.checkpoint.dir": str(tmp_path)}
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    assert (
        GROUP_ROWS.value(create_isolated_session(session, {GROUP_ROWS.setting: "5"}))
        == 5
    )
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        create_isolated_session(spark, static_conf)


def test_plan_check_detects_cross_join_during_materialization(spark):
    with checking_plans(), session_settings(
        spark, {CHECK_PLANS_KEY: "true"}
    ), pytest.raises(AssertionError, match="not scale"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
