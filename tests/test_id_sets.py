from __future__ import annotations

import pytest

from martwright.operators.id_sets import semi_join_ids, anti_join_ids
from martwright.session import TASK_ROWS, session_settings
from tests.support.compare import assert_rows, physical_plan
from tests.support.frames import make_df

IDS = [None, -(2**63), *range(-600, 1100), 5, 6, 2**40, 2**63 - 1]


@pytest.mark.parametrize(
    ("members", "task_rows", "shuffled"),
    [([], 99, False), (IDS[::3], 99, False), ([*IDS[1::3], 5, 5], 2, True)],
)
def test_semi_and_anti_joins_filter_by_id_with_and_without_shuffle(
    spark, members, task_rows, shuffled
):
    df, members_df = (
        make_df(spark, "id bigint", [(row_id,) for row_id in ids])
        for ids in (IDS, members)
    )
    with session_settings(spark, {TASK_ROWS.setting: str(task_rows)}):
        matched_df = semi_join_ids(df, members_df, "id")
        unmatched_df = anti_join_ids(df, members_df, "id")
    member_ids = set(members) - {None}
    assert_rows(matched_df, [(row_id,) for row_id in IDS if row_id in member_ids])
    assert_rows(unmatched_df, [(row_id,) for row_id in IDS if row_id not in member_ids])
    assert ("SortMergeJoin" in physical_plan(unmatched_df)) == shuffled
