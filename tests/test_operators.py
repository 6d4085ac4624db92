"""Test operators against brute-force Python implementations, mostly with hot-key handling forced on."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions.draws import RandomDraw
from martwright.operators import constraints, folding
from martwright.operators.baskets import Baskets
from martwright.operators.centrality import compute_centrality
from martwright.operators.components import connected_components
from martwright.operators.dimensions import (
    build_new_members,
    replace_with_surrogate_key,
)
from martwright.operators.history import Versioning, lookup_versions, merge_snapshots
from martwright.operators.keys import number_rows, make_id_numberer
from martwright.operators.ranking import top_per_group
from martwright.operators.sampling import SamplingPool, sample_rows
from martwright.operators.timeline import PART, Timeline
from martwright.session import TASK_ROWS, session_settings
from martwright.sources.datasets import empty_table
from martwright.sources.workspace import materialize
from tests.support.compare import assert_rows, physical_plan, collect_sorted_rows
from tests.support.frames import make_df

VERSIONING = Versioning("id", "key", ("value",), "start", "end", "is_open")
DIMENSION_SCHEMA = (
    "key bigint, id int, value string, start int, end int, is_open boolean"
)
SNAPSHOTS_SCHEMA = "id int, start int, value string"
ITEMS = [-(2**63), -65, -64, -1, 2**63 - 1, *range(0, 210, 7)]


def test_number_rows_follows_sort_order_across_range_partitions(strained):
    values = random.Random(1).sample(range(-(10**12), 10**12), 500)
    df = make_df(strained, "tied int, value bigint", [(0, value) for value in values])
    numbered_df = number_rows(df, ["tied", F.desc("value")], "number", after=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(
        numbered_df,
        [
            (0, value, n)
            for n, value in enumerate(sorted(values, reverse=True), start=2**40 + 1)
        ],
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = top_per_group(df, ["group"], [F.desc("id")], 2)
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_surrogate_key_lookup_uses_skew_join_for_hot_key(strained):
    name_col = F.when(F.col("id") % 3 > 0, (F.col("id") % 500).cast("string"))
    df = strained.range(30_000, numPartitions=6).withColumn("name", name_col)
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with session_settings(strained, skew_join_settings):
        keyed_df = replace_with_surrogate_key(
            df, build_new_members(df, "name", "name_id", "id"), "name", "name_id"
        )
        assert sum(row.name_id == 1 for row in keyed_df.collect()) == 10_000
    assert "skew=true" in physical_plan(keyed_df)


def test_timeline_propagates_values_across_hot_key_partitions(strained):
    rows = [
        ("hot", time, time if time in (3, 40, 41) else None) for time in range(70)
    ] + [("cold", 5, 9)]
    timeline = Timeline.of(
        make_df(strained, "key string, time int, value int", rows), "key", ["time"]
    )
    assert (
        timeline.rows.groupBy("key", PART).count().agg(F.max("count")).first()[0] == 9
    )

    def get_non_null_values(key, times):
        return [
            value
            for row_key, time, value in rows
            if row_key == key and time in times and value is not None
        ]

    result_df = (
        timeline.with_previous(before=F.col("value"))
        .with_next(after=F.col("value"))
        .to_frame()
    )
    assert_rows(
        result_df,
        [
            (
                key,
                time,
                value,
                [None, *get_non_null_values(key, range(time))][-1],
                [*get_non_null_values(key, range(time + 1, 99)), None][0],
            )
            for key, time, value in rows
        ],
    )


@pytest.mark.parametrize(("session", "steps"), [("spark", 300), ("strained", 25)])
def test_events_apply_in_order_across_blocks_and_partitions(request, session, steps):
    spark = request.getfixturevalue(session)
    events = [
        (key, time)
        for key, count in {"hot": steps, "cold": 2, "no start": 1}.items()
        for time in range(count)
    ]
    state, expected = {"hot": 1, "cold": 2}, []
    initial_states_df = make_df(
        spark, "key string, state bigint", [*state.items(), ("no events", 3)]
    )
    for key, time in events[:-1]:
        state[key] = (state[key] ** 2 + time) % 1_000_003
        expected.append((key, time, state[key]))

    def update_state(acc, event):
        return (acc * acc + event["time"]) % 1_000_003

    unordered_df = make_df(
        spark, "key string, time int", random.Random(2).sample(events, len(events))
    )
    assert_rows(
        folding.running_states(
            unordered_df, initial_states_df, "key", ["time"], update_state
        ),
        expected,
    )
    assert_rows(
        folding.final_states(
            unordered_df, initial_states_df, "key", ["time"], update_state
        ),
        state.items(),
    )


def expected_scd2_versions(snapshots, null_is_value):
    versions, current_by_key = [], {}
    for (start, key), value in sorted(snapshots.items()):
        previous = current_by_key.get(key)
        if previous is None or (
            previous[2] != value and (null_is_value or None not in (previous[2], value))
        ):
            if previous:
                previous[4:] = [start, False]
            current_by_key[key] = [len(versions) + 1, key, value, start, None, True]
            versions.append(current_by_key[key])
    return versions


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    snapshots=st.dictionaries(
        st.tuples(st.integers(0, 5), st.integers(0, 4)),
        st.sampled_from([None, "a", "b"]),
        min_size=15,
    ),
    cut=st.integers(0, 5),
    null_is_value=st.booleans(),
)
def test_scd2_merge_in_two_batches_matches_row_by_row_merge(
    spark, snapshots, cut, null_is_value
):
    snapshots_df = make_df(
        spark,
        SNAPSHOTS_SCHEMA,
        [(key, start, value) for (start, key), value in snapshots.items()],
    )
    dimension_df = empty_table(spark, DIMENSION_SCHEMA)
    for batch_filter in (F.col("start") < cut, F.col("start") >= cut):
        dimension_df = materialize(
            merge_snapshots(
                dimension_df,
                snapshots_df.filter(batch_filter),
                VERSIONING,
                null_is_value,
            )
        )
    assert_rows(dimension_df, expected_scd2_versions(snapshots, null_is_value))


@pytest.mark.parametrize(
    ("snapshot", "message"),
    [([(1, 4, "b")], "older than"), ([(1, 6, "b"), (1, 6, "c")], "repeats")],
)
def test_scd2_merge_rejects_stale_or_conflicting_snapshots(spark, snapshot, message):
    dimension_df = make_df(spark, DIMENSION_SCHEMA, [(7, 1, "a", 5, None, True)])
    with pytest.raises(Exception, match=message):
        merge_snapshots(
            dimension_df, make_df(spark, SNAPSHOTS_SCHEMA, snapshot), VERSIONING
        )


def test_scd2_change_at_current_version_start_leaves_zero_length_version(spark):
    dimension_df = make_df(spark, DIMENSION_SCHEMA, [(7, 1, "a", 5, None, True)])
    merged_df = merge_snapshots(
        dimension_df, make_df(spark, SNAPSHOTS_SCHEMA, [(1, 5, "b")]), VERSIONING
    )
    assert_rows(merged_df, [(7, 1, "a", 5, 5, False), (8, 1, "b", 5, None, True)])


def test_point_in_time_lookup_matches_facts_to_effective_versions(strained):
    intervals = [(1, start, start + 2) for start in range(0, 80, 2) if start != 30]
    intervals += [(1, start, start) for start in range(0, 80, 4)] + [
        (1, 80, None),
        (2, 10, 20),
    ]
    versions = [(key, *interval) for key, interval in enumerate(intervals)]
    facts = [
        (natural_key, time)
        for natural_key in (None, 1, 2, 3)
        for time in (None, *range(-1, 85))
    ]

    def find_surrogate_key(natural_key, time):
        matching_keys = (
            key
            for key, dim_natural_key, start, end in versions
            if dim_natural_key == natural_key
            and time is not None
            and start <= time
            and (end is None or time < end)
        )
        return next(matching_keys, None)

    dimension_df = make_df(strained, "key bigint, id int, start int, end int", versions)
    result_df = lookup_versions(
        make_df(strained, "id int, time int", facts),
        dimension_df,
        VERSIONING,
        "time",
        ["key"],
    )
    assert_rows(result_df, [(*fact, find_surrogate_key(*fact)) for fact in facts])


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = list(range(60))
    star = list(range(100, 140))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        (500, 500),
        (1, 0),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [chain, star]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(3)
    sizes = (28, 20, 20, 12, 9, 5, *[1, 2, 3, 4] * 8)
    return [rng.sample(ITEMS[:30], size) for size in sizes] + [
        ITEMS[30:31],
        ITEMS[31:33],
    ]


def make_baskets(spark, baskets):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in (*items, items[0], None)
    ]
    return Baskets.of(make_df(spark, "basket int, item bigint", rows), "basket", "item")


def count_item_pairs(baskets):
    return Counter(pair for items in baskets for pair in combinations(sorted(items), 2))


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_baskets(
    strained, baskets, min_shared
):
    expected = [
        (*pair, count)
        for pair, count in count_item_pairs(baskets).items()
        if count >= min_shared
    ]
    assert_rows(make_baskets(strained, baskets).frequent_pairs(min_shared), expected)


def test_centrality_matches_weighted_pagerank_for_large_baskets(strained, baskets):
    weights = {item: {} for item in ITEMS}
    for (a, b), count in count_item_pairs(baskets).items():
        weights[a][b] = weights[b][a] = count
    scores = dict.fromkeys(ITEMS, 1 / len(ITEMS))
    for _ in range(2):
        contributions = dict.fromkeys(ITEMS, 0.0)
        for item in ITEMS:
            targets = weights[item] or dict.fromkeys(ITEMS, 1)
            for target, weight in targets.items():
                contributions[target] += scores[item] * weight / sum(targets.values())
        scores = {
            item: 0.15 / len(ITEMS) + 0.85 * contributions[item] for item in ITEMS
        }

    items_df = make_df(strained, "item bigint", [(item,) for item in ITEMS])
    centrality_df = compute_centrality(
        make_baskets(strained, baskets), items_df, iterations=2, damping=0.85
    )
    assert_rows(
        centrality_df, [(item, len(weights[item]), scores[item]) for item in ITEMS]
    )


def test_large_baskets_are_not_exploded_into_pairs(spark):
    items_df = spark.range(100_000).toDF("item")
    large_baskets_df = items_df.select(F.explode(F.lit([0, 1])).alias("basket"), "item")
    baskets = Baskets.of(
        large_baskets_df.union(
            make_df(spark, "basket bigint, item bigint", [(2, 5), (2, 6)])
        ),
        "basket",
        "item",
    )
    assert_rows(baskets.frequent_pairs(3), [(5, 6, 3)])
    assert_rows(
        compute_centrality(baskets, items_df, 1, 0.85).groupBy("neighbours").count(),
        [(99_999, 100_000)],
    )


@pytest.mark.parametrize(("rows", "size"), [(50, 0), (50, 3), (2, 3), (30_000, 20_001)])
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, rows, size):
    draw = RandomDraw(42, ("id",))
    sample = collect_sorted_rows(sample_rows(spark.range(rows), size, draw))
    assert sorted(position for _, position in sample) == list(
        range(1, min(rows, size) + 1)
    )
    assert len({row_id for row_id, _ in sample}) == len(sample)
    assert sample == collect_sorted_rows(
        sample_rows(spark.range(rows).repartition(5), size, draw)
    )


@pytest.mark.parametrize("members", [0, 1, 3, 7])
def test_draw_distinct_samples_uniformly_without_replacement(spark, members):
    pool = SamplingPool.of(
        make_df(spark, "member bigint", [(10**power,) for power in range(members)]),
        "member",
    )
    samples = collect_sorted_rows(
        pool.draw_distinct(spark.range(7000), F.lit(5), RandomDraw(42, ("id",)), "draw")
    )
    assert (
        len(samples)
        == len({(row_id, member) for row_id, _, member in samples})
        == 7000 * min(members, 5)
    )
    for count in Counter(
        (position, member) for _, position, member in samples
    ).values():
        assert abs(count - 7000 / members) < 5 * (7000 / members) ** 0.5


def test_check_table_reports_all_constraint_violation_types(spark):
    field = constraints.Field
    spec = constraints.TableSpec(
        "things",
        (
            field("id", "int"),
            field("name", required=True, max_length=2),
            field("price", "decimal(3,0)"),
            field("owner", "int", parent="owners"),
        ),
    )
    rows = [
        (1, "🌿🌿", 999, None),
        (2, None, 1000, 1),
        (3, "abc", None, 9),
        (4, "", 1, 1),
        (4, "", 1, 1),
    ]
    df = make_df(spark, "id int, name string, price int, owner int", rows)
    checked_df = constraints.check_table(
        df, spec, {"owners": make_df(spark, "id int", [(1,)])}
    )
    assert_rows(constraints.get_valid_rows(checked_df), rows[:1])
    assert_rows(
        constraints.get_rejected_rows(checked_df, "id").select(
            "id", F.inline("violations")
        ),
        [
            (2, "name", "not_null"),
            (2, "price", "precision"),
            (3, "name", "length"),
            (3, "owner", "foreign_key"),
            (4, "id", "primary_key"),
            (4, "id", "primary_key"),
        ],
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    df = make_df(
        spark,
        "id int, status string, omitted array<string>",
        [(1, None, ["status"]), (2, None, None)],
    )
    filled_df = constraints.with_defaults(
        df, {"status": F.lit("new"), "count": F.lit(0)}, "omitted"
    )
    assert_rows(filled_df.drop("omitted"), [(1, "new", 0), (2, None, 0)])


@pytest.mark.parametrize(
    "ids", [[], [-7, 0, 3, 40, 41, 999], [-(2**63), *range(30), 2**63 - 1]]
)
def test_sparse_and_skewed_ids_are_numbered_sequentially(strained, ids):
    df = make_df(strained, "id bigint", [(row_id,) for row_id in reversed(ids)])
    assert_rows(make_id_numberer(df, "number", after=10)(df), zip(ids, range(11, 99)))


def test_find_duplicate_keys_returns_all_duplicates_and_scales_partitions_with_row_count(
    spark,
):
    keys = [*range(700), *range(0, 700, 7), *[-1] * 198, None, None]
    with session_settings(spark, {TASK_ROWS.setting: "20"}):
        duplicates_df = constraints.find_duplicate_keys(
            make_df(spark, "id bigint", [(key,) for key in keys]), "id"
        )
    assert_rows(duplicates_df, [(key,) for key in (*range(0, 700, 7), -1, None)])
    assert (
        f", {max(50, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in physical_plan(duplicates_df)
    )
