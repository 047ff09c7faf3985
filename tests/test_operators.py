"""Test operators against plain Python reference implementations, using skewed data and real shuffles."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tellerlake.operators.changes import history_changes, snapshot_diff, upsert_changes
from tellerlake.operators.components import find_connected_components
from tellerlake.operators.expectations import (
    DROP,
    Rule,
    count_rule_results,
    get_rejected_rows,
    enforce_rules,
)
from tellerlake.operators.history import collapse_runs, version_history
from tellerlake.operators.ordered import lower_medians, running_totals, with_previous
from tellerlake.operators.sessions import merge_sessions, aggregate_partial_sessions
from tellerlake.operators.skew import SALT_COLUMN, HotKeys, salted_join
from tellerlake.operators.timelines import as_of_join, period_join
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "key int, place int, value int"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return randomly ordered rows matching `SCHEMA`. About half have key 1, and some have a null key."""
    rng = random.Random(3)
    keys = [1] * 12 + [None, None, *range(2, 12)]
    return [
        (rng.choice(keys), position, rng.randrange(-5, 20))
        for position in rng.sample(range(400), 400)
    ]


def group_rows_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_running_totals_accumulate_across_partitions(spark, skewed):
    expected = []
    for group in group_rows_by_key(skewed).values():
        sums = list(accumulate(value for *_, value in group))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(group, sums)
        ]
    assert_same_rows(
        running_totals(
            make_df(spark, SCHEMA, skewed), ["key"], ["place"], {"v": F.col("value")}
        ),
        expected,
    )


def test_finds_previous_row_across_partitions(spark, skewed):
    expected = []
    for group in group_rows_by_key(skewed).values():
        expected += pairwise([None, *(position for _, position, _ in group)])
    df = with_previous(make_df(spark, SCHEMA, skewed), ["key"], ["place"])
    assert_same_rows(df.selectExpr("previous.place AS before", "place"), expected)


def test_medians_are_exact(spark, skewed):
    groups = group_rows_by_key(skewed).items()
    expected = [
        (key, len(group), statistics.median_low(value for *_, value in group))
        for key, group in groups
    ]
    assert_same_rows(
        lower_medians(make_df(spark, SCHEMA, skewed), ["key"], "value"), expected
    )


def test_salting_distributes_hot_and_null_keys(spark, skewed):
    df = make_df(spark, SCHEMA, skewed)
    salted_df = HotKeys.count(df, "key", rows_per_salt=20).scatter(df, "key")
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        <= 40
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("rows_per_salt", [5, 1000])
def test_salted_join_matches_unsalted_join(spark, skewed, how, rows_per_salt):
    df = make_df(spark, SCHEMA, skewed + skewed[:30])
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(1, "hot"), (2, None), (None, "nobody"), (99, "unused")],
    )
    hot_keys = HotKeys.count(df, "key", rows_per_salt)
    assert_same_rows(
        salted_join(df, lookup_df, "key", hot_keys, how), df.join(lookup_df, "key", how)
    )


def test_as_of_join_never_matches_future_version(spark, skewed):
    events = [*skewed, (1, None, 0)]
    versions = [
        (1, 50, "a"),
        (1, 200, None),
        (1, 300, "c"),
        (2, 100, "d"),
        (None, 0, "nobody"),
    ]

    def get_name_as_of(key: int | None, time: int | None) -> str | None:
        if key is None or time is None:
            return None
        return next(
            (
                name
                for version_key, since, name in reversed(versions)
                if version_key == key and since <= time
            ),
            None,
        )

    df = make_df(spark, SCHEMA, events)
    history_df = make_df(spark, "key int, since int, name string", versions)
    joined_df = as_of_join(
        df,
        "place",
        history_df,
        "since",
        "key",
        HotKeys.count(df, "key", rows_per_salt=20),
    )
    assert_same_rows(joined_df, [(*row, get_name_as_of(*row[:2])) for row in events])


def test_period_join_includes_start_and_excludes_end(spark):
    versions_df = make_df(
        spark,
        "key int, valid_from int, name string",
        [(1, 10, "a"), (1, 20, "a"), (1, 30, "b")],
    )
    expected = [
        (1, None, None),
        (1, 9, None),
        (1, 10, "a"),
        (1, 29, "a"),
        (1, 30, "b"),
        (2, 30, None),
    ]
    df = make_df(spark, "key int, at int", [row[:2] for row in expected])
    assert_same_rows(period_join(df, "at", versions_df, "key", "name"), expected)


def test_connected_components_of_long_chain_and_salted_star_retain_one_checkpoint(
    spark,
):
    chain = random.Random(5).sample(range(120), 120)
    star = [(1000, leaf) for leaf in range(500, 560)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*pairwise(chain), *star, *star, (2000, 2000), (3000, None)],
    )
    expected = [(node, 0, 120) for node in chain] + [
        (node, 500, 61) for node in (1000, *range(500, 560))
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    assert_same_rows(find_connected_components(edges_df, rows_per_salt=10), expected)
    assert len(set(checkpoint_dir.iterdir()) - checkpoints_before) == 1


def test_connected_components_of_random_graph(spark):
    rng = random.Random(8)
    edges = [tuple(rng.sample(range(-150, 150), 2)) for _ in range(160)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_late_event_merges_two_sessions(spark):
    start = datetime(1969, 12, 31, 23, 55)
    gap = timedelta(minutes=5)

    def timestamp_at(seconds: int) -> datetime:
        return start + timedelta(seconds=seconds)

    def make_partial_sessions(*offsets: int):
        events_df = make_df(
            spark,
            "key int, at timestamp",
            [(1, timestamp_at(offset)) for offset in offsets],
        )
        return aggregate_partial_sessions(
            events_df, "key", "at", gap, [F.count("*").alias("events")]
        )

    stored_df = merge_sessions(make_partial_sessions(0, 0, 600, 901), "key", gap)
    assert stored_df.count() == 3
    merged_df = merge_sessions(
        stored_df.unionByName(make_partial_sessions(300)), "key", gap
    )
    assert_same_rows(
        merged_df,
        [
            (1, timestamp_at(0), timestamp_at(600), 4),
            (1, timestamp_at(901), timestamp_at(901), 1),
        ],
    )


def test_late_version_splits_run_of_identical_versions(spark):
    def make_changes(*rows: tuple):
        return make_df(spark, "key int, at int, name string", rows)

    stored_df = version_history(
        make_changes((1, 1, "A"), (1, 3, "A"), (1, 3, None)), ["key"], ["at", "name"]
    )
    assert_same_rows(
        collapse_runs(stored_df, ["key"], ["name"]), [(1, "A", 1, None, True, 2)]
    )

    combined_df = stored_df.unionByName(
        make_changes((1, 2, "B")), allowMissingColumns=True
    )
    updated_df = version_history(combined_df, ["key"], ["at", "name"])
    expected = [
        (1, "A", 1, 2, False, 1),
        (1, "B", 2, 3, False, 1),
        (1, "A", 3, None, True, 1),
    ]
    assert_same_rows(collapse_runs(updated_df, ["key"], ["name"]), expected)
    change_feed_df = history_changes(stored_df, updated_df, ["key"]).select(
        "change_type", "valid_from", "valid_to"
    )
    prior_version_changes = [("update_preimage", 1, 3), ("update_postimage", 1, 2)]
    late_version_changes = [
        ("insert", 2, None),
        ("update_preimage", 2, None),
        ("update_postimage", 2, 3),
    ]
    assert_same_rows(change_feed_df, prior_version_changes + late_version_changes)


def test_upsert_ignores_updates_not_newer_than_stored_row(spark):
    stored_df = make_df(spark, SCHEMA, [(1, 5, 50)])
    updates_df = make_df(
        spark, SCHEMA, [(1, 4, 40), (1, 5, 50), (1, 6, 60), (2, 1, 10)]
    )
    changes_df = upsert_changes(
        stored_df, updates_df, ["key"], ["place", "value"]
    ).select("key", "change_type", "value")
    assert_same_rows(
        changes_df,
        [(1, "update_preimage", 50), (1, "update_postimage", 60), (2, "insert", 10)],
    )


def test_snapshot_diff_is_null_safe(spark):
    before_df = make_df(spark, "key int, value int", [(1, None), (2, None), (3, None)])
    after_df = make_df(spark, "key int, value int", [(1, None), (2, 0), (4, None)])
    expected = [
        (2, "update_preimage", None),
        (2, "update_postimage", 0),
        (3, "delete", None),
        (4, "insert", None),
    ]
    assert_same_rows(snapshot_diff(before_df, after_df, ["key"]), expected)


def test_null_fails_rule_and_only_drop_rules_remove_rows(spark):
    df = make_df(spark, "value int", [(None,), (0,), (1,), (5,)])
    rules = [Rule("it's positive", "value > 0", DROP), Rule("is large", "value > 1")]
    assert_same_rows(
        count_rule_results(df, rules),
        [("it's positive", "drop", 2, 2), ("is large", "warn", 1, 3)],
    )
    assert_same_rows(enforce_rules(df, rules), [(1,), (5,)])
    assert_same_rows(get_rejected_rows(df, rules), [(None,), (0,)])
    with pytest.raises(ValueError, match="unknown action"):
        Rule("anything", "true", "ignore")
