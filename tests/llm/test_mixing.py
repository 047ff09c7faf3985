from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from tellerlake.llm.mixing import (
    TargetWeights,
    compute_damped_weights,
    mix_sources,
    schedule_sources,
)
from tellerlake.llm.pfair import schedule_period
from tests.llm.corpora import collect_by_id, make_documents_df


def corpus(spark, sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(i, f"text {i}", "en", source) for i, source in enumerate(sources)]
    )


def earliest_deadline_first(weights: list[int], num_slots: int) -> list[int]:
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    order = []
    for slot in range(num_slots):
        released = [
            i
            for i, share in enumerate(shares)
            if math.floor(order.count(i) / share) <= slot
        ]
        order.append(
            min(released, key=lambda i: math.ceil((order.count(i) + 1) / shares[i]))
        )
    return order


@pytest.mark.parametrize("weights", [[1], [7, 11, 13], [10, *[1] * 10], [97, 2, 1]])
def test_repeated_period_matches_reference_schedule(spark, weights):
    period = [
        row.stream
        for row in schedule_period(spark, weights).orderBy("period_slot").collect()
    ]
    assert period * 3 == earliest_deadline_first(weights, 3 * sum(weights))


@pytest.mark.parametrize("slots_per_range", [1, 7])
def test_schedule_is_independent_of_slot_range_size(
    spark, monkeypatch, slots_per_range
):
    monkeypatch.setattr("tellerlake.llm.pfair.SLOTS_PER_RANGE", slots_per_range)
    weights = [1, 2, 97, 3, 7, 13, 40]
    stream_counts = [9, 4, 1, 5, 2, 3, 1]
    stream_weights = [
        weight for weight, count in zip(weights, stream_counts) for _ in range(count)
    ]
    order = earliest_deadline_first(stream_weights, sum(stream_weights))
    expected = [
        (slot, stream, order[:slot].count(stream)) for slot, stream in enumerate(order)
    ]
    assert sorted(schedule_period(spark, weights, stream_counts).collect()) == expected


def test_many_undamped_sources_keep_all_documents(spark):
    sizes = {f"site{i}": 16 + i % 17 for i in range(1_000)} | {"tiny": 1, None: 2}
    docs = corpus(spark, {**sizes, "hot": 12_000})
    mixture = collect_by_id(
        schedule_sources(docs, compute_damped_weights(docs)).filter("selected")
    ).values()
    hot_blocks = math.ceil(
        math.sqrt(12_000 * (12_000 + sum(sizes.values())) / (len(sizes) + 1)) / 8
    )
    assert Counter(row["source"] for row in mixture) == {**sizes, "hot": 8 * hot_blocks}
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mixture)
    slots = sorted(
        slot
        for slot, *_ in {(row["slot"], row["source"], row["block"]) for row in mixture}
    )
    assert slots == list(range(len(slots)))


def test_every_mixture_prefix_is_within_one_block_of_target_weights(
    spark, like_a_cluster
):
    weights = {"hot": 10, "a": 3, "b": 2, None: 1, "absent": 50, "unwanted": 0}
    docs = corpus(
        spark, {"hot": 900, "a": 100, "b": 42, None: 60, "unwanted": 5, "unknown": 5}
    )
    rows = collect_by_id(
        schedule_sources(docs, TargetWeights(weights), block_size=4)
    ).values()
    mixture = sorted(
        (row for row in rows if row["selected"]), key=lambda row: row["position"]
    )
    assert len(rows) == 1112 and len({row["position"] for row in mixture}) == len(
        mixture
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mixture)
    assert {row["source"] for row in rows if row["slot"] is None} == {
        "unwanted",
        "unknown",
    }
    assert sum(row["source"] == "b" for row in mixture) == 42

    source_by_slot = {row["slot"]: row["source"] for row in mixture}
    block_counts = Counter()
    for slot in range(len(source_by_slot)):
        block_counts[source_by_slot[slot]] += 1
        assert all(
            abs(block_counts[name] - (slot + 1) * weights[name] / 16) < 1
            for name in ("hot", "a", "b", None)
        )

    mixed = mix_sources(docs, TargetWeights(weights), block_size=4).toArrow()
    assert (
        mixed["doc_id"].to_pylist() == [row["doc_id"] for row in mixture]
        and mixed.schema.names == docs.columns
    )


def test_token_shares_match_weights_with_uneven_document_lengths(spark, like_a_cluster):
    length_sql = "CASE WHEN source = 'books' THEN 40 + doc_id % 21 WHEN doc_id % 50 != 0 THEN doc_id % 9 END AS units"
    docs = corpus(spark, {"books": 200, "posts": 1000}).selectExpr("*", length_sql)
    mixed = mix_sources(
        docs, TargetWeights({"books": 1, "posts": 1}), block_size=100, length="units"
    ).collect()
    token_counts, doc_counts = Counter(), Counter()
    for row in mixed:
        token_counts[row.source] += row.units or 1
        doc_counts[row.source] += 1
        last_block_shortfall = (
            -token_counts["posts"] % 100 if doc_counts["posts"] == 1000 else 0
        )
        assert (
            abs(token_counts["books"] - token_counts["posts"] - last_block_shortfall)
            < 100 + 60
        )
    assert doc_counts["posts"] == 1000 and doc_counts["books"] < 100


def test_damping_uses_token_counts_when_length_column_is_set(spark):
    docs = corpus(spark, {"books": 10, "posts": 100}).selectExpr(
        "*", "if(source = 'books', 10, 1) AS n_pieces"
    )
    assert compute_damped_weights(
        docs, resolution=10, length="n_pieces"
    ) == TargetWeights({"books": 5, "posts": 5})


def test_large_sources_are_damped_and_tiny_sources_do_not_truncate_mixture(spark):
    docs = corpus(spark, {"hot": 1600, "a": 200, "b": 198, "tiny": 1, None: 1})
    weights = compute_damped_weights(docs, resolution=60)
    assert weights == TargetWeights({"hot": 40, "a": 10, "b": 9}, others=1)
    doc_counts = dict(
        mix_sources(docs, weights, block_size=1).groupBy("source").count().collect()
    )
    assert (
        doc_counts["a"] == 200
        and 800 <= doc_counts["hot"] <= 804
        and doc_counts["tiny"] == doc_counts[None] == 1
    )


def test_surplus_ranges_are_filtered_before_text_shuffle(spark, capsys):
    mixed = mix_sources(
        corpus(spark, {"hot": 2000, "a": 16}), TargetWeights({"hot": 1, "a": 1})
    )
    mixed.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(queue"
    )[2]
    assert any(
        "Filter" in line and "before#" in line for line in pre_shuffle_plan.splitlines()
    )
    assert dict(mixed.groupBy("source").count().collect()) == {"hot": 16, "a": 16}


@pytest.mark.parametrize("weight", [-1, 0.5, 10**6])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError):
        TargetWeights({"a": weight})
