from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tellerlake.llm.bloom import MAX_FILTER_BYTES, sift


@pytest.mark.parametrize(
    ("max_bytes", "most_hits"),
    [(MAX_FILTER_BYTES, 2_100), (32, 20_000)],
    ids=["roomy", "full"],
)
def test_bloom_split_preserves_rows_without_false_negatives_or_shuffle(
    spark, max_bytes, most_hits, capsys
):
    misses_df, hits_df = sift(
        spark.range(20_000), F.col("id"), spark.range(0, 20_000, 10), max_bytes
    )
    miss_ids, hit_ids = (df.toArrow()["id"].to_pylist() for df in (misses_df, hits_df))
    assert sorted(miss_ids + hit_ids) == list(range(20_000))
    assert set(hit_ids) >= set(range(0, 20_000, 10)) and len(hit_ids) <= most_hits

    misses_df.union(hits_df).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "Python" not in plan
