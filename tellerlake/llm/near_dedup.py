"""Cluster near-duplicate texts into classes: connected components under the edit similarity of `OrderMinHash`.

1. Texts with identical words are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes are bucketed by Order MinHash sketch. Each member is aligned with the bucket's most central node, which
   resolves a cluster of any size with one alignment per member.
3. A bucket may still contain several classes, e.g. unrelated texts that share a passage. Instead of enumerating all
   its pairs or dropping it, apply the prefix filter (Chaudhuri, Ganti and Kaushik, 2006): similar texts must share
   one of their rarest k-mers. Only cross-class pairs that pass the filter are aligned, and no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.bloom import BlockedBloomFilter, sift
from tellerlake.llm.corpus import coalesce_empty, row_key, stepwise, row_struct
from tellerlake.llm.order_minhash import OrderMinHash, label_occurrences
from tellerlake.llm.words import slice_batches, split_words
from tellerlake.operators.components import find_connected_components
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import Store, materialize

# Salt a key once it reaches a quarter of the average documents per task, clamped to these bounds. The upper bound is
# low because each row may require an alignment, which costs as much as joining a thousand rows.
LEAST_ROWS_PER_SALT = 32
MOST_ROWS_PER_SALT = 2_000
# A candidate pair is only needed at its first shared k-mer. Checking this many preceding k-mers drops most duplicates.
_LOOKBACK = 8


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the minimum id in the class), `class_size` and `kept` for each row of `docs`.

    Words are lowercased and texts are not truncated. Null, empty and blank texts form one class. Exactly one row per
    class is kept, even if that row has duplicates: the one with the lowest id, nulls last. Empty input returns an
    empty result.
    """
    return _cluster_documents(docs, method).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` marks as kept, unchanged.

    A Bloom filter of the rows to drop lets the rest skip the shuffle. Its hits are verified with an exact join.
    """
    classes = _cluster_documents(docs, method)
    passthrough, candidates = sift(
        docs, row_key(), classes.filter("NOT kept").select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    hits = (
        candidates.select(row_struct(), row_key())
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return passthrough.union(
        hits.join(classes.filter("kept").select("key"), "key").select("whole.*")
    )


def _cluster_documents(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    keyed = docs.select(row_key(), coalesce_empty("text"))
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, digest binary, n long, buckets array<long>"
    with stepwise(docs.sparkSession, "near-dedup") as store:
        rows = keyed.mapInArrow(partial(_compute_sketches, method=method), schema)
        rows = store(rows.withColumn("row", F.monotonically_increasing_id()))
        rows_per_task = rows.count() // int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_salt = min(
            max(rows_per_task // 4, LEAST_ROWS_PER_SALT), MOST_ROWS_PER_SALT
        )
        rows = rows.withColumn(
            "place", F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key", "row")
        )

        first_row = F.min(F.struct("place", "n", "buckets")).alias("first")
        nodes = rows.groupBy("digest").agg(first_row, F.count("*").alias("copies"))
        nodes = store(
            nodes.selectExpr("first.place.row AS node", "digest", "copies", "first.*")
        )

        members, hot_buckets = _find_shared_buckets(nodes, store, rows_per_salt)
        texts = store(
            _get_node_texts(
                store(
                    nodes.join(members, "node", "left_semi").select("node", "place.key")
                ),
                keyed,
            )
        )

        matcher = _CandidateMatcher(method, texts, store, rows_per_salt)
        classes = matcher.merge(
            texts.selectExpr("node", "node AS class"),
            matcher.central_pairs(members, hot_buckets),
        )
        unresolved = store(_find_unresolved_members(members, classes, hot_buckets))
        if not unresolved.isEmpty():
            classes = matcher.merge(classes, matcher.rare_kmer_pairs(unresolved))

        nodes = nodes.join(classes, "node", "left").withColumn(
            "class", F.coalesce("class", "node")
        )
        leaders = store(
            nodes.groupBy("class").agg(
                F.min("place").alias("leader"), F.sum("copies").alias("class_size")
            )
        )
        hot_classes = HotKeys.from_sizes(leaders.drop("leader"), rows_per_salt)
        digest_leaders = salted_join(
            nodes.select("digest", "class"), leaders, "class", hot_classes
        )
        hot_digests = HotKeys.from_sizes(
            nodes.select("digest", "copies"), rows_per_salt
        )
        rows = salted_join(
            rows.select("key", "row", "digest"), digest_leaders, "digest", hot_digests
        )
        result = rows.selectExpr(
            "key",
            "leader.key.doc_id AS class_id",
            "class_size",
            "row = leader.row AS kept",
        )
        return materialize(result, "near-classes")


def _find_shared_buckets(
    nodes: DataFrame, store: Store, rows_per_salt: int
) -> tuple[DataFrame, HotKeys]:
    """Return the members of multi-node buckets and the hot bucket keys. `centrality` counts a node's collisions."""
    entries = nodes.select("node", "n", F.explode("buckets").alias("bucket"))
    sizes = store(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    hot_buckets = HotKeys.from_sizes(sizes, rows_per_salt)
    centrality = F.sum(F.col("size") - 1).over(Window.partitionBy("node"))
    return (
        store(
            salted_join(entries, sizes, "bucket", hot_buckets, "inner").withColumn(
                "centrality", centrality
            )
        ),
        hot_buckets,
    )


def _get_node_texts(nodes: DataFrame, keyed: DataFrame) -> DataFrame:
    """Look up the `text` of each `node`. Most texts share no bucket, so a Bloom filter drops them before the shuffle."""
    bloom = BlockedBloomFilter.build(nodes.select("key"))
    return (
        keyed.filter(bloom.might_contain("key"))
        .join(nodes, "key")
        .dropDuplicates(["key"])
        .select("node", "text")
    )


def _find_unresolved_members(
    members: DataFrame, classes: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Return `node`, `n` and `class` for the members of buckets that may contain an unverified cross-class pair."""
    members = (
        members.filter("size > 2")
        .join(classes, "node")
        .select("bucket", "node", "n", "class")
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("min(class) != max(class) AS mixed"))
        .filter("mixed")
    )
    return (
        salted_join(members, mixed_buckets, "bucket", hot_buckets, "inner")
        .select("node", "n", "class")
        .distinct()
    )


@dataclass(frozen=True)
class _CandidateMatcher:
    """Generates and verifies candidate pairs. `texts` maps each `node` to its `text`; `n` is a node's k-mer count."""

    method: OrderMinHash
    texts: DataFrame
    store: Store
    rows_per_salt: int

    def _is_enough(self, overlap: str, length: str) -> Column:
        """Check whether `overlap` shared k-mers are enough for a text of `length` k-mers to reach the threshold."""
        threshold = self.method.threshold
        return F.expr(
            f"({overlap}) * {threshold.denominator} >= ({length}) * {threshold.numerator}"
        )

    def central_pairs(self, members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
        centres = members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node", "n")).alias("centre")
        )
        pairs = salted_join(
            members.select("bucket", "node", "n"),
            centres,
            "bucket",
            hot_buckets,
            "inner",
        )
        pairs = pairs.filter("node != centre.node").filter(
            self._is_enough("least(n, centre.n)", "greatest(n, centre.n)")
        )
        return pairs.selectExpr("node", "centre.node AS other")

    def rare_kmer_pairs(self, nodes: DataFrame) -> DataFrame:
        """Return all cross-class pairs that share a prefix k-mer with enough k-mers left to reach the threshold."""
        prefixes = self.store(self._rarest_kmers(nodes))
        sizes = prefixes.groupBy("kmer", "class").count().groupBy("kmer")
        sizes = sizes.agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "class")).alias("largest"),
        )
        sizes = self.store(sizes.filter("largest.count < size"))
        hot_kmers = HotKeys.from_sizes(sizes.drop("largest"), self.rows_per_salt)

        # Keep each k-mer's largest class on only one side of the self-join, so it is never paired with itself.
        minority = salted_join(prefixes, sizes, "kmer", hot_kmers, "inner").filter(
            "class != largest.class"
        )
        minority = minority.selectExpr(
            "kmer", "largest", "struct(node, n, class, remaining, rarer) AS other"
        )
        pairs = (
            salted_join(prefixes, minority, "kmer", hot_kmers, "inner")
            .filter("class = largest.class OR class < other.class")
            .filter(
                self._is_enough(
                    "least(remaining, other.remaining)", "greatest(n, other.n)"
                )
            )
            .filter("NOT arrays_overlap(rarer, other.rarer)")
        )
        return pairs.selectExpr("node", "other.node AS other")

    def _rarest_kmers(self, nodes: DataFrame) -> DataFrame:
        """Return each text's prefix: its cross-class k-mers, rarest first, while `remaining` meets the threshold."""
        texts = self.store(self.texts.join(nodes, "node"))
        kmers = texts.mapInArrow(
            partial(_extract_kmers, method=self.method),
            "node long, n long, class long, kmer long",
        )
        counts = kmers.groupBy("kmer").agg(
            F.count("*").alias("frequency"), F.expr("min(class) != max(class) AS mixed")
        )
        counts = self.store(counts.filter("mixed").drop("mixed"))

        rarest_first = Window.partitionBy("node").orderBy("frequency", "kmer")
        full_window = rarest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            salted_join(
                kmers,
                counts,
                "kmer",
                HotKeys.from_sizes(counts, self.rows_per_salt),
                "inner",
            )
            .withColumn(
                "remaining",
                F.count("*").over(full_window) - F.row_number().over(rarest_first) + 1,
            )
            .filter(self._is_enough("remaining", "n"))
            .withColumn(
                "rarer",
                F.collect_list("kmer").over(rarest_first.rowsBetween(-_LOOKBACK, -1)),
            )
        )

    def merge(self, classes: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the (`node`, `other`) candidate pairs and merge the classes of those that match."""
        pairs = self.store(pairs.distinct())
        endpoints = pairs.select(F.explode(F.array("node", "other")).alias("node"))
        hot_nodes = HotKeys.count(endpoints, "node", self.rows_per_salt)
        texts = self.texts.join(classes, "node").select("node", "class", "text")
        pairs = salted_join(pairs, texts, "node", hot_nodes, "inner")
        pairs = salted_join(
            pairs,
            texts.toDF("other", "other_class", "other_text"),
            "other",
            hot_nodes,
            "inner",
        )
        edges = pairs.mapInArrow(
            partial(_verify_candidate_pairs, method=self.method),
            "class long, other_class long",
        )

        components = find_connected_components(edges, self.store, self.rows_per_salt)
        class_mapping = self.store(components.selectExpr("node AS class", "component"))
        classes = salted_join(
            classes,
            class_mapping,
            "class",
            HotKeys.count(classes, "class", self.rows_per_salt),
        )
        return self.store(
            classes.selectExpr("node", "coalesce(component, class) AS class")
        )


def _tokenize_texts(texts: pa.Array) -> list[np.ndarray]:
    return split_words(pc.utf8_lower(texts)).by_text()


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = _tokenize_texts(batch["text"])
        sequences = [method.kmers(words) for words in texts]
        buckets = [method.sketches(kmers).view(np.int64) for kmers in sequences]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [blake2b(words, digest_size=16).digest() for words in texts],
                "n": [len(kmers) for kmers in sequences],
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )


def _extract_kmers(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        kmers = [
            label_occurrences(method.kmers(words))
            for words in _tokenize_texts(batch["text"])
        ]
        row_indices = np.repeat(np.arange(len(batch)), batch["n"].to_numpy())
        rows = batch.select(["node", "n", "class"]).take(row_indices)
        yield rows.append_column("kmer", pa.array(np.concatenate(kmers).view(np.int64)))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the class pairs that have similar texts, skipping alignment for pairs already matched in the batch."""
    for input_batch in batches:
        edges: set[tuple[int, int]] = set()
        for batch in slice_batches([input_batch]):
            pairs = zip(batch["class"].to_pylist(), batch["other_class"].to_pylist())
            for edge, words, other_words in zip(
                pairs,
                _tokenize_texts(batch["text"]),
                _tokenize_texts(batch["other_text"]),
            ):
                if edge not in edges and method.are_similar(
                    method.kmers(words), method.kmers(other_words)
                ):
                    edges.add(edge)
        yield pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T),
            ["class", "other_class"],
        )
