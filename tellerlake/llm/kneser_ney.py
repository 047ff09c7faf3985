"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The counts stay in Spark tables and may be of any size. They are sharded by the middle word of a trigram, which
co-locates everything its probability needs except the unigram: the trigram, its context, and its backoff bigram.
A frequent middle word spans several shards and is sub-partitioned by the preceding word.

Scoring is thus a single join of the corpus's trigrams with the shards. Both sides are shuffled as packets of sorted,
compressed keys, at about five bytes per word, where a Spark row per trigram would take several times that. Each
lookup packet produces one packet of losses, and these are aggregated per block of texts.

Frequent words are kept in a broadcast vocabulary, with short ids and unigram probabilities. All others are overflow
words: their id is the full 64-bit hash, and their unigram is stored in the shards. Which words are broadcast affects
the packet size, but not the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.words import mix64, slice_batches, split_words
from tellerlake.operators.skew import SALT_COLUMN, HotKeys
from tellerlake.sources.scratch import Store

# Three short ids fit in one 64-bit key. `OWN_IDS` limits the broadcast size, not the total vocabulary: in a key,
# `_OVERFLOW_ID` is a placeholder for a word whose hash is stored separately in the packet.
ID_BITS = 21
ID_COUNT = 2**ID_BITS
OWN_IDS = 3 * ID_COUNT // 4
START, END, UNSEEN, FIRST_WORD = range(4)
_OVERFLOW_ID = ID_COUNT - 1

WORDS_PER_SHARD = 1_000_000
# A shard with more lookups than this is salted: it is replicated, and its lookup packets are spread over the replicas.
LOOKUPS_PER_SALT = 5_000_000
# A task packs the trigrams of this much text at a time.
BLOCK_BYTES = 4 * 2**20
# The shards are joined in this many passes. Each rereads the texts and needs only its part of the shuffle space.
NUM_PASSES = 3

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Losses are summed as fixed-point integers (millionths), so the total does not depend on the order of shard results.
_LOSS_UNIT = 1e-6
_DIRECTORY_SHIFT = 64 - ID_BITS
# Each shard assigns local ids to its words and contexts. Two local ids fit in one key.
_LOCAL_BITS = 32
_PACKET_SCHEMA = "shard long, keys binary, hashes binary, numbers binary"
# N-grams are the columns of an id array whose rows are the middle, first and last word. Bigrams use middle and last.
_BIGRAM_SLICE = slice(None, None, 2)


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle 64-bit integers (all first bytes, then all second bytes, and so on) and compress them."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")[:, 0]
    )


def _to_short_ids(ids: np.ndarray) -> np.ndarray:
    return np.minimum(ids.view(np.uint64), _OVERFLOW_ID).view(np.int64)


def _is_overflow_id(ids: np.ndarray) -> np.ndarray:
    return ids.view(np.uint64) >= _OVERFLOW_ID


def _encode_packet(
    shard: int, ngrams: np.ndarray, payload: np.ndarray, **extra: np.ndarray
) -> pa.RecordBatch:
    """Encode a shard's n-grams as one row: sorted, delta-encoded keys, overflow hashes, and one value per n-gram."""
    keys = reduce(lambda key, ids: key << ID_BITS | ids, map(_to_short_ids, ngrams))
    order = np.argsort(keys)
    hashes = np.concatenate([ids[order[_is_overflow_id(ids)[order]]] for ids in ngrams])
    columns = {
        "keys": np.diff(keys[order], prepend=0),
        "hashes": hashes,
        "numbers": payload[order],
        **extra,
    }
    return pa.record_batch(
        {
            "shard": [int(shard)],
            **{name: [_pack(values)] for name, values in columns.items()},
        }
    )


def _decode_packets(
    packets: pa.RecordBatch | pa.Table, ngram_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shifts = ID_BITS * np.arange(ngram_order)[::-1, None]
    for keys, hashes, payload in zip(
        packets["keys"], packets["hashes"], packets["numbers"]
    ):
        ngrams = np.cumsum(_unpack(keys.as_py())) >> shifts
        ngrams &= ID_COUNT - 1
        ngrams[ngrams == _OVERFLOW_ID] = _unpack(hashes.as_py())
        yield ngrams, _unpack(payload.as_py())


def _concat_packets(
    packets: pa.Table, ngram_order: int
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, payloads = zip(
        (np.empty((ngram_order, 0), np.int64), np.empty(0, np.int64)),
        *_decode_packets(packets, ngram_order),
    )
    return np.hstack(ngrams), np.hstack(payloads)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the total count of each."""
    order = np.lexsort(ngrams[::-1])
    is_new = np.arange(len(order)) == 0
    for ids in ngrams:
        is_new[1:] |= np.diff(ids[order]) != 0
    return ngrams.take(order[is_new], axis=1), np.add.reduceat(
        counts[order], np.flatnonzero(is_new)
    )


def _group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard with the indices at which it occurs, in their original order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, end in pairwise([*_run_starts(shards[order]), len(order)]):
        yield shards[order[start]], order[start:end]


def _lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    """Look up each query in the sorted `keys` and return its value, or `default`. Fastest with sorted queries."""
    if not len(keys):
        return np.full(len(queries), default)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def _build_hash_table(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes, their ids, and a directory from a hash's leading bits to the first index to probe.

    Negative hashes index the directory from its end. A final sentinel stops every probe and holds the first unused id.
    """
    hashes = np.append(hashes, np.iinfo(np.int64).max)
    order = np.argsort(hashes)
    directory = np.searchsorted(hashes[order], np.arange(ID_COUNT) << _DIRECTORY_SHIFT)
    return (
        hashes[order],
        (FIRST_WORD + order).astype(np.int32),
        directory.astype(np.int32),
    )


@dataclass(frozen=True)
class Lexicon:
    """Maps words to ids and n-grams to shards.

    `own_ids` is the broadcast vocabulary, built by `_build_hash_table`. `starts` holds cumulative offsets that give
    each id a range sized by its word's frequency, and the shards are equal-width partitions of that offset space.
    Overflow words are hashed across the ranges of the unused ids, which only determines where their counts are stored.
    `unlisted_bits` is a bitmap with a bit set for each overflow word. Any other word whose bit is unset has no counts,
    so it is encoded as `UNSEEN` to avoid shuffling its hash.
    """

    own_ids: Broadcast
    unlisted_bits: Broadcast
    starts: Broadcast
    words_per_shard: int

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        vocab_hashes, vocab_ids, directory = self.own_ids.value
        indices = directory[hashes >> _DIRECTORY_SHIFT].astype(np.intp)
        pending = np.flatnonzero(vocab_hashes[indices] < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[vocab_hashes[indices[pending]] < hashes[pending]]
        ids = vocab_ids[indices].astype(np.int64)
        is_overflow = vocab_hashes[indices] != hashes
        bitmap = self.unlisted_bits.value
        overflow = hashes[is_overflow]
        ids[is_overflow] = np.where(
            bitmap[(overflow >> 6) % len(bitmap)] >> (overflow & 63) & 1,
            overflow,
            UNSEEN,
        )
        return ids

    def trigrams(
        self, texts: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch slice, the trigram at each word and at each end of text, with the text's row index."""
        row_offset = 0
        for batch in slice_batches([texts]):
            words = split_words(batch["text"])
            sizes = np.diff(words.offsets) + 1
            yield self._trigrams(words.hashes.view(np.int64), sizes), np.repeat(
                np.arange(len(batch)) + row_offset, sizes
            )
            row_offset += len(batch)

    def _trigrams(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        def lag(words: np.ndarray) -> np.ndarray:
            previous = np.roll(words, 1)
            previous[np.cumsum(sizes) - sizes] = START
            return previous

        last = np.insert(self.ids(hashes), np.cumsum(sizes - 1), END)
        middle = lag(last)
        return np.stack([middle, lag(middle), last])

    def _stretches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = words.copy()
        is_overflow = _is_overflow_id(words)
        first_unused_id = int(self.own_ids.value[1][-1])
        indices[is_overflow] = first_unused_id + words[is_overflow] % (
            ID_COUNT - first_unused_id
        )
        return self.starts.value[indices], self.starts.value[indices + 1]

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. Its first id selects a range, and a hash of its first two an offset within it."""
        start, end = self._stretches(ngrams[0])
        pairs = ngrams[0] << ID_BITS ^ ngrams[1]
        offsets = (mix64(pairs.view(np.uint64)) >> 1).view(np.int64) % (end - start)
        return (start + offsets) // self.words_per_shard

    def shard_spans(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end = self._stretches(words)
        return start // self.words_per_shard, (end - 1) // self.words_per_shard

    def packets(
        self, ngrams: np.ndarray, payload: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for shard, indices in _group_indices_by_shard(self.shards(ngrams)):
            yield _encode_packet(shard, ngrams.take(indices, axis=1), payload[indices])


class _DiscountedNgrams:
    """Discounted counts for n-grams of one order. The input must hold all n-grams of each context it contains."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discounts: tuple[float, ...]
    ) -> None:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = _run_starts(keys >> _LOCAL_BITS)
        discount_mass = np.array(discounts)[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        self._own = keys, (counts - discount_mass) / np.repeat(
            totals, np.diff(starts, append=len(keys))
        )
        self._handed_down = (
            keys[starts] >> _LOCAL_BITS,
            np.add.reduceat(discount_mass, starts) / totals,
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Interpolate n-gram probabilities with the next lower order. An unseen context has a backoff weight of 1."""
        return (
            _lookup_sorted(*self._own, keys, 0.0)
            + _lookup_sorted(*self._handed_down, keys >> _LOCAL_BITS, 1.0)
            * lower_order_probs
        )


@dataclass(frozen=True)
class _UnigramModel:
    """Maps a word's continuation count (its number of distinct preceding words) to its probability."""

    discounts: tuple[float, ...]
    total: int
    unseen: float

    @classmethod
    def fit(cls, continuations: DataFrame) -> _UnigramModel:
        """Fit the model, spreading the discounted mass evenly over all words plus an unknown one (at least `ID_COUNT`)."""
        histogram = (
            continuations.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by("count")
        )
        counts, num_words = (column.to_numpy() for column in histogram.columns)
        discounts = estimate_discounts(
            *(int(num_words[counts == count].sum()) for count in (1, 2, 3, 4))
        )
        total = int(counts @ num_words)
        discount_mass = (
            np.array(discounts)[np.minimum(counts, 3)] @ num_words / total
            if total
            else 1.0
        )
        return cls(
            discounts, max(total, 1), discount_mass / max(ID_COUNT, num_words.sum() + 1)
        )

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts - np.array(self.discounts)[np.minimum(counts, 3)]
        ) / self.total + self.unseen


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen exactly 1, 2, 3 and 4 times."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return (0.0, *discounts) if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(counts == count)) for count in (1, 2, 3, 4)]


@dataclass(frozen=True)
class KneserNey:
    """A trained model. `trigrams` holds raw counts, and `bigrams` the continuation counts that the smoothing requires.

    `unlisted_unigrams` holds each overflow word's continuation count, keyed by the word itself and by every word seen
    before it.
    """

    lexicon: Lexicon
    trigrams: DataFrame
    bigrams: DataFrame
    unlisted_unigrams: DataFrame
    discounts: dict[int, tuple[float, ...]]
    unigrams: _UnigramModel
    listed_probabilities: Broadcast

    @classmethod
    def train(
        cls, texts: DataFrame, store: Store, words_per_shard: int = WORDS_PER_SHARD
    ) -> KneserNey:
        """Train on the `text` column, which must have no nulls. The model is valid while the tables of `store` exist."""
        texts = texts.select("text")
        lexicon = _build_lexicon(texts, store, words_per_shard)
        tables, discounts = {}, {}
        for ngram_order, count_fn in ((3, _count_trigrams), (2, _count_continuations)):
            packets = tables.get(3, texts).mapInArrow(
                partial(count_fn, lexicon=lexicon), _PACKET_SCHEMA
            )
            merged = store(_merge_packets(packets, ngram_order))
            tables[ngram_order] = merged.drop("seen")
            discounts[ngram_order] = estimate_discounts(
                *merged.agg(*(F.sum(merged.seen[i]) for i in range(4))).first()
            )

        continuations = (
            tables[2]
            .mapInArrow(_count_last_words, "word long, count long")
            .groupBy("word")
        )
        continuations = store(continuations.agg(F.sum("count").alias("count")))
        unigrams = _UnigramModel.fit(continuations)
        vocab = continuations.filter(
            F.col("word").between(0, _OVERFLOW_ID - 1)
        ).toArrow()
        counts = np.bincount(
            vocab["word"].to_numpy(), vocab["count"].to_numpy(), FIRST_WORD
        ).astype(np.int64)
        vocab_probs = texts.sparkSession.sparkContext.broadcast(
            unigrams.probabilities(counts)
        )
        overflow_unigrams = store(_count_overflow_unigrams(tables[2], lexicon))
        return cls(
            lexicon,
            tables[3],
            tables[2],
            overflow_unigrams,
            discounts,
            unigrams,
            vocab_probs,
        )

    def perplexities(
        self, texts: DataFrame, store: Store, passes: int = NUM_PASSES
    ) -> DataFrame:
        """Compute the `perplexity` per `ticket` (a long), over the words and end token of every `text` with that key."""
        lexicon, texts = self.lexicon, texts.select("ticket", "text")
        lookup_counts = texts.mapInArrow(
            partial(_count_lookups, lexicon=lexicon), "shard long, count long"
        )
        hot_shards = HotKeys.from_sizes(
            lookup_counts.groupBy("shard").sum("count"), LOOKUPS_PER_SALT
        )
        counts = self.trigrams.withColumn("length", F.lit(3))
        for ngram_order, pairs in ((2, self.bigrams), (1, self.unlisted_unigrams)):
            replicas = pairs.mapInArrow(
                partial(_copy_to_spanned_shards, lexicon=lexicon), _PACKET_SCHEMA
            )
            counts = counts.union(replicas.withColumn("length", F.lit(ngram_order)))
        discounts = self.discounts
        unigrams = self.unigrams
        vocab_probs = self.listed_probabilities

        def score_shard(lookups: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_lookups(
                lookups, _ModelShard(counts, discounts, unigrams, vocab_probs.value)
            )

        def compute_pass_losses(turn: int) -> DataFrame:
            pack_fn = partial(_pack_lookups, lexicon=lexicon, turn=turn, passes=passes)
            lookups = hot_shards.scatter(
                texts.mapInArrow(
                    pack_fn, f"{_PACKET_SCHEMA}, tickets binary, block long"
                ),
                "shard",
            )
            shards = hot_shards.replicate(
                counts.filter(F.col("shard") % passes == turn), "shard"
            )
            cogrouped = lookups.groupBy("shard", SALT_COLUMN).cogroup(
                shards.groupBy("shard", SALT_COLUMN)
            )
            scores = cogrouped.applyInArrow(
                score_shard, "block long, tickets binary, loss binary, events binary"
            )
            return store(
                scores.groupBy("block").applyInArrow(
                    _sum_losses, "ticket long, loss long, events long"
                )
            )

        totals = reduce(
            DataFrame.union, map(compute_pass_losses, range(passes))
        ).groupBy("ticket")
        return totals.agg(
            F.exp(F.sum("loss") * _LOSS_UNIT / F.sum("events")).alias("perplexity")
        )


def _build_lexicon(texts: DataFrame, store: Store, words_per_shard: int) -> Lexicon:
    """Assign short ids in descending word frequency, down to the lowest frequency cutoff that fits in `OWN_IDS`."""
    word_counts = texts.mapInArrow(_count_words, "hash long, count long").groupBy(
        "hash"
    )
    frequencies = store(word_counts.agg(F.sum("count").alias("frequency")))
    # Safe to collect: N words have fewer than sqrt(2N) distinct frequencies.
    histogram = (
        frequencies.groupBy("frequency")
        .count()
        .toArrow()
        .sort_by([("frequency", "descending")])
    )
    overflow_frequencies = histogram["frequency"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > OWN_IDS
    ]
    in_vocab = F.col("frequency") > int(overflow_frequencies.max(initial=0))
    vocab = (
        frequencies.filter(in_vocab)
        .toArrow()
        .sort_by([("frequency", "descending"), ("hash", "ascending")])
    )
    bitmap = _build_hash_bitmap(
        frequencies.filter(~in_vocab),
        int(histogram["count"].to_numpy().sum()) - len(vocab),
    )

    first_unused_id = FIRST_WORD + len(vocab)
    overflow_total = (
        histogram["frequency"].to_numpy() @ histogram["count"].to_numpy()
        - vocab["frequency"].to_numpy().sum()
    )
    range_sizes = np.full(ID_COUNT, 1 + overflow_total // (ID_COUNT - first_unused_id))
    range_sizes[START] += texts.count()
    # Good-Turing estimate: new text has about as many unseen words as the training text has singletons.
    range_sizes[UNSEEN] += (
        histogram["count"].to_numpy()[histogram["frequency"].to_numpy() == 1].sum()
    )
    range_sizes[FIRST_WORD:first_unused_id] = vocab["frequency"].to_numpy()
    hash_table = _build_hash_table(vocab["hash"].to_numpy())
    broadcast = texts.sparkSession.sparkContext.broadcast
    return Lexicon(
        broadcast(hash_table),
        broadcast(bitmap),
        broadcast(np.append(0, np.cumsum(range_sizes))),
        words_per_shard,
    )


def _build_hash_bitmap(words: DataFrame, num_words: int) -> np.ndarray:
    """Set one bit per `hash` in a bitmap of at most 16 MiB. False positives add shuffle data but do not affect results."""
    bitmap = np.zeros(min(num_words + 1, ID_COUNT), np.int64)
    cells = words.groupBy(
        F.expr(f"pmod(shiftright(hash, 6), {len(bitmap)})").alias("cell")
    )
    cell_masks = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    ).toArrow()
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in slice_batches(batches, BLOCK_BYTES):
        hashes = np.concatenate(
            [split_words(batch["text"]).hashes for batch in slice_batches([block])]
        )
        yield pa.record_batch(
            list(np.unique(hashes.view(np.int64), return_counts=True)),
            ["hash", "count"],
        )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for block in slice_batches(batches, BLOCK_BYTES):
        trigrams = np.hstack([trigrams for trigrams, _ in lexicon.trigrams(block)])
        yield from lexicon.packets(
            *_sum_ngram_counts(trigrams, np.ones_like(trigrams[0]))
        )


def _count_continuations(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for trigrams, counts in (
        packet for batch in batches for packet in _decode_packets(batch, 3)
    ):
        yield from lexicon.packets(
            *_sum_ngram_counts(trigrams[_BIGRAM_SLICE], np.ones_like(counts))
        )


def _count_last_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (_, last), _ in (
        packet for batch in batches for packet in _decode_packets(batch, 2)
    ):
        yield pa.record_batch(
            list(np.unique(last, return_counts=True)), ["word", "count"]
        )


def _merge_packets(packets: DataFrame, ngram_order: int) -> DataFrame:
    """Merge into one packet per shard. `seen` holds how many of its n-grams have a count of 1, 2, 3 and 4."""

    def merge_shard(shard_packets: pa.Table) -> pa.Table:
        ngrams, counts = _sum_ngram_counts(*_concat_packets(shard_packets, ngram_order))
        merged = _encode_packet(shard_packets["shard"][0].as_py(), ngrams, counts)
        return pa.table(
            merged.append_column("seen", pa.array([_counts_of_counts(counts)]))
        )

    return packets.groupBy("shard").applyInArrow(
        merge_shard, f"{_PACKET_SCHEMA}, seen array<long>"
    )


def _count_overflow_unigrams(bigrams: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the bigrams that end in each overflow word, and route the count to the shards of both words."""

    def shard_by_last_word(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs, counts in (
            packet for batch in batches for packet in _decode_packets(batch, 2)
        ):
            overflow_indices = np.flatnonzero(_is_overflow_id(pairs[1]))
            for shard, indices in _group_indices_by_shard(
                lexicon.shard_spans(pairs[1, overflow_indices])[0]
            ):
                yield _encode_packet(
                    shard,
                    pairs.take(overflow_indices[indices], axis=1),
                    counts[overflow_indices[indices]],
                )

    def count_by_last_word(packets: pa.Table) -> pa.Table:
        pairs, _ = _concat_packets(packets, 2)
        words, inverse, counts = np.unique(
            pairs[1], return_inverse=True, return_counts=True
        )
        words_differ = pairs[0] != pairs[1]
        entries = np.hstack([[words, words], pairs[:, words_differ]]), np.append(
            counts, counts[inverse[words_differ]]
        )
        return pa.Table.from_batches(lexicon.packets(*entries))

    unigram_counts = (
        bigrams.mapInArrow(shard_by_last_word, _PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(count_by_last_word, _PACKET_SCHEMA)
    )
    return _merge_packets(unigram_counts, 2).drop("seen")


def _copy_to_spanned_shards(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Replicate each pair to every shard that its middle word spans."""
    for pairs, counts in (
        packet for batch in batches for packet in _decode_packets(batch, 2)
    ):
        first_shard, last_shard = lexicon.shard_spans(pairs[0])
        for shard in range(first_shard.min(), last_shard.max() + 1):
            indices = np.flatnonzero((first_shard <= shard) & (shard <= last_shard))
            yield _encode_packet(shard, pairs.take(indices, axis=1), counts[indices])


def _count_lookups(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for block in slice_batches(batches, BLOCK_BYTES):
        counts = np.bincount(
            np.concatenate(
                [lexicon.shards(trigrams) for trigrams, _ in lexicon.trigrams(block)]
            )
        )
        yield pa.record_batch(
            {"shard": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def _pack_lookups(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, turn: int, passes: int
) -> Iterator[pa.RecordBatch]:
    """Yield lookup packets for the shards in pass `turn`. Each trigram's payload indexes the packet's `tickets`."""

    def filter_to_pass(
        trigrams: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        shards = lexicon.shards(trigrams)
        selected = np.flatnonzero(shards % passes == turn)
        return trigrams.take(selected, axis=1), text_indices[selected], shards[selected]

    for block in slice_batches(batches, BLOCK_BYTES):
        trigrams, text_indices, shards = map(
            np.hstack, zip(*starmap(filter_to_pass, lexicon.trigrams(block)))
        )
        for shard, indices in _group_indices_by_shard(shards):
            has_lookups = np.bincount(text_indices[indices], minlength=len(block)) > 0
            ticket_indices = (np.cumsum(has_lookups) - 1)[text_indices[indices]]
            packet = _encode_packet(
                shard,
                trigrams.take(indices, axis=1),
                ticket_indices,
                tickets=block["ticket"].to_numpy()[has_lookups],
            )
            yield packet.append_column("block", block["ticket"][:1])


class _ModelShard:
    """The model partition for a set of middle words. Its overflow words get local ids starting after the short ids."""

    def __init__(
        self,
        packets: pa.Table,
        discounts: dict[int, tuple[float, ...]],
        unigrams: _UnigramModel,
        vocab_probs: np.ndarray,
    ) -> None:
        ngram_orders = packets["length"].to_numpy()
        (_, words), word_counts = _concat_packets(packets.filter(ngram_orders == 1), 2)
        trigrams, counts = _concat_packets(packets.filter(ngram_orders == 3), 3)
        hashes = np.union1d(words, trigrams[1, _is_overflow_id(trigrams[1])])
        self._words = hashes, ID_COUNT + np.arange(len(hashes))
        self._listed = vocab_probs
        self._others = np.full(len(hashes) + 1, unigrams.unseen)
        self._others[self._renumber(words) - _OVERFLOW_ID] = unigrams.probabilities(
            word_counts
        )

        self._renumber(trigrams)
        contexts = np.sort(trigrams[0] << _LOCAL_BITS | trigrams[1])
        contexts = contexts[_run_starts(contexts)]
        self._contexts = contexts, np.arange(len(contexts))
        trigrams = self._keys(*trigrams)
        self._trigrams = _DiscountedNgrams(trigrams, counts, discounts[3])
        bigrams, counts = _concat_packets(packets.filter(ngram_orders == 2), 2)
        middle, last = self._renumber(bigrams)
        self._bigrams = _DiscountedNgrams(
            middle << _LOCAL_BITS | last, counts, discounts[2]
        )

    def _renumber(self, ids: np.ndarray) -> np.ndarray:
        """Replace hashes with local ids in place. Hashes unknown to the shard get a sentinel that matches nothing."""
        is_overflow = _is_overflow_id(ids)
        ids[is_overflow] = _lookup_sorted(*self._words, ids[is_overflow], _OVERFLOW_ID)
        return ids

    def _keys(
        self, middle: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        return (
            _lookup_sorted(*self._contexts, middle << _LOCAL_BITS | first, -1)
            << _LOCAL_BITS
            | last
        )

    def _unlisted_unigram(self, words: np.ndarray) -> np.ndarray:
        return np.where(
            _is_overflow_id(words),
            self._others.take(words - _OVERFLOW_ID, mode="clip"),
            1.0,
        )

    def losses(self, trigrams: np.ndarray) -> np.ndarray:
        """Return a loss per trigram, such that a text's losses sum to its negative log probability.

        The shard may lack the unigram of an overflow last word, but only if the bigram is unseen, in which case the
        unigram is just a multiplicative factor. It is therefore divided out here and applied to the next trigram,
        where that word is the middle word.
        """
        middle, first, last = self._renumber(trigrams)
        deferred_probs = self._unlisted_unigram(last)
        unigram_probs = np.where(
            _is_overflow_id(last), deferred_probs, self._listed.take(last, mode="clip")
        )
        bigram_probs = self._bigrams.interpolate(
            middle << _LOCAL_BITS | last, unigram_probs
        )
        trigram_probs = self._trigrams.interpolate(
            self._keys(middle, first, last), bigram_probs
        )
        return -np.log(trigram_probs / deferred_probs * self._unlisted_unigram(middle))


def _score_lookups(lookups: pa.Table, shard: _ModelShard) -> pa.Table:
    losses, event_counts = [], []
    for trigrams, ticket_indices in _decode_packets(lookups, 3):
        losses.append(
            _pack(
                np.bincount(
                    ticket_indices, np.rint(shard.losses(trigrams) / _LOSS_UNIT)
                )
            )
        )
        event_counts.append(_pack(np.bincount(ticket_indices)))
    scores = lookups.select(["block", "tickets"]).append_column(
        "loss", pa.array(losses, pa.binary())
    )
    return scores.append_column("events", pa.array(event_counts, pa.binary()))


def _sum_losses(answers: pa.Table) -> pa.Table:
    names = ["tickets", "loss", "events"]
    partial_sums = pa.table(
        [
            np.concatenate([_unpack(packed.as_py()) for packed in answers[name]])
            for name in names
        ],
        names,
    )
    totals = partial_sums.group_by("tickets", use_threads=False).aggregate(
        [("loss", "sum"), ("events", "sum")]
    )
    return totals.rename_columns(
        {"tickets": "ticket", "loss_sum": "loss", "events_sum": "events"}
    )
