"""Text scoring with a bitwise language model that mixes several contexts in the logistic domain.

The model predicts each bit of a text's lowercased words, the single spaces between them and an
end-of-text marker. Five predictors count bits in exact contexts of one to six bytes. A mixer combines
them with weights gated by the position in the word and the confidence of the long contexts, and an
adaptive probability map refines the result. A final mixer learns online within each text. It always
starts from the same weights, so scores do not depend on which other texts are in the partition.

Training scans the corpus once and counts its distinct events. All parameters are learned from that
table, with each event weighted by its frequency. Every context has its own counts, so the model
grows with the corpus. The most frequent contexts are broadcast, up to a byte budget. The rest stay
in a DataFrame and are joined, and scores are the same for any budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm import bit_models
from hourcast.llm.batches import (
    aggregate_counts,
    flatten_bytes,
    iter_chunks,
    value_lengths,
    lengths_to_offsets,
    find_run_starts,
    slices_by_size,
    sum_matrices,
    rebatch_by_group,
)
from hourcast.llm.bit_models import ContextCounts, Mixer, MixerTrainer, BitPredictions
from hourcast.llm.columns import or_empty, temp_column_names
from hourcast.llm.unigrams import split_words
from hourcast.runtime import (
    prepare_for_skew_join,
    materialize,
    ship_package,
    hash_repartition,
    task_count,
)

BROADCAST_BYTES = 64 << 20
LEARNING_RATE = 1e-4

_PIECE_SIZE = 1 << 20
_MAX_BUFFERED_EVENTS = 1 << 20
_BYTES_PER_CONTEXT = 12
_BYTES_PER_FOLLOWER = 8
_EVENTS_PER_LOOKUP = 1 << 14
_EVENTS_PER_STEP = 2048
_STEPS_PER_LEARNER = 64
_BLOCK_BYTES = 256
_MIN_TEXTS_PER_BLOCK = 16
_CACHE_BITS = 20
_PROTECTED_CALLS = 8
_PADDING_ROW = 1 << _CACHE_BITS
_FIXED_POINT_SCALE = 1024
_INITIAL_WEIGHTS = (0.5, 0.5, 0.0)
_MAX_STEP = 0.1
_MAX_EXPONENT = 80


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: counts of frequent contexts, the mixer, and an optional DataFrame of ``rare`` contexts."""

    counters: ContextCounts
    mixer: Mixer
    rare: DataFrame | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", broadcast_bytes: int = BROADCAST_BYTES
    ) -> ContextMixingModel:
        """Train on the full text of every row, broadcasting at most ``broadcast_bytes`` of context counts.

        A model trained on an empty DataFrame predicts a probability of 0.5 for every bit.
        """
        ship_package(docs.sparkSession)
        events = materialize(_count_events(docs.select(or_empty(text))))
        contexts = materialize(_count_contexts(events))
        min_count = _min_count_for_budget(contexts, broadcast_bytes)
        is_frequent = F.col("total") >= min_count
        counters = ContextCounts.of(
            contexts.filter(is_frequent).drop("total").toArrow()
        )
        rare = contexts.filter(~is_frequent).drop("total") if min_count > 1 else None
        return cls(counters, _train_mixer(events, counters, rare), rare)

    def score(
        self, docs: DataFrame, text: str = "text", learning_rate: float = LEARNING_RATE
    ) -> DataFrame:
        """Add ``score`` (the log10 probability of the whole text) and ``bits_per_byte`` columns.

        Null, empty or blank text is scored as just the end-of-text marker. Identical texts and duplicate rows
        get the same score. Existing columns with either name are overwritten. Only rare contexts require a shuffle.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            ContextMixingModel(self.counters, self.mixer)
        )

        def score_chunk(texts: pa.Array, *rare: pa.ListArray) -> pa.Array:
            lengths = broadcast_model.value.code_lengths(
                texts, learning_rate, list(map(_collect_joined_counts, rare))
            )
            return pa.StructArray.from_arrays(lengths, ["bits", "bytes"])

        @F.arrow_udf("bits double, bytes long")
        def code_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(score_chunk, iter_chunks(batches, _PIECE_SIZE))

        @F.arrow_udf("bits double, bytes long")
        def joined_code_length(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, rare in batches:
                yield from (
                    score_chunk(texts[rows], rare[rows])
                    for rows in slices_by_size(texts, _PIECE_SIZE)
                )

        (temp_col,) = temp_column_names(docs, "code")
        if self.rare is None:
            scored = docs.withColumn(temp_col, code_length(or_empty(text)))
        else:
            joined = _join_rare_contexts(
                docs,
                temp_col,
                or_empty(text),
                _iter_text_events,
                lambda: broadcast_model.value.counters,
                self.rare,
            )
            scored = joined.withColumn(
                temp_col, joined_code_length(or_empty(text), temp_col)
            )
        code = F.col(temp_col)
        output_columns = {
            "score": -math.log10(2) * code.bits,
            "bits_per_byte": code.bits / code.bytes,
        }
        return scored.withColumns(output_columns).drop(temp_col)

    def code_lengths(
        self,
        texts: pa.Array,
        learning_rate: float = LEARNING_RATE,
        rare_counts: Sequence[ContextCounts] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its number of coded bytes. Long texts are processed in chunks.

        ``rare_counts`` holds the joined counts of the texts' rare contexts.
        """
        if self.rare is not None and not rare_counts:
            raise ValueError(
                "part of this model is a table; score texts with score(), which joins it"
            )
        events, lengths = _extract_events(texts)
        events_by_text = np.split(events, lengths_to_offsets(lengths)[1:-1])
        weights = np.tile(np.float32(_INITIAL_WEIGHTS), (len(texts), 1))
        nats = np.zeros(len(texts))
        for offset in range(0, lengths.max(), _PIECE_SIZE):
            chunks = [
                text_events[offset : offset + _PIECE_SIZE]
                for text_events in events_by_text
            ]
            row_indices = self._recent.locate(np.concatenate(chunks), rare_counts)
            nats += _mix_online(
                self._recent.rows,
                row_indices,
                np.array(list(map(len, chunks))),
                weights,
                learning_rate,
            )
        return nats / math.log(2), lengths

    @cached_property
    def _recent(self) -> _EventCache:
        return _EventCache(self.counters, self.mixer)


class _EventCache:
    """Per-worker direct-mapped cache of ``Mixer.agreements``, stored in fixed point.

    ``rows`` holds one row per slot, then a zero padding row, then the cache misses from the last call.
    A hit protects its slot from eviction for several calls, so rare events do not displace frequent ones.
    """

    def __init__(self, counters: ContextCounts, mixer: Mixer) -> None:
        self._counters, self._mixer = counters, mixer
        self._held = np.full(_PADDING_ROW, -1)
        self._missed = np.empty(0, np.int64)
        self._calls = 0
        self._protected_until = np.zeros(_PADDING_ROW + 1, np.int32)
        self.rows = np.zeros((_PADDING_ROW + 1, len(_INITIAL_WEIGHTS), 8), np.int16)

    def locate(
        self, events: np.ndarray, rare_counts: Sequence[ContextCounts]
    ) -> np.ndarray:
        """Return each event's index into ``rows``. Indices are only valid until the next call."""
        overflow_start = _PADDING_ROW + 1
        slots = bit_models.fibonacci_hash(self._missed, _CACHE_BITS)
        is_evictable = self._protected_until.take(slots) <= self._calls
        self._held[slots[is_evictable]] = self._missed[is_evictable]
        inserted = np.flatnonzero(self._held.take(slots) == self._missed)
        self.rows[slots.take(inserted)] = self.rows.take(
            overflow_start + inserted, axis=0
        )

        row_indices = bit_models.fibonacci_hash(events, _CACHE_BITS)
        misses = np.flatnonzero(self._held.take(row_indices) != events)
        self._missed, inverse = bit_models.unique_events_by_suffix(events[misses])
        row_indices[misses], overflow_end = (
            overflow_start + inverse,
            overflow_start + len(self._missed),
        )
        self._calls += 1
        self._protected_until.put(
            row_indices, self._calls + _PROTECTED_CALLS, mode="clip"
        )
        if overflow_end > len(self.rows):
            self.rows = np.pad(
                self.rows[:overflow_start], ((0, len(self._missed)), (0, 0), (0, 0))
            )
        for offset in range(0, len(self._missed), _EVENTS_PER_LOOKUP):
            chunk = slice(offset, offset + _EVENTS_PER_LOOKUP)
            predictions = BitPredictions.look_up(
                self._missed[chunk], self._counters, *rare_counts
            )
            self.rows[overflow_start:overflow_end][chunk] = np.rint(
                _FIXED_POINT_SCALE * self._mixer.agreements(predictions)
            )
        return row_indices


def _mix_online(
    agreements: np.ndarray,
    row_indices: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Return each text's log loss in nats, updating its row of ``weights`` in place by online gradient descent.

    ``row_indices`` maps each byte to its row in ``agreements``. All texts are processed together, one
    block at a time. Each block is scored before its gradient is applied, as it would be in a decoder,
    so the probabilities of all possible texts sum to 1.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    nats = np.zeros(len(lengths))
    scaled_identity = np.eye(8, dtype=np.float32) / -_FIXED_POINT_SCALE
    for active, positions in _blocks(lengths):
        is_padding = positions >= lengths[active, None]
        block = np.where(
            is_padding,
            _PADDING_ROW,
            row_indices.take(starts[active, None] + positions, mode="clip"),
        )
        inputs = (
            agreements.take(block, axis=0).reshape(*block.shape, -1).astype(np.float32)
        )
        neg_logits = inputs @ (
            weights[active, :, None, None] * scaled_identity
        ).reshape(len(active), -1, 8)
        odds = np.exp(
            np.minimum(neg_logits, _MAX_EXPONENT, out=neg_logits), out=neg_logits
        )
        inverse_probs = 1 + odds
        gradient_terms = inputs.mT @ np.divide(odds, inverse_probs, out=odds)
        gradient = gradient_terms.reshape(len(active), -1, 8, 8).trace(axis1=2, axis2=3)
        weights[active] += (learning_rate / _FIXED_POINT_SCALE * gradient).clip(
            -_MAX_STEP, _MAX_STEP
        )
        # Padding inputs are 0, so each padding bit adds no gradient and exactly one bit of loss, subtracted here.
        nats[active] += np.log(inverse_probs, out=inverse_probs).sum(
            axis=(1, 2)
        ) - is_padding.sum(axis=1) * 8 * math.log(2)
    return nats


def _blocks(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's active text indices and byte positions, in groups small enough for the CPU cache."""
    for offset in range(0, lengths.max(), _BLOCK_BYTES):
        active = np.flatnonzero(lengths > offset)
        positions = offset + np.arange(_BLOCK_BYTES)
        for start in range(0, len(active), _MIN_TEXTS_PER_BLOCK):
            yield active[start : start + _MIN_TEXTS_PER_BLOCK], positions


def _extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and the event count per text. A newline marks the end of a text."""
    normalized = pc.binary_join_element_wise(
        pc.binary_join(split_words(texts.cast(pa.string())), " "), "\n", ""
    )
    lengths = value_lengths(normalized)
    return (
        bit_models.encode_events(
            flatten_bytes(normalized), lengths_to_offsets(lengths)[:-1]
        ),
        lengths,
    )


def _count_events(texts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``event``. Counts are pre-aggregated and compressed before the shuffle."""
    n_buckets = task_count(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks((batch[0] for batch in batches), 2 * _PIECE_SIZE)
        chunk_counts = (
            list(np.unique(_extract_events(chunk)[0], return_counts=True))
            for chunk in chunks
        )
        count_tables = (
            pa.table(columns, ["values", "counts"]) for columns in chunk_counts
        )
        for table in aggregate_counts(
            count_tables, _MAX_BUFFERED_EVENTS, _merge_sorted_counts
        ):
            yield _pack_counts(
                table["values"].to_numpy(), table["counts"].to_numpy(), n_buckets
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tables = (
            _unpack_counts(row["size"], row["tally"])
            for batch in batches
            for row in batch.to_pylist()
        )
        for table in aggregate_counts(
            count_tables, _MAX_BUFFERED_EVENTS, _merge_sorted_counts
        ):
            yield from table.to_batches()

    packed = texts.mapInArrow(
        count_partition, "bucket int, size long, tally binary"
    ).repartitionById(n_buckets, "bucket")
    partial_counts = packed.mapInArrow(
        merge_counts, "values long, counts long"
    ).withColumn("context", F.shiftright("values", 8))
    by_event = hash_repartition(partial_counts, "context").groupBy("context", "values")
    return by_event.sum("counts").drop("context").toDF("event", "occurrences")


def _merge_sorted_counts(tallies: Sequence[pa.Table]) -> pa.Table:
    """Sum count tables sorted by value into one sorted table. The stable sort only has to merge the sorted runs."""
    values, counts = (column.to_numpy() for column in pa.concat_tables(tallies).columns)
    order = np.argsort(values, kind="stable")
    values = values.take(order)
    starts = find_run_starts(values)
    return pa.table(
        {
            "values": values.take(starts),
            "counts": np.add.reduceat(counts.take(order), starts),
        }
    )


def _pack_counts(
    events: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Bucket and delta-encode the sorted ``events``, then compress them with their counts by byte plane.

    Events with the same prefix share a bucket, which keeps the deltas small.
    """
    bucket_ids = (bit_models.fibonacci_hash(events >> 24, 31) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    payloads = []
    for indices in np.split(order, starts[1:]):
        deltas_and_counts = np.column_stack(
            [np.diff(events[indices], prepend=0), counts[indices]]
        )
        payloads.append(
            pa.compress(
                deltas_and_counts.view(np.uint8).T.tobytes(), "zstd", asbytes=True
            )
        )
    sizes = np.diff(starts, append=len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "size": sizes,
            "tally": payloads,
        }
    )


def _unpack_counts(size: int, payload: bytes) -> pa.Table:
    byte_planes = np.frombuffer(
        pa.decompress(payload, 16 * size, "zstd"), np.uint8
    ).reshape(16, size)
    deltas, counts = byte_planes.T.copy().view(np.int64).T
    return pa.table({"values": np.cumsum(deltas), "counts": counts})


def _count_contexts(events: DataFrame) -> DataFrame:
    """Return each ``context`` of every order with its ``followers`` (up to 256 next-byte counts) and their ``total``."""

    def build_ngrams(*orders: int) -> DataFrame:
        def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                event, occurrences = (column.to_numpy() for column in batch.columns)
                for order in orders:
                    yield pa.record_batch(
                        {
                            "gram": bit_models.extract_ngrams(event, order),
                            "occurrences": occurrences,
                        }
                    )

        return events.mapInArrow(emit_ngrams, "gram long, occurrences long")

    # The highest-order n-grams are already unique per event, so only the lower orders need aggregating.
    *lower_orders, max_order = bit_models.ORDERS
    ngram_counts = (
        build_ngrams(*lower_orders)
        .groupBy("gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .union(build_ngrams(max_order))
    )
    followers = F.sort_array(
        F.collect_list(F.col("occurrences") * 256 + F.col("gram") % 256)
    ).alias("followers")
    return ngram_counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(
        followers, F.sum("occurrences").alias("total")
    )


def _min_count_for_budget(contexts: DataFrame, budget: int) -> int:
    """Return the smallest power of two such that the contexts with at least that total fit in ``budget`` bytes."""
    required_bytes = F.sum(
        _BYTES_PER_CONTEXT + _BYTES_PER_FOLLOWER * F.size("followers")
    )
    for bit_length, size in sorted(
        contexts.groupBy(F.length(F.bin("total"))).agg(required_bytes).collect(),
        reverse=True,
    ):
        budget -= size
        if budget < 0:
            return 2**bit_length
    return 1


def _join_rare_contexts(
    df: DataFrame,
    output_col: str,
    value: Column,
    iter_events: Callable[
        [pa.Array, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
    get_frequent_counts: Callable[[], ContextCounts],
    rare: DataFrame,
) -> DataFrame:
    """Add ``output_col``, an array of the ``rare`` rows needed by the events in ``value``, or null if there are none.

    ``iter_events`` maps values and their join keys to events and their join keys. Values whose keys
    collide also receive each other's contexts, which does not affect any count.
    """

    def find_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for events, keys in iter_events(batch[0], batch[1].to_numpy()):
                # A suffix is at least as frequent as its full context, so only misses need checking at lower orders.
                for order in reversed(bit_models.ORDERS):
                    contexts, inverse = np.unique(
                        bit_models.extract_ngrams(events, order) >> 8,
                        return_inverse=True,
                    )
                    missing = np.flatnonzero(
                        ~get_frequent_counts().holds(contexts).take(inverse)
                    )
                    events, keys = events[missing], keys[missing]
                    yield pa.record_batch(
                        {"key": keys, "context": contexts[inverse[missing]]}
                    )

    lookups = (
        df.select(value, F.xxhash64(value))
        .toDF("value", "key")
        .mapInArrow(find_missing_contexts, "key long, context long")
    )
    contexts_by_key = (
        lookups.distinct()
        .join(rare, "context")
        .groupBy("key")
        .agg(F.collect_list(F.struct("context", "followers")))
    )
    (join_key,) = temp_column_names(df, "key")
    keyed_df = df.withColumn(join_key, F.xxhash64(value))
    return keyed_df.join(
        prepare_for_skew_join(materialize(contexts_by_key.toDF(join_key, output_col))),
        join_key,
        "left",
    ).drop(join_key)


def _iter_text_events(
    texts: pa.Array, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in slices_by_size(texts, _PIECE_SIZE):
        events, lengths = _extract_events(texts[rows])
        yield events, np.repeat(keys[rows], lengths)


def _iter_single_events(
    events: pa.Array, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield events.to_numpy(), keys


def _collect_joined_counts(lists: pa.ListArray) -> ContextCounts:
    return ContextCounts.of(pa.Table.from_struct_array(lists.flatten()))


def _train_mixer(
    events: DataFrame, counters: ContextCounts, rare: DataFrame | None
) -> Mixer:
    """Train the mixer by hash-partitioning events across learners and combining their results.

    The number of learners depends only on the data, so the result is the same on any cluster.
    """
    n_steps = math.ceil(max(1, events.count()) / _EVENTS_PER_STEP)
    n_learners = math.ceil(n_steps / _STEPS_PER_LEARNER)
    step = F.pmod(F.xxhash64("event"), F.lit(n_steps))
    broadcast_counters = events.sparkSession.sparkContext.broadcast(counters)
    has_rare = rare is not None
    if has_rare:
        events = _join_rare_contexts(
            events,
            "rare",
            F.col("event"),
            _iter_single_events,
            lambda: broadcast_counters.value,
            rare,
        )
    assigned_events = events.withColumns({"learner": step % n_learners, "step": step})

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, step_batches in groupby(
            _iter_groups(batches, "step"), lambda batch: batch["learner"][0].as_py()
        ):
            learner = MixerTrainer()
            for batch in step_batches:
                rare_counts = (
                    [_collect_joined_counts(batch["rare"])] if has_rare else []
                )
                predictions = BitPredictions.look_up(
                    batch["event"].to_numpy(),
                    broadcast_counters.value,
                    *rare_counts,
                    leave_out=True,
                )
                learner.learn(predictions, batch["occurrences"].to_numpy())
            yield learner.summary()

    sorted_events = hash_repartition(assigned_events, "learner").sortWithinPartitions(
        "learner", "step"
    )
    summaries = sum_matrices(sorted_events, train_partition, MixerTrainer.SUMMARY_SHAPE)
    broadcast_counters.unpersist()
    return MixerTrainer.combine(summaries)


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, key):
        starts = find_run_starts(batch[key].to_numpy()).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )
