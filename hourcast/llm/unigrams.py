"""A unigram model over the full vocabulary of a corpus, used as a baseline for stronger language models.

A text is tokenised into ASCII-lowercased words followed by one end-of-text token. The vocabulary grows
with the corpus, so it is kept in a DataFrame. The most frequent words are broadcast up to a fixed byte
budget, so only rare words are shuffled to look up their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import iter_chunks, value_lengths, slices_by_size, tally
from hourcast.llm.columns import or_empty, temp_column_names
from hourcast.runtime import prepare_for_skew_join, materialize, ship_package

SMOOTHING = 0.5
BROADCAST_BYTES = 16 << 20

# Words never contain whitespace, so a space is safe to use as the end-of-text token.
_END_TOKEN = b" "
_BYTES_PER_ENTRY = 12
_PIECE_SIZE = 6 << 20
_MAX_BUFFERED_WORDS = 1 << 19


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercased words. A text with no words yields a single empty string."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all word and end-of-text tokens, and the index of the text each one belongs to."""
    word_lists = split_words(texts)
    words = pc.list_flatten(word_lists).cast(pa.binary())
    non_empty = value_lengths(words) > 0
    tokens = pa.concat_arrays(
        [words.filter(non_empty), pa.repeat(_END_TOKEN, len(texts))]
    )
    return tokens, np.concatenate(
        [
            pc.list_parent_indices(word_lists).to_numpy()[non_empty],
            np.arange(len(texts)),
        ]
    )


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each ``token``, with the total token count and the vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> UnigramModel:
        """Count the tokens in all rows, including duplicate rows. Counts are pre-aggregated before the shuffle."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = iter_chunks((batch[0] for batch in batches), _PIECE_SIZE)
            for table in tally(
                (_tokenize(texts)[0] for texts in chunks), _MAX_BUFFERED_WORDS
            ):
                yield from table.to_batches()

        ship_package(docs.sparkSession)
        partial_counts = docs.select(or_empty(text)).mapInArrow(
            count_tokens, "values binary, counts long"
        )
        counts = materialize(
            partial_counts.groupBy("values").sum("counts").toDF("token", "count")
        )
        total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, total or 0, distinct)

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the text's log10 probability).

        Uses additive smoothing with ``SMOOTHING`` and treats all out-of-vocabulary tokens as one extra word.
        A null or empty text has only the end-of-text token. Identical texts and duplicate rows get the same
        score. Existing columns with the three output names are overwritten.
        """
        digest_col, sums_col = temp_column_names(docs, "digest", "sums")
        keyed_docs = docs.withColumn(digest_col, F.unhex(F.md5(or_empty(text))))
        scores = self._sums_by_text(
            keyed_docs.select(digest_col, or_empty(text)), broadcast_bytes
        ).toDF(digest_col, sums_col)
        sums = F.col(sums_col)
        log_total = math.log10(self.total + SMOOTHING * (self.distinct + 1))
        output_cols = {
            "n_tokens": sums.tokens,
            "n_known": sums.known,
            "base_score": sums.logs - sums.tokens * log_total,
        }
        return (
            keyed_docs.join(prepare_for_skew_join(scores), digest_col)
            .withColumns(output_cols)
            .drop(digest_col, sums_col)
        )

    def _sums_by_text(self, texts: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Aggregate per digest: token count (``tokens``), in-vocabulary count (``known``) and summed log counts (``logs``)."""
        min_frequent_count = self._lowest_count_within(broadcast_bytes)
        count = F.col("count")
        broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
            self.counts.filter(count >= min_frequent_count).toArrow()
        )

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices_by_size(batch[1], _PIECE_SIZE):
                    yield _look_up_frequent_tokens(batch[rows], broadcast_vocab.value)

        partial_scores = texts.mapInArrow(
            look_up_tokens,
            "digest binary, frequent long, logs double, rare array<binary>",
        )
        # Each text's first exploded row holds its frequent-token totals, under a sentinel token that matches no word.
        sentinel_token = F.concat(F.lit(_END_TOKEN), "digest")
        exploded = partial_scores.select(
            "*",
            F.posexplode(F.concat(F.array(sentinel_token), "rare")).alias(
                "at", "token"
            ),
        )
        frequent_totals = (
            F.when(F.col("at") == 0, F.col(name)).alias(name)
            for name in ("frequent", "logs")
        )
        token_rows = exploded.select("digest", "token", *frequent_totals)
        log_counts = F.coalesce(
            "logs", F.log10(F.coalesce(count, F.lit(0)) + SMOOTHING)
        )
        n_copies = F.count("frequent")
        sums = F.struct(
            (F.sum(F.coalesce("frequent", F.lit(1))) / n_copies)
            .cast("long")
            .alias("tokens"),
            ((F.sum("frequent") + F.count(count)) / n_copies)
            .cast("long")
            .alias("known"),
            (F.sum(log_counts) / n_copies).alias("logs"),
        )
        return (
            token_rows.join(
                self.counts.filter(count < min_frequent_count), "token", "left"
            )
            .groupBy("digest")
            .agg(sums)
        )

    def _lowest_count_within(self, budget_bytes: int) -> float:
        """Return the smallest power of two such that tokens with at least that count fit in ``budget_bytes``."""
        size_by_bit_length = self.counts.groupBy(F.length(F.bin("count"))).agg(
            F.sum(F.length("token") + _BYTES_PER_ENTRY)
        )
        for bit_length, size in sorted(size_by_bit_length.collect(), reverse=True):
            budget_bytes -= size
            if budget_bytes < 0:
                return 2**bit_length
        return 1


def _look_up_frequent_tokens(
    batch: pa.RecordBatch, frequent_vocab: pa.Table
) -> pa.RecordBatch:
    tokens, text_indices = _tokenize(batch[1])
    vocab_indices = (
        pc.index_in(tokens, frequent_vocab["token"]).fill_null(-1).to_numpy()
    )
    is_frequent = vocab_indices >= 0
    log_counts = np.append(
        np.log10(frequent_vocab["count"].to_numpy() + SMOOTHING), 0.0
    )
    rare_indices = np.flatnonzero(~is_frequent)
    rare_indices = rare_indices[np.argsort(text_indices[rare_indices], kind="stable")]
    offsets = np.searchsorted(text_indices[rare_indices], np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "digest": batch[0],
            "frequent": np.bincount(text_indices[is_frequent], minlength=len(batch)),
            "logs": np.bincount(text_indices, log_counts[vocab_indices]),
            "rare": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), tokens.take(rare_indices)
            ),
        }
    )
