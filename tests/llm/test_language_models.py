import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hourcast.llm import bit_models
from hourcast.llm.bit_models import MixerTrainer, BitPredictions
from hourcast.llm.context_mixing import ContextMixingModel
from hourcast.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    assert_input_rows_preserved,
    documents,
    prose,
    has_shuffle,
    tokenize_words,
)
from tests.support.stopping import fail_first_task_attempt

TRAINING_TEXTS = [prose(seed, 200) for seed in range(300)]
HELD_OUT_TEXTS = [prose(seed, 200) for seed in range(300, 320)]
# In bits per byte: a word generated by ``prose`` has 10.1 bits of entropy and averages 5.54 bytes.
PROSE_ENTROPY = 10.1 / 5.54


def coded(text):
    return (" ".join(tokenize_words(text)) + "\n").encode()


def encode_byte_ngrams(text):
    data = coded(text)
    return np.array(
        [int.from_bytes(data[max(0, i - 6) : i + 1], "big") for i in range(len(data))]
    )


def get_bit_contexts(ngram):
    """Yield a (context, bit) pair for each model order and each bit of the n-gram's last byte."""
    for order in bit_models.ORDERS:
        for bit_index in range(8):
            yield (
                order,
                bit_index,
                ngram % 256 ** (order + 1) >> (8 - bit_index),
            ), ngram >> (7 - bit_index) & 1


def bits_per_byte(model, texts, **options):
    bits, lengths = model.code_lengths(pa.array(texts), **options)
    return bits.sum() / lengths.sum()


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(documents(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 1 << 24])
def test_unigram_scores_match_reference_for_any_broadcast_limit(
    odd_docs, broadcast_bytes
):
    train_df = odd_docs.filter("doc_id IS NULL OR doc_id % 2 = 0")
    counts = Counter(
        token
        for row in train_df.collect()
        for token in [*tokenize_words(row.text), None]
    )
    unigram_model = UnigramModel.fit(train_df)
    assert (unigram_model.total, unigram_model.distinct) == (
        counts.total(),
        len(counts),
    )
    rows = unigram_model.score(odd_docs, broadcast_bytes=broadcast_bytes).collect()
    assert_input_rows_preserved(rows, odd_docs, "n_tokens", "n_known", "base_score")
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        token_counts = [counts[token] for token in [*tokenize_words(row.text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )


def test_counts_every_training_bit(spark):
    texts = [*TRAINING_TEXTS[:5], TRAINING_TEXTS[0], None, "É\x00 x" * 9]
    expected_counts = Counter(
        context_bit
        for text in texts
        for ngram in encode_byte_ngrams(text).tolist()
        for context_bit in get_bit_contexts(ngram)
    )
    counters = ContextMixingModel.fit(documents(spark, texts)).counters
    assert 8 * (counters.followers >> 8).sum() == expected_counts.total()
    ngrams = np.concatenate(
        [encode_byte_ngrams(text) for text in [*texts, HELD_OUT_TEXTS[0]]]
    )
    contexts = [
        context for ngram in ngrams.tolist() for context, _ in get_bit_contexts(ngram)
    ]
    expected_logits = [
        math.log(
            (expected_counts[context, 1] + 0.4) / (expected_counts[context, 0] + 0.4)
        )
        for context in contexts
    ]
    actual_logits = BitPredictions.look_up(ngrams, counters).stretches[:-1]
    np.testing.assert_allclose(
        actual_logits.transpose(1, 0, 2).ravel(), expected_logits, atol=2e-6
    )


def test_unseen_context_does_not_collide_with_known_contexts(model):
    # The training texts are ASCII, so any context ending in a non-ASCII byte is unseen.
    ngrams = np.random.default_rng(0).integers(0, 1 << 56, 5000) | 0x8000
    predictions = BitPredictions.look_up(ngrams, model.counters)
    assert not predictions.stretches[:-1].any()
    assert not (predictions.gates % 16).any()


@pytest.mark.parametrize("broadcast_bytes", [0, 50_000])
def test_context_mixing_scores_are_independent_of_broadcast_limit(
    spark, odd_docs, no_docs, model, broadcast_bytes
):
    split_model = ContextMixingModel.fit(
        documents(spark, TRAINING_TEXTS), broadcast_bytes=broadcast_bytes
    )
    assert (
        sum(array.nbytes for array in vars(split_model.counters).values())
        <= broadcast_bytes + 12
    )
    assert len(split_model.counters.contexts) + split_model.rare.count() == len(
        model.counters.contexts
    )
    np.testing.assert_allclose(
        split_model.mixer.weights, model.mixer.weights, atol=1e-6
    )
    rows = split_model.score(odd_docs).collect()
    assert_input_rows_preserved(rows, odd_docs, "score", "bits_per_byte")
    bits, _ = model.code_lengths(pa.array([row.text or "" for row in rows]))
    assert [row.score for row in rows] == pytest.approx(-bits * math.log10(2))
    assert split_model.score(no_docs).collect() == []
    with pytest.raises(ValueError, match="part of this model is a table"):
        split_model.code_lengths(pa.array(HELD_OUT_TEXTS))


@pytest.mark.parametrize("part_size", [512, 1 << 20])
def test_scores_match_bitwise_reference_coder(model, monkeypatch, part_size):
    monkeypatch.setattr("hourcast.llm.context_mixing._PIECE_SIZE", part_size)
    texts = [HELD_OUT_TEXTS[0], "", "Zq9#" * 200]
    for text, bits in zip(texts, model.code_lengths(pa.array(texts))[0]):
        weights = np.array([0.5, 0.5, 0.0])
        gradient = np.zeros(3)
        expected = 0.0
        for i, byte_inputs in enumerate(
            model.mixer.agreements(
                BitPredictions.look_up(encode_byte_ngrams(text), model.counters)
            )
        ):
            if i % 256 == 0:
                weights = weights + np.clip(1e-4 * gradient, -0.1, 0.1)
                gradient = np.zeros(3)
            for bit_inputs in byte_inputs.T:
                probability = bit_models.squash(weights @ bit_inputs)
                expected -= math.log2(probability)
                gradient += (1 - probability) * bit_inputs
        assert bits == pytest.approx(expected, rel=1e-3)


def test_rare_ngrams_do_not_evict_frequent_ngrams_from_cache(model):
    # Random text in which almost every n-gram occurs only once.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=300_000))
    fresh_model = ContextMixingModel(model.counters, model.mixer)

    def score_and_count_misses(texts):
        with mock.patch.object(
            BitPredictions, "look_up", wraps=BitPredictions.look_up
        ) as lookup_spy:
            bits, _ = fresh_model.code_lengths(pa.array(texts))
        return bits.tolist(), sum(
            len(call.args[0]) for call in lookup_spy.call_args_list
        )

    (cold_bits, cold_misses), (warm_bits, warm_misses), _, after_noise = map(
        score_and_count_misses,
        (HELD_OUT_TEXTS, HELD_OUT_TEXTS, [noise], HELD_OUT_TEXTS),
    )
    assert warm_bits == cold_bits and warm_misses < cold_misses / 20
    assert after_noise == (cold_bits, warm_misses)


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"", b"e th", b" karvi", b"\xff\xfe"):
        ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
        bit_probabilities = bit_models.squash(
            model.mixer.agreements(BitPredictions.look_up(ngrams, model.counters))
        )
        np.testing.assert_allclose(
            bit_probabilities.prod(axis=2).sum(axis=0), 1, atol=1e-4
        )


def test_predicts_held_out_text_but_not_noise(model):
    rng = random.Random(0)
    shuffled_texts = ["".join(rng.sample(text, len(text))) for text in HELD_OUT_TEXTS]
    assert bits_per_byte(model, HELD_OUT_TEXTS) == pytest.approx(
        PROSE_ENTROPY, rel=0.04
    )
    assert bits_per_byte(model, shuffled_texts) > 2 * PROSE_ENTROPY


def test_predicts_word_from_previous_word(spark):
    # The words share a suffix, so predicting the next one requires a context that extends well into the previous word.
    words = ["bing", "ding", "king", "ring"]
    forward_text = " ".join(words * 20)
    reversed_text = " ".join(words[::-1] * 20)
    cyclic_model = ContextMixingModel.fit(documents(spark, [forward_text] * 20))
    assert (
        bits_per_byte(cyclic_model, [reversed_text])
        > bits_per_byte(cyclic_model, [forward_text]) + 0.3
    )


def test_mixer_training_and_online_learning_each_reduce_bits_per_byte(model):
    untrained_mixer_model = ContextMixingModel(
        model.counters, MixerTrainer.combine(np.zeros(MixerTrainer.SUMMARY_SHAPE))
    )
    assert bits_per_byte(model, HELD_OUT_TEXTS, learning_rate=0) < bits_per_byte(
        untrained_mixer_model, HELD_OUT_TEXTS, learning_rate=0
    )
    out_of_domain_texts = [prose(0, 3000)[::-1]]
    assert (
        bits_per_byte(model, out_of_domain_texts)
        < bits_per_byte(model, out_of_domain_texts, learning_rate=0) - 1
    )


def test_fit_is_independent_of_partitioning_and_task_retries(spark, model):
    refitted_model = ContextMixingModel.fit(
        fail_first_task_attempt(documents(spark, TRAINING_TEXTS).repartition(5))
    )
    np.testing.assert_equal(vars(refitted_model.counters), vars(model.counters))
    np.testing.assert_allclose(
        refitted_model.mixer.weights, model.mixer.weights, atol=1e-6
    )


def test_edge_case_rows_score_the_same_in_batch_and_individually(odd_docs, model):
    scored_df = model.score(odd_docs)
    rows = scored_df.collect()
    assert_input_rows_preserved(rows, odd_docs, "score", "bits_per_byte")
    for row in rows:
        (bits,), _ = model.code_lengths(pa.array([row.text or ""]))
        assert row.score == pytest.approx(-bits * math.log10(2)) and row.score < 0
        assert row.bits_per_byte == pytest.approx(bits / len(coded(row.text)))
    assert not has_shuffle(scored_df)


def test_models_handle_empty_training_data(spark, no_docs):
    mixing_model = ContextMixingModel.fit(no_docs)
    unigram_model = UnigramModel.fit(no_docs)
    assert unigram_model.score(mixing_model.score(no_docs)).collect() == []
    row = unigram_model.score(
        mixing_model.score(documents(spark, ["any text"]))
    ).first()
    assert (
        row.n_tokens,
        row.n_known,
        row.base_score,
        row.bits_per_byte,
    ) == pytest.approx((3, 0, 0, 8), abs=1e-3)
