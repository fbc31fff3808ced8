"""Telling random strings from ordinary identifiers with two character Markov models.

Each model gives the probability of a character after the one before it. A string's score is the log
of how much likelier the model of random strings finds it. Counting and scoring use built-in functions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.columns import eval_once, array_literal, or_empty

# The characters of keys and identifiers, in classes that stand in for a pair that was rarely seen.
CHARACTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits,
    "+/_-",
)
SAMPLE_DOCUMENTS = 4000
SAMPLE_WORDS = 48

_ALPHABET = "".join(CHARACTER_CLASSES)
_NUM_SYMBOLS = len(_ALPHABET) + 1
_CLASS_SHARE = 0.25
_CLASS_PSEUDO_COUNT = 50


@dataclass(frozen=True)
class RandomnessModel:
    """The natural log of the ratio of both models, for each symbol (column) after each symbol (row)."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Train on every row's ``sample`` string and ``is_random`` label. Rows with a null are skipped.

        Only the counts of symbol pairs are fetched. Unless both labels occur, every string scores 0.
        """
        labelled = samples.dropna(subset=["sample", "is_random"]).filter(
            F.length("sample") > 0
        )
        pairs = labelled.select(
            "is_random", F.explode(_bigram_indices(F.col("sample"))).alias("pair")
        )
        counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS))
        for is_random, pair, count in (
            pairs.groupBy("is_random", "pair").count().collect()
        ):
            counts[int(is_random)].flat[pair] = count
        if not counts.any(axis=(1, 2)).all():
            return cls(np.zeros((_NUM_SYMBOLS, _NUM_SYMBOLS)))
        ordinary, random = map(_transition_probabilities, counts)
        return cls(np.log(random / ordinary).round(3))

    def score(self, value: Column) -> Column:
        """The log-likelihood ratio of a string; above 0 it looks more random than ordinary."""
        table = array_literal(self.log_ratios.ravel(), "double")
        return F.aggregate(
            _bigram_indices(value), F.lit(0.0), lambda total, pair: total + table[pair]
        )


def _bigram_indices(value: Column) -> Column:
    """Each character with its predecessor, as a cell of the table. Symbol 0 is the start or a foreign character."""
    symbol_of = array_literal(
        (_ALPHABET.find(chr(code)) + 1 for code in range(128)), "int"
    )
    symbols = F.transform(
        F.split(value, ""),
        lambda char: F.coalesce(F.get(symbol_of, F.ascii(char)), F.lit(0)),
    )
    return eval_once(
        symbols,
        lambda row: F.transform(
            row,
            lambda symbol, at: F.coalesce(F.get(row, at - 1), F.lit(0)) * _NUM_SYMBOLS
            + symbol,
        ),
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Observed frequencies, blended with those of the character classes so that unseen words stay plausible."""
    class_sizes = np.array([1, *map(len, CHARACTER_CLASSES)])
    members = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    between_classes = members.T @ counts @ members + 1
    between_classes /= between_classes.sum(axis=1, keepdims=True)
    by_class = members @ (between_classes / class_sizes) @ members.T
    smoothed = (counts + _CLASS_PSEUDO_COUNT * by_class) / (
        counts.sum(axis=1, keepdims=True) + _CLASS_PSEUDO_COUNT
    )
    return (1 - _CLASS_SHARE) * smoothed + _CLASS_SHARE * by_class


def build_labelled_samples(
    docs: DataFrame,
    text: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_words: int = SAMPLE_WORDS,
) -> DataFrame:
    """Training rows for a corpus that has no labelled secrets, from about ``sample_documents`` of its texts.

    Ordinary samples are up to ``sample_words`` words, evenly spaced over each of those texts and joined
    in the usual styles of identifiers. Random samples are digests of the texts, in the alphabets in
    which keys are usually issued. Equal samples count once.
    """
    whole = or_empty(text)
    share = min(1.0, sample_documents / max(1, docs.count()))
    chosen = docs.filter(F.shiftrightunsigned(F.xxhash64(whole), 32) < share * 2**32)
    words = F.regexp_extract_all(
        F.lower(whole), F.lit(r"(?<!\S)[a-z]{1,24}(?=[.,;:!?]?(?:\s|$))"), 0
    )

    def labelled(samples: Column, is_random: bool) -> Column:
        return F.transform(
            samples,
            lambda value: F.struct(
                value.alias("sample"), F.lit(is_random).alias("is_random")
            ),
        )

    def evenly_spaced(every: Column) -> Column:
        return F.filter(
            every,
            lambda _, at: at.cast("long") * sample_words % F.size(every) < sample_words,
        )

    ordinary = eval_once(eval_once(words, evenly_spaced), _synthesize_identifiers)
    random = eval_once(F.sha2(whole, 384), _synthesize_keys)
    return chosen.select(
        F.inline(F.concat(labelled(ordinary, False), labelled(random, True)))
    ).distinct()


def _synthesize_identifiers(words: Column) -> Column:
    def styled(word: Column, at: Column) -> Column:
        parts = [word, F.get(words, at + 1), F.get(words, at + 2)]
        number = F.pmod(F.xxhash64(*parts), F.lit(10**8)).cast("string")
        styles = F.array(
            F.concat_ws("", *parts),
            F.concat_ws("", word, *map(F.initcap, parts[1:])),
            F.concat_ws("", *map(F.initcap, parts)),
            F.concat_ws("_", *parts),
            F.upper(F.concat_ws("_", *parts)),
            F.concat_ws("-", *parts, number),
            F.concat_ws("/", *parts),
            F.concat_ws("_", F.concat(word, F.right(number, F.lit(2))), *parts[1:]),
        )
        return styles[at % F.size(styles)]

    return F.transform(words, styled)


def _synthesize_keys(digest: Column) -> Column:
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        F.left(digest, F.lit(64)),
        F.upper(F.right(digest, F.lit(32))),
        base64,
        F.reverse(F.translate(base64, "+/", "-_")),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
