"""Column expressions for words, shingles and arrays, using only built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant, non-empty array from a single literal instead of one expression per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the length of ``values``."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
    return F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles at each step to avoid quadratic cost on long arrays."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            _powers_of_two(arr), F.transform(arr, lambda _, i: F.get(arr, i)), scan_step
        )

    return eval_once(values, scan)


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search."""
    return F.aggregate(
        F.reverse(_powers_of_two(sorted_values)),
        F.lit(0),
        lambda count, step: F.when(
            F.get(sorted_values, count + step - 1) <= value, count + step
        ).otherwise(count),
    )


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    non_null_text = or_empty(text)
    is_ascii = F.length(non_null_text) == F.octet_length(non_null_text)
    return F.when(is_ascii, F.lower(non_null_text)).otherwise(
        F.translate(non_null_text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Hash each shingle of ``width`` lowercased, space-joined words with XXH64 (seed 42), keeping duplicates.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", *(F.get(words, start + i) for i in range(width)))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    return eval_once(
        F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), 0), hash_shingles
    )
