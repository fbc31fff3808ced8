"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch holds every shingle hash that lies in a fixed lower fraction of the hash range. All texts
sample the same hashes, so sketches grow with their texts, merge by union, and estimate how much of
a short text a long one contains, which sketches of a fixed size cannot.

Only built-in functions are used, and sketching needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.columns import shingle_hashes
from hourcast.runtime import prepare_for_skew_join

SHINGLE_WORDS = 5
SKETCH_FRACTION = 1 / 8

_HEX_DIGITS_PER_HASH = 16


def sketch(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """The sorted, distinct shingle hashes of a text that lie in the lowest ``fraction`` of their range."""
    return F.sort_array(
        F.array_distinct(
            downsample_sketch(shingle_hashes(text, shingle_words), fraction)
        )
    )


def downsample_sketch(hashes: Column | str, fraction: float) -> Column:
    """The sketch that the same text has at a smaller ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    highest = int(fraction * 2**63) - 1
    return F.filter(hashes, lambda value: F.shiftrightunsigned(value, 1) <= highest)


def merge(first: Column | str, second: Column | str) -> Column:
    """The sketch of the shingles of two texts together."""
    return F.sort_array(F.array_union(first, second))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has; null if ``part`` is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def resemblance(first: Column | str, second: Column | str) -> Column:
    """The estimated Jaccard similarity of two texts. Two empty sketches are equal, and give 1."""
    share = F.try_divide(
        F.size(F.array_intersect(first, second)), F.size(F.array_union(first, second))
    )
    return F.coalesce(share, F.lit(1.0))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS_PER_HASH, "0")
            ),
            "",
        )
    )


def fingerprint_resemblance(first: Column | str, second: Column | str) -> Column:
    """The ``resemblance`` of two texts, from their stored fingerprints."""
    return resemblance(
        *(
            F.regexp_extract_all(one, F.lit(f".{{{_HEX_DIGITS_PER_HASH}}}"), 0)
            for one in (first, second)
        )
    )


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each text's ``sketch``, and its ``fingerprint``: the same hashes as a string.

    Equal texts get equal fingerprints; null, empty and blank texts get an empty one. A text of a few
    words may have no hash below the threshold. Its fingerprint is then its smallest hash, so that
    unrelated short texts do not look alike. Each row is treated alone, whatever its length, and
    columns with the two new names are replaced.
    """
    smallest = F.slice(F.sort_array(shingle_hashes(text, shingle_words)), 1, 1)
    sketched = docs.withColumn("sketch", sketch(text, fraction, shingle_words))
    shown = F.when(F.size("sketch") > 0, F.col("sketch")).otherwise(smallest)
    return sketched.withColumn("fingerprint", sketch_to_hex(shown))


def containment_in_collection(
    docs: DataFrame, collection: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """For each ``key`` of ``docs``, the ``containment`` of its sketch in the merged sketch of ``collection``.

    Both tables need a ``sketch`` made with the same parameters. The merged sketch stays a table of
    hashes, so the collection may have any size. Rows with one key, or with none, are pooled.
    """
    merged = (
        collection.select(F.explode("sketch").alias("hash"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    hashes = docs.select(
        F.col(key).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    return (
        hashes.join(prepare_for_skew_join(merged), "hash", "left")
        .groupBy(F.col("key").alias(key))
        .agg(F.try_divide(F.count("found"), F.count("hash")).alias("containment"))
    )
