"""Profiling statistics for window features.

All statistics derive from a *frequency table*: for each ``feature``, array ``length`` and ``value``,
the number ``n`` of matching elements and the number ``n_lists`` of arrays that start with that value.
It is built by a hash aggregation whose key includes the value, so the few features never become
hot keys. The result is small and is enough to compute exact medians and quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from hourcast.functions.clock import CALENDAR_SQL
from hourcast.functions.scaling import is_finite
from hourcast.operators.ordering import with_running_totals
from hourcast.operators.series import explode_series
from hourcast.operators.windows import window_count
from hourcast.runtime import materialize
from hourcast.schema import (
    AREA_COL,
    AREA_STEPS_COL,
    COUNTS_COL,
    FLOAT_FEATURES,
    TARGET_COL,
)


def count_window_values(
    windows: DataFrame, features: Sequence[str], recurring: bool = False
) -> DataFrame:
    """Build the frequency table of stored or incoming windows. A scalar counts as a single-element array.

    ``length`` is null for a missing feature, and ``value`` is null for a non-finite element. Set ``recurring``
    to pre-aggregate identical arrays before exploding them, e.g. calendar features, which repeat in every area.
    """

    def to_array_sql(name: str) -> str:
        is_array = isinstance(windows.schema[name].dataType, ArrayType)
        return f"CAST({name if is_array else f'IF({name} IS NULL, NULL, array({name}))'} AS array<double>)"

    stack_args = ", ".join(
        f"{index}, {to_array_sql(name)}" for index, name in enumerate(features)
    )
    arrays_df = windows.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, numbers)", "1L AS n_lists"
    )
    if recurring:
        arrays_df = arrays_df.groupBy("feature", "numbers").agg(
            F.count("*").alias("n_lists")
        )
    return _map_feature_names(
        count_array_values(
            arrays_df.withColumn("length", F.array_size("numbers").cast("long"))
        ),
        features,
    )


def count_array_values(arrays_df: DataFrame) -> DataFrame:
    """Build the frequency table from rows of ``feature``, array ``numbers``, its ``length`` and its count ``n_lists``."""
    elements = arrays_df.select(
        "feature",
        "length",
        "n_lists",
        F.posexplode_outer("numbers").alias("position", "element"),
    )
    value = F.when(is_finite(F.col("element")), F.col("element")).alias("value")
    return elements.groupBy("feature", "length", value).agg(
        _sum_where(F.col("position").isNotNull(), "n_lists").alias("n"),
        _sum_where(F.coalesce("position", F.lit(0)) == 0, "n_lists").alias("n_lists"),
    )


def count_series_values(
    series: DataFrame, window: int, drop_last: bool, features: Sequence[str]
) -> DataFrame:
    """Build the frequency table, per ``split``, of the raw windows that ``series`` would produce.

    The windows are never built: each step is weighted by the number of windows that contain it. All
    raw features are whole numbers, so ``value`` is an exact integer.
    """
    stored_count = "bigint(float(n))"
    step_weight = (
        f"least(position, n_windows - 1) - greatest(position - {window - 1}, 0) + 1"
    )
    is_window_start = "int(position < n_windows)"
    is_target = f"int(position - {window} BETWEEN 0 AND n_windows - 1)"
    array_exprs = CALENDAR_SQL | {AREA_STEPS_COL: AREA_COL, COUNTS_COL: stored_count}
    feature_exprs = {
        name: f"{window}L, {value}, {step_weight}, {is_window_start}"
        for name, value in array_exprs.items()
    } | {
        AREA_COL: f"1L, {AREA_COL}, {is_window_start}, {is_window_start}",
        TARGET_COL: f"1L, {stored_count}, {is_target}, {is_target}",
    }
    stack_args = ", ".join(
        f"{index}, {feature_exprs[name]}" for index, name in enumerate(features)
    )
    frequencies = (
        explode_series(series.withColumn("n_windows", window_count(window, drop_last)))
        .selectExpr(
            "split",
            f"stack({len(features)}, {stack_args}) AS (feature, length, value, weight, starts)",
        )
        .filter(F.col("weight") > 0)
        .groupBy("split", "feature", "length", "value")
        .agg(F.sum("weight").alias("n"), F.sum("starts").alias("n_lists"))
    )
    return _map_feature_names(frequencies, features)


def _map_feature_names(frequencies: DataFrame, features: Sequence[str]) -> DataFrame:
    """Map feature indices back to names. Aggregation uses indices because they are much cheaper to hash."""
    return frequencies.withColumn("feature", F.get(F.lit(list(features)), "feature"))


def infer_schema(
    frequencies: DataFrame, expected_features: Sequence[str] = ()
) -> DataFrame:
    """Infer each feature's type, presence, lengths and range. ``expected_features`` appear even without data."""
    if expected_features:
        placeholders = frequencies.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(expected_features))).alias("feature"),
            F.lit(0).alias("n"),
            F.lit(0).alias("n_lists"),
        )
        frequencies = frequencies.unionByName(placeholders, allowMissingColumns=True)
    value = F.col("value").cast("double")
    is_present = F.col("length").isNotNull()
    stats_by_length = frequencies.groupBy("feature", "length").agg(
        F.sum("n_lists").alias("n_lists"),
        _sum_where(value.isNotNull(), "n").alias("n_values"),
        _sum_where(value.isNull(), "n").alias("n_invalid"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value * F.col("n")).alias("value_sum"),
    )
    n_missing = _sum_where(~is_present, "n_lists")
    return stats_by_length.groupBy("feature").agg(
        F.when(F.col("feature").isin(*FLOAT_FEATURES), "FLOAT")
        .otherwise("INT")
        .alias("feature_type"),
        (n_missing == 0).alias("required"),
        _sum_where(is_present, "n_lists").alias("n_present"),
        n_missing.alias("n_missing"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.max_by(
            "length", F.when(is_present, F.struct("n_lists", -F.col("length")))
        ).alias("usual_length"),
        F.when(F.min("length") == F.max("length"), F.min("length")).alias(
            "fixed_length"
        ),
        F.sum("n_values").alias("n_values"),
        F.sum("n_invalid").alias("n_invalid"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.try_divide(F.sum("value_sum"), F.sum("n_values")).alias("mean"),
    )


def profile_features(frequencies: DataFrame) -> DataFrame:
    """Extend ``infer_schema`` with the zero count, the population ``std`` and the exact ``median``."""
    value = F.col("value").cast("double")
    weight = F.when(value.isNotNull(), F.col("n")).otherwise(0)
    ranked_df = with_running_totals(
        frequencies,
        ["feature"],
        ["value", "length"],
        {"rank": weight, "sum": value * weight},
    )

    def value_at_rank(rank_sql: str) -> Column:
        return F.min(F.when(F.col("rank_so_far") >= F.expr(rank_sql), value))

    deviation = value - F.try_divide("sum_total", "rank_total")
    distribution_stats = ranked_df.groupBy("feature").agg(
        _sum_where(value == 0, "n").alias("n_zeros"),
        F.sqrt(
            F.try_divide(F.sum(deviation * deviation * weight), F.sum(weight))
        ).alias("std"),
        (
            (
                value_at_rank("(rank_total + 1) div 2")
                + value_at_rank("rank_total div 2 + 1")
            )
            / 2
        ).alias("median"),
    )
    return infer_schema(ranked_df).join(distribution_stats, "feature")


def profile_schemaless_features(arrays_df: DataFrame, n_records: int) -> DataFrame:
    """Run ``profile_features`` per name and ``feature_type`` on the arrays found in ``n_records`` records.

    ``arrays_df`` has the columns that ``count_array_values`` expects, plus ``feature_type``.
    ``BYTES`` features have a length but no numeric values.
    """
    typed_df = arrays_df.withColumn(
        "feature", F.concat_ws(":", "feature_type", "feature")
    )
    # Byte strings are counted as elements with a null value, which would otherwise be reported as invalid.
    is_bytes = F.col("feature").startswith("BYTES:")
    n_elements = F.when(is_bytes, F.col("length") * F.col("n_lists")).otherwise(
        F.col("n")
    )
    type_and_name = F.split("feature", ":", 2)
    return profile_features(
        count_array_values(typed_df).withColumn("n", n_elements)
    ).withColumns(
        {
            "feature": type_and_name[1],
            "feature_type": type_and_name[0],
            "required": F.col("n_present") == n_records,
            "n_missing": n_records - F.col("n_present"),
            "n_values": F.when(is_bytes, F.col("n_invalid")).otherwise(
                F.col("n_values")
            ),
            "n_invalid": F.when(is_bytes, 0).otherwise(F.col("n_invalid")),
        }
    )


def compute_histograms(frequencies: DataFrame, buckets: int = 10) -> DataFrame:
    """Compute equal-width histograms between each feature's min and max. A constant feature has one bucket."""
    value_counts = materialize(_value_counts(frequencies))
    if isinstance(value_counts.schema["value"].dataType, IntegralType):
        bucket_sql = f"({buckets} * (CAST(value AS decimal(20)) - lo)) div (CAST(hi AS decimal(20)) - lo)"
    else:
        bucket_sql = f"floor({buckets} * (value - lo) / (hi - lo))"
    ranges = value_counts.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    bucket = F.expr(f"IF(lo = hi, 0, least({bucket_sql}, {buckets - 1}))")
    all_buckets = F.explode(F.expr(f"sequence(0L, IF(lo = hi, 0, {buckets - 1}))"))
    bucketed_df = (
        value_counts.join(_coalesce_summary(ranges), "feature")
        .withColumn("bucket", bucket)
        .drop("value")
    )
    placeholders = ranges.select("*", all_buckets.alias("bucket"), F.lit(0).alias("n"))
    return (
        bucketed_df.unionByName(placeholders)
        .groupBy("feature", "lo", "hi", "bucket")
        .agg(F.sum("n").alias("n_values"))
        .selectExpr(
            "feature",
            "bucket",
            f"lo + bucket * (double(hi) - lo) / {buckets} AS low",
            f"lo + (bucket + 1) * (double(hi) - lo) / {buckets} AS high",
            "n_values",
        )
    )


def compute_quantile_edges(frequencies: DataFrame, buckets: int = 10) -> DataFrame:
    """Compute the nearest-rank value for each ``quantile`` from 0 to ``buckets``, without interpolation."""
    ranked_df = with_running_totals(
        _value_counts(frequencies), ["feature"], ["value"], {"rank": F.col("n")}
    )
    rank_sql = f"greatest((q * rank_total + {buckets - 1}) div {buckets}, 1)"
    matching_quantiles = F.expr(
        f"filter(sequence(0L, {buckets}L), q -> {rank_sql} BETWEEN rank_so_far - n + 1 AND rank_so_far)"
    )
    return ranked_df.select(
        "feature",
        F.explode(matching_quantiles).alias("quantile"),
        F.col("value").cast("double").alias("edge"),
        F.col("rank_so_far").alias("n_at_or_below"),
    )


def compare_splits(
    frequencies: DataFrame, baseline_split: str, other_split: str
) -> DataFrame:
    """Compare each feature across two splits: means, L-infinity distance, JS divergence and unseen-value share."""
    valid_df = frequencies.filter(F.col("value").isNotNull())
    splits_by_alias = {"a": baseline_split, "b": other_split}
    value_counts = materialize(
        valid_df.groupBy("feature", "value").agg(
            *(
                _sum_where(F.col("split") == split, "n").alias(alias)
                for alias, split in splits_by_alias.items()
            )
        )
    )
    totals = value_counts.groupBy("feature").agg(
        *(F.sum(alias).alias(f"{alias}_total") for alias in splits_by_alias)
    )
    p, q = (F.try_divide(alias, f"{alias}_total") for alias in splits_by_alias)

    def kl_term(probability: Column) -> Column:
        return F.when(
            probability > 0, probability * F.log2(2 * probability / (p + q))
        ).otherwise(0.0)

    return (
        value_counts.join(_coalesce_summary(totals), "feature")
        .filter((F.col("a_total") > 0) & (F.col("b_total") > 0))
        .groupBy("feature")
        .agg(
            *(
                (
                    F.sum(F.col("value").cast("double") * F.col(alias)) / F.sum(alias)
                ).alias(f"{split}_mean")
                for alias, split in splits_by_alias.items()
            ),
            F.max(F.abs(p - q)).alias("linf_distance"),
            F.least(
                F.greatest(F.sum(kl_term(p) + kl_term(q)) / 2, F.lit(0.0)), F.lit(1.0)
            ).alias("js_divergence"),
            (_sum_where(F.col("a") == 0, "b") / F.sum("b")).alias("unseen_share"),
        )
    )


def _value_counts(frequencies: DataFrame) -> DataFrame:
    return (
        frequencies.filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"))
    )


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def _coalesce_summary(summary: DataFrame) -> DataFrame:
    """Broadcast a per-feature summary. It has one row per schema column, so it is small at any data size."""
    return F.broadcast(summary)
