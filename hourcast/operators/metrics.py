"""Forecast error metrics, in trips and in normalised units. Squared errors use double precision."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.scaling import is_finite
from hourcast.runtime import materialize

# Maps each reported metric to the (actual, forecast) columns that it compares.
METRICS = {
    "mse-norm": ("target_norm", "prediction_norm"),
    "mse": ("target", "prediction"),
}
METRIC_FORMAT = "RAW"


def error(actual_col: str = "target", forecast_col: str = "prediction") -> Column:
    """Return the signed error, which is positive when the forecast is too high."""
    return F.col(forecast_col).cast("double") - F.col(actual_col)


def squared_error(
    actual_col: str = "target", forecast_col: str = "prediction"
) -> Column:
    """Return the squared forecast error."""
    signed_error = error(actual_col, forecast_col)
    return signed_error * signed_error


def summarize_errors(forecasts: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute ``n_forecasts``, ``mse`` and ``mse_norm`` for each group."""
    return forecasts.groupBy(*group_cols).agg(
        F.count("*").alias("n_forecasts"),
        F.avg(squared_error(*METRICS["mse"])).alias("mse"),
        F.avg(squared_error(*METRICS["mse-norm"])).alias("mse_norm"),
    )


def summarize_loss(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's normalised loss, plus its mean prediction and mean target to show bias."""
    return forecasts.groupBy(*group_cols).agg(
        F.count("*").alias("n_windows"),
        F.avg(squared_error(*METRICS["mse-norm"])).alias("mse_norm"),
        F.avg("prediction_norm").alias("mean_prediction"),
        F.avg("target_norm").alias("mean_target"),
    )


def compute_metrics(forecasts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and metric. Each metric skips only rows where its own inputs are null or non-finite."""

    def build_metric_struct(name: str, actual_col: str, forecast_col: str) -> Column:
        is_valid = is_finite(F.col(actual_col)) & is_finite(F.col(forecast_col))
        return F.struct(
            F.lit(name).alias("name"),
            F.avg(F.when(is_valid, squared_error(actual_col, forecast_col))).alias(
                "number_value"
            ),
            F.lit(METRIC_FORMAT).alias("format"),
            F.count_if(is_valid).alias("n_used"),
            F.count_if(~is_valid).alias("n_skipped"),
        )

    metrics = F.array(
        *(build_metric_struct(name, *columns) for name, columns in METRICS.items())
    ).alias("metrics")
    return (
        forecasts.groupBy(*group_cols)
        .agg(metrics)
        .select(*group_cols, F.inline("metrics"))
    )


def compute_sliced_errors(
    scored_df: DataFrame, slices: Mapping[str, Column]
) -> DataFrame:
    """Compute normalised error metrics for each value of each named slice, in a single aggregation."""
    stack_args = [
        column
        for name, value in slices.items()
        for column in (F.lit(name), value.cast("long"))
    ]
    unpivoted_df = scored_df.select(
        F.stack(F.lit(len(slices)), *stack_args).alias("slice_name", "slice_value"),
        error(*METRICS["mse-norm"]).alias("error"),
    )
    return unpivoted_df.groupBy("slice_name", "slice_value").agg(
        F.count("*").alias("n_examples"),
        F.avg(F.col("error") * F.col("error")).alias("mse_norm"),
        F.avg(F.abs("error")).alias("mae_norm"),
        F.avg("error").alias("bias_norm"),
    )


def get_top_error_areas(forecasts: DataFrame, top: int) -> DataFrame:
    """Return each run's ``top`` areas by sum of squared errors, with their error share and worst hour.

    The rank filter lets each task keep only its local top N before the shuffle. Run totals use
    an aggregation, because a window function would move all of a run's areas into one task.
    """
    area_errors = materialize(
        forecasts.groupBy("run_id", "community_area").agg(
            F.count("*").alias("n_forecasts"),
            F.sum(squared_error()).alias("squares"),
            F.avg(error()).alias("bias"),
            F.min(F.struct((-F.abs(error())).alias("rank"), "date", "hour")).alias(
                "worst"
            ),
        )
    )
    run_totals = area_errors.groupBy("run_id").agg(
        F.sum("squares").alias("run_squares")
    )
    rank = F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.desc("squares"), "community_area")
    )
    top_areas = area_errors.withColumn("place", rank).filter(F.col("place") <= top)
    return top_areas.join(run_totals, "run_id").select(
        "run_id",
        "community_area",
        F.col("place").cast("long"),
        "n_forecasts",
        (F.col("squares") / F.col("n_forecasts")).alias("mse"),
        "bias",
        F.try_divide("squares", "run_squares").alias("error_share"),
        F.col("worst.date").alias("worst_date"),
        F.col("worst.hour").alias("worst_hour"),
    )


def with_prediction_intervals(
    forecasts: DataFrame, keys: Sequence[str], first_slot: int, coverage: float
) -> DataFrame:
    """Return forecasts from ``first_slot`` on, with ``low`` and ``high`` bounds calibrated on each key's earlier errors.

    Given n earlier absolute errors, the margin is the error at rank ceil((n + 1) * coverage) (split
    conformal prediction: Lei et al. 2018). If there are too few, ``low`` is 0 and ``high`` is null.
    Each key has one row per hour regardless of its traffic, which bounds the collected arrays.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, got {coverage}")
    is_calibration = F.col("slot") < first_slot
    prediction = F.col("prediction")
    grouped_df = forecasts.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.when(is_calibration, F.abs(prediction - F.col("target"))))
        ).alias("misses"),
        F.collect_list(
            F.when(~is_calibration, F.struct("slot", "target", "prediction"))
        ).alias("issued"),
    )
    # Use decimal arithmetic so that floating-point error cannot push an integer product up to the next rank.
    rank = F.ceil((F.size("misses") + 1) * F.lit(Decimal(str(coverage)))).cast("int")
    with_margin_df = grouped_df.withColumn(
        "margin", F.try_element_at("misses", rank)
    ).select(*keys, "margin", F.inline("issued"))
    low, high = (
        F.greatest(prediction + sign * F.col("margin"), F.lit(0)) for sign in (-1, 1)
    )
    return with_margin_df.withColumns(
        {"low": low, "high": F.when(F.col("margin").isNotNull(), high)}
    ).drop("margin")


def build_chart_series(
    forecasts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each area's actual and forecast counts into aligned arrays in time order.

    ``forecasts`` has at most one row per group, area and hour, which bounds the array size. Points
    are collected as structs so that null forecasts are preserved and the arrays stay aligned.
    """
    points = F.sort_array(
        F.collect_list(F.struct("date", "hour", "target", "prediction"))
    ).alias("points")
    return (
        forecasts.groupBy(*group_cols, "community_area")
        .agg(F.count("*").alias("n_points"), points)
        .withColumns(
            {
                f"{name}s": F.col(f"points.{name}")
                for name in ("date", "hour", "target", "prediction")
            }
        )
        .drop("points")
    )
