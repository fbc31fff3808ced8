"""Detect schema anomalies and distribution drift in serving traffic relative to the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.operators.ordering import with_running_totals
from hourcast.operators.shapes import no_nulls_sql
from hourcast.runtime import materialize
from hourcast.schema import AREA_COL, AREA_STEPS_COL, COUNTS_COL, SERVING_FEATURES


def _summarize_feature(name: str, window: int) -> Column:
    """Summarise one request feature as a struct for the anomaly checks. A scalar is treated as a one-element array."""
    values = (
        f"IF({AREA_COL} IS NULL, NULL, array({AREA_COL}))" if name == AREA_COL else name
    )
    finite_values = (
        f"filter({values}, x -> abs(x) < double('inf'))"
        if name == COUNTS_COL
        else values
    )
    has_invalid = (
        f"array_size({finite_values}) < array_size({values})"
        if name == COUNTS_COL
        else f"NOT {no_nulls_sql(values)}"
    )
    areas = (
        f"array_distinct({values})"
        if name in (AREA_COL, AREA_STEPS_COL)
        else "CAST(NULL AS array<bigint>)"
    )
    return F.expr(f"""struct(
            '{name}' AS feature, array_size({values}) AS length, {1 if name == AREA_COL else window} AS declared_length,
            {has_invalid} AS has_invalid, double(array_min({finite_values})) AS least,
            double(array_max({finite_values})) AS greatest, {areas} AS areas)""")


def find_anomalies(
    requests: DataFrame, schema: DataFrame, vocabulary: DataFrame, window: int
) -> DataFrame:
    """Count the distinct ``requests`` that violate an inferred ``schema``, by feature and anomaly type.

    Requests are first aggregated into distinct patterns of feature, areas and check results. Only those
    patterns are joined to the vocabulary, so a high-volume area does not skew the join.
    """
    summaries_df = requests.select(
        "request_id",
        F.inline(
            F.array(*(_summarize_feature(name, window) for name in SERVING_FEATURES))
        ),
    )
    checks = {
        "missing": "length IS NULL",
        "wrong_length": "length != coalesce(fixed_length, declared_length)",
        "invalid_value": "length IS NOT NULL AND has_invalid",
        "below_min": "areas IS NULL AND least < min_value",
        "above_max": "areas IS NULL AND greatest > max_value",
    }
    # The schema has one row per feature, so it is small enough to broadcast.
    patterns_df = materialize(
        summaries_df.join(F.broadcast(schema), "feature", "left")
        .groupBy(
            "feature",
            "areas",
            *(
                F.expr(condition).alias(anomaly)
                for anomaly, condition in checks.items()
            ),
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    checked_df = (
        patterns_df.withColumn(AREA_COL, F.explode_outer("areas"))
        .join(vocabulary.withColumn("known", F.lit(True)), AREA_COL, "left")
        .groupBy(*patterns_df.drop("areas").columns)
        .agg(
            F.bool_or(F.col(AREA_COL).isNotNull() & F.col("known").isNull()).alias(
                "unknown_area"
            )
        )
    )
    is_anomalous = F.col("found")
    n_affected = F.sum(F.when(is_anomalous, F.col("n_requests")))
    return (
        checked_df.unpivot(
            ["feature", "n_requests", "first_request_id"], None, "anomaly", "found"
        )
        .groupBy("feature", "anomaly")
        .agg(
            n_affected.alias("n_requests"),
            (n_affected / F.sum("n_requests")).alias("share"),
            F.min(F.when(is_anomalous, F.col("first_request_id"))).alias(
                "first_request_id"
            ),
        )
        .filter(F.col("n_requests") > 0)
    )


def compute_daily_ks_distances(daily: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute each day's Kolmogorov-Smirnov distance from the baseline and from the previous day.

    ``daily`` has ``date``, ``value`` and its frequency ``n``, and is read several times;
    ``baseline`` has ``value`` and ``n``. The previous day is the nearest earlier date with rows.

    Between two consecutive values of a day, only the baseline CDF can change, so the largest gap is at
    one of the day's values or just below it. Each day therefore looks up the baseline CDF only at its
    own values, which avoids replicating the baseline for every day.
    """
    zero = F.lit(0).cast("long")
    all_values_df = baseline.select("value", "n").unionByName(
        daily.select("value", zero.alias("n"))
    )
    frequencies_df = (
        all_values_df.groupBy("value")
        .agg(F.sum("n").alias("n"))
        .withColumn("source", F.lit("baseline"))
    )
    baseline_cdf_df = with_running_totals(
        frequencies_df, ["source"], ["value"], {"rank": F.col("n")}
    ).select(
        "value",
        F.try_divide("rank_so_far", "rank_total").alias("baseline_at"),
        F.try_divide(F.col("rank_so_far") - F.col("n"), "rank_total").alias(
            "baseline_below"
        ),
    )

    # The collected array stays small, with one element per calendar day.
    next_dates_df = (
        daily.agg(F.sort_array(F.collect_set("date")).alias("dates"))
        .select("dates", F.posexplode("dates").alias("position", "date"))
        .select("date", F.get("dates", F.col("position") + 1).alias("next_date"))
        .filter(F.col("next_date").isNotNull())
    )
    previous_day_df = daily.join(next_dates_df, "date").select(
        F.col("next_date").alias("date"),
        "value",
        zero.alias("n"),
        F.col("n").alias("n_before"),
    )
    paired_df = (
        daily.select("date", "value", "n", zero.alias("n_before"))
        .unionByName(previous_day_df)
        .groupBy("date", "value")
        .agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    )
    cumulative_df = with_running_totals(
        paired_df, ["date"], ["value"], {"day": F.col("n"), "before": F.col("n_before")}
    )

    cdf_at = F.col("day_so_far") / F.col("day_total")
    cdf_below = (F.col("day_so_far") - F.col("n")) / F.col("day_total")
    baseline_gap = F.greatest(
        F.abs(cdf_at - F.col("baseline_at")), F.abs(cdf_below - F.col("baseline_below"))
    )
    return (
        cumulative_df.join(baseline_cdf_df, "value")
        .groupBy("date")
        .agg(
            F.max(baseline_gap).alias("training_distance"),
            F.max(F.abs(cdf_at - F.try_divide("before_so_far", "before_total"))).alias(
                "previous_distance"
            ),
        )
    )
