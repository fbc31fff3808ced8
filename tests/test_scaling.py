"""Test the query plan and partitioning properties that keep jobs efficient and safe on a cluster."""

import re
from contextlib import contextmanager
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast import runtime
from hourcast.functions.clock import loaded_before
from hourcast.models import recurrent
from hourcast.models.bundle import Bundle
from hourcast.operators import ordering, profile
from hourcast.operators.cleaning import parse_messages
from hourcast.operators.features import FeatureScaler
from hourcast.operators.series import grid_series, build_holdout_series
from hourcast.operators.shapes import is_scorable, no_nulls_sql
from hourcast.operators.windows import raw_windows
from hourcast.plans import backtests, datasets, evaluation, forecasting, series, serving
from hourcast.schema import AREA_COL, RAW_FEATURES
from hourcast.sources.tables import normalize_pickup_columns, read_requests, read_table
from hourcast.spec import DEFAULT_SPEC, EVAL
from tests.support.comparing import assert_same_rows
from tests.support.plans import get_query_plan


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge the small test data into one partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        series.zero_filled_grid,
        series.sliding_windows,
        series.inference_windows,
        series.corrected_windows,
        series.series_coverage,
    ],
)
def test_series_plans_use_one_pruned_scan_two_shuffles_and_no_python_udfs(
    spark, awkward, query
):
    df = query(spark, awkward.folder)
    operators = get_plan_operators(df)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert not [
        name
        for name in operators
        if re.search("Join|Cartesian|Window|Python|Arrow", name)
    ]
    assert (
        "ReadSchema: struct<pickup_community_area:bigint,trip_start_timestamp:timestamp_ntz>"
        in get_query_plan(df)
    )


@pytest.mark.parametrize(
    "query",
    [
        backtests.compare_model_versions,
        backtests.baseline_backtest,
        backtests.rolling_origin_backtest,
        backtests.route_series_backtest,
        forecasting.recursive_day_ahead_forecast,
        serving.assemble_model_inputs,
    ],
)
def test_backtests_scan_trips_once_with_predicate_pushdown(spark, awkward, query):
    plan = get_query_plan(query(spark, awkward.folder))
    assert plan.count("trips.parquet") == 1
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trip_start_timestamp", plan)
    assert (
        "partial_count" in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    )


def test_out_of_range_date_partitions_are_pruned(spark, pickups, folder):
    trips_df = pickups.selectExpr(
        f"{AREA_COL} AS zone", "event_time AS began", "date(event_time) AS day"
    )
    trips_df.write.parquet(folder, partitionBy="day")
    partitioned_df = normalize_pickup_columns(
        spark.read.parquet(folder), "zone", "began", "day"
    )
    holdout_df = build_holdout_series(partitioned_df, [AREA_COL], DEFAULT_SPEC)
    assert re.search(
        r"PartitionFilters: .*2019-04-01.*2019-04-29", get_query_plan(holdout_df)
    )
    assert_same_rows(
        holdout_df, build_holdout_series(pickups, [AREA_COL], DEFAULT_SPEC)
    )


def test_serving_next_hour_forecast_needs_only_one_lookback_window(
    spark, awkward, pickups, catalog, folder
):
    run_time = DEFAULT_SPEC.end
    bundle = Bundle(
        catalog.load(),
        FeatureScaler(DEFAULT_SPEC).fit(pickups.where(loaded_before(run_time))),
    )
    served_df = forecasting.serve_next_hour_forecast(
        pickups.where("event_time >= '2019-04-29'"), bundle, run_time, folder
    )
    assert_same_rows(served_df, forecasting.next_hour_forecast(spark, awkward.folder))


def test_hot_area_triggers_skew_join_optimization(
    spark, awkward, catalog, bundle, monkeypatch
):
    request_df = read_requests(spark, awkward.folder).where(is_scorable(24)).limit(1)
    skewed_df = request_df.withColumn(
        "request_id", F.explode(F.sequence(F.lit(1), F.lit(4000)))
    ).repartition(8)
    monkeypatch.setattr(recurrent, "MAX_SHIPPED_NUMBERS", 4)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with settings(spark, skew_join_conf):
        scored_df = Bundle(catalog.load(), bundle.transform).score(skewed_df)
        assert len(scored_df.collect()) == 4000
        final_plan = get_query_plan(scored_df).split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"Join\(skew=true\) LeftOuter", final_plan))
        == final_plan.count("LeftOuter")
        > 0
    )


def test_stats_and_embeddings_respect_broadcast_threshold(spark, awkward):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for query in (
            evaluation.evaluate_holdout,
            series.hourly_feature_table,
            serving.apply_saved_transform,
        ):
            assert "Broadcast" not in get_query_plan(query(spark, awkward.folder))


def test_ten_years_of_windows_fit_in_memory_without_codegen(spark):
    steps = "sequence(id, 87599L)"
    decade_df = spark.range(1).selectExpr(
        f"id AS {AREA_COL}", f"{steps} AS slots", f"{steps} AS counts"
    )
    # The SQL lambda takes the array slices out of whole-stage codegen, so Spark buffers the exploded rows.
    deltas_df = raw_windows(decade_df, 24).selectExpr(
        "aggregate(n_trips, 0D, (sum, n) -> sum + target - n) AS rise", "hour"
    )
    assert deltas_df.agg(F.sum("rise"), F.count_distinct("hour")).first() == (
        300 * (87_600 - 25),
        24,
    )


def test_batching_avoids_single_partition_sort(spark, awkward):
    assert "SinglePartition" not in get_query_plan(
        datasets.training_minibatches(spark, awkward.folder)
    )


def test_request_validation_avoids_higher_order_functions(spark, awkward):
    assert "lambda" not in get_query_plan(
        read_requests(spark, awkward.folder).where(is_scorable(24))
    )
    arrays_df = spark.sql(
        "VALUES (array()), (array(2, -1)), (array(-1, NULL)), (array(2, NULL)), (NULL) AS lists(xs)"
    )
    assert arrays_df.where(no_nulls_sql("xs")).collect() == [([],), ([2, -1],)]


def test_messages_are_parsed_once(spark, awkward):
    parsed_df = parse_messages(
        read_table(spark, awkward.folder, "trip_messages")
    ).where("status = 'ok'")
    assert get_query_plan(parsed_df).count("from_json") == 1


def test_running_totals_for_skewed_group_spanning_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "IF(id % 10 = 0, id % 7, -1) AS group", "hash(id) AS position", "id % 5 AS n"
    )
    expected = df.toPandas().sort_values("position")
    per_group = expected.groupby("group").n
    expected = expected.assign(
        n_so_far=per_group.cumsum(), n_total=per_group.transform("sum")
    )
    assert_same_rows(
        ordering.with_running_totals(df, ["group"], ["position"], {"n": F.col("n")}),
        expected,
    )


def test_batching_and_sampling_depend_on_seed_not_partitioning(spark):
    df = spark.range(1000)
    for sampler in (
        lambda source_df, seed: ordering.assign_batches(source_df, ["id"], 2, 64, seed),
        lambda source_df, seed: ordering.sample_rows(source_df, ["id"], 50, seed),
    ):
        expected = sorted(sampler(df, 1).collect())
        with mock.patch.object(ordering, "task_count", return_value=5000):
            assert (
                sorted(sampler(df.repartition(7), 1).collect())
                == expected
                != sorted(sampler(df, 2).collect())
            )


def test_series_value_counts_match_window_value_counts(pickups):
    grid_df = grid_series(pickups, [AREA_COL], DEFAULT_SPEC, [EVAL])
    weighted_df = profile.count_series_values(grid_df, 5, False, RAW_FEATURES).drop(
        "split"
    )
    weighted_df = weighted_df.withColumn("value", F.col("value").cast("double"))
    assert_same_rows(
        profile.count_window_values(raw_windows(grid_df, 5, False), RAW_FEATURES),
        weighted_df,
    )


def test_profile_handles_high_cardinality_and_invalid_values(spark, many_partitions):
    array_sql = "array(sin(id) + 1e6, double('nan'), NULL, cos(id) + 1e6)"
    arrays_df = spark.range(1000).selectExpr(f"IF(id < 4, NULL, {array_sql}) AS xs")
    values = pd.Series(
        [x for row in arrays_df.dropna().collect() for x in (row.xs[0], row.xs[3])]
    )
    value_counts_df = profile.count_window_values(arrays_df, ["xs"])
    actual = profile.profile_features(value_counts_df).first()
    assert (actual.n_missing, actual.n_values, actual.n_invalid) == (4, 1992, 1992)
    assert (actual["median"], actual["std"]) == pytest.approx(
        (values.median(), values.std(ddof=0)), abs=1e-8
    )
    buckets = profile.compute_histograms(value_counts_df).orderBy("bucket").toPandas()
    assert (
        buckets.n_values.tolist()
        == pd.cut(values, 10).value_counts(sort=False).tolist()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(spark)
    spark.conf.get.return_value = "hdfs://shared/scratch/"
    assert runtime.new_scratch_folder(spark, "job").startswith(
        "hdfs://shared/scratch/hourcast/job-"
    )
