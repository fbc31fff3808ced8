"""Tests for model scoring, the model registry and model promotion."""

import numpy as np
import pytest

from hourcast.functions.clock import date_hour_columns
from hourcast.models import catalog as catalogs
from hourcast.models import recurrent
from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL
from hourcast.models.linear import LinearModel
from hourcast.operators.features import FeatureTransform
from hourcast.operators.metrics import with_prediction_intervals
from hourcast.operators.series import grid_series, build_holdout_series
from hourcast.operators.shapes import is_scorable, flag_invalid_windows
from hourcast.operators.windows import raw_windows
from hourcast.plans import backtests
from hourcast.plans.promotion import promote_if_better
from hourcast.schema import AREA_COL, WINDOW_KEY
from hourcast.sources.tables import read_requests
from hourcast.spec import DEFAULT_SPEC, EVAL
from hourcast.streaming import scoring
from tests.support.comparing import assert_same_rows
from tests.support.counting import null_lists_sent_to_python
from tests.support.plans import get_query_plan
from tests.support.stopping import stopped_at

LINEAR_MODEL = LinearModel(np.linspace(-1e-7, 0.3, 29))


def test_join_fallback_for_large_embeddings_gives_same_scores(
    spark, awkward, catalog, bundle, monkeypatch
):
    requests = read_requests(spark, awkward.folder).filter(is_scorable(24))
    expected_df = bundle.score(requests)
    monkeypatch.setattr(recurrent, "MAX_SHIPPED_NUMBERS", 8)
    joined_df = Bundle(catalog.load(), bundle.transform).score(requests)
    assert "area_set" in get_query_plan(joined_df) and "area_set" not in get_query_plan(
        expected_df
    )
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize("shipped_numbers", [recurrent.MAX_SHIPPED_NUMBERS, 8])
def test_rows_with_null_arrays_are_kept_with_null_score(
    spark, awkward, catalog, bundle, monkeypatch, shipped_numbers
):
    monkeypatch.setattr(recurrent, "MAX_SHIPPED_NUMBERS", shipped_numbers)
    requests = read_requests(spark, awkward.folder)
    flagged_df = flag_invalid_windows(requests, 24).selectExpr(
        "* EXCEPT (rejection)", "rejection IS NULL AS accepted"
    )
    with null_lists_sent_to_python(requests) as null_count:
        rows = Bundle(catalog.load(), bundle.transform).score(flagged_df).collect()
    assert sorted(row.request_id for row in rows) == sorted(
        row.request_id for row in requests.collect()
    )
    assert {(row.accepted, row.prediction_norm is None) for row in rows} == {
        (True, False),
        (False, True),
    }
    assert null_count.value == 0


@pytest.mark.parametrize("kind", ["recurrent", "linear"])
def test_series_forecast_matches_window_scores(pickups, bundle, kind):
    scorer = bundle if kind == "recurrent" else Bundle(LINEAR_MODEL, bundle.transform)
    series = grid_series(pickups, [AREA_COL], DEFAULT_SPEC, [EVAL])
    forecasts = scorer.forecast(scorer.transform.with_stats(series), 24)
    assert_same_rows(
        forecasts.select(AREA_COL, *date_hour_columns("target_"), "prediction_norm"),
        scorer.score(raw_windows(series, 24)).select(*WINDOW_KEY, "prediction_norm"),
    )


def test_publish_sets_default_and_retains_older_versions(registry, bundle):
    assert registry.publish(Bundle(LINEAR_MODEL, bundle.transform), LIVE_MODEL) == 2
    np.testing.assert_array_equal(
        registry.load(LIVE_MODEL).model.weights, LINEAR_MODEL.weights
    )
    np.testing.assert_array_equal(
        registry.load(LIVE_MODEL, 1).model.weights, bundle.model.weights
    )
    registry.set_default(LIVE_MODEL, 1)
    assert sorted(registry.describe().select("version_id", "is_default").collect()) == [
        (1, True),
        (2, False),
    ]


def test_republishing_version_id_is_noop(registry, bundle):
    registry.publish(bundle, LIVE_MODEL)
    before = registry.describe().toArrow()
    registry.publish(Bundle(LINEAR_MODEL, bundle.transform), LIVE_MODEL, version_id=1)
    assert_same_rows(registry.describe(), before)


@pytest.mark.parametrize("last_file", ["model.json", "index.json"])
def test_interrupted_publish_is_atomic_and_retryable(registry, bundle, last_file):
    with stopped_at(last_file):
        registry.publish(bundle, LIVE_MODEL, version_id=2)
    assert (
        registry.default_version(LIVE_MODEL) == 1 and registry.describe().count() == 1
    )
    registry.publish(bundle, LIVE_MODEL, version_id=2)
    assert registry.default_version(LIVE_MODEL) == 2
    assert registry.describe().select("n_weights", "n_stats").distinct().count() == 1


def test_reserved_id_is_not_assigned_to_another_publisher(registry, bundle):
    reserved_id = registry.reserve_id(LIVE_MODEL)
    assert registry.default_version(LIVE_MODEL) == 1
    assert registry.publish(bundle, LIVE_MODEL) != reserved_id
    registry.publish(Bundle(LINEAR_MODEL, bundle.transform), LIVE_MODEL, reserved_id)
    assert registry.load(LIVE_MODEL).model.name == LINEAR_MODEL.name


def make_constant_model(intercept, stats, window):
    return Bundle(
        LinearModel([intercept, *[0] * (window + 4)]), FeatureTransform(stats, window)
    )


def test_promotion_compares_versions_on_overlapping_hours(pickups, bundle, registry):
    series = build_holdout_series(pickups, [AREA_COL], DEFAULT_SPEC)
    stats = bundle.transform.stats

    def try_promote(candidate, **options):
        return promote_if_better(series, candidate, registry, "gated", **options)

    assert try_promote(make_constant_model(9, stats, 24)) == (
        1,
        None,
        0,
        None,
        None,
        True,
    )
    tie_result = try_promote(make_constant_model(9, stats.filter(f"{AREA_COL} = 8"), 6))
    assert not tie_result.promoted and tie_result.mse == tie_result.default_mse
    assert (
        tie_result.n_forecasts
        == len(series.filter(f"{AREA_COL} = 8").first().slots) - 25
    )
    assert try_promote(make_constant_model(0, stats.limit(0), 24))[2:] == (
        0,
        None,
        None,
        False,
    )
    assert not try_promote(make_constant_model(8, stats, 24), min_gain=0.5).promoted
    assert registry.default_version("gated") == 1

    assert try_promote(
        make_constant_model(0, stats, 6), version_id=20, min_gain=0.5
    ).promoted
    assert registry.load("gated").transform.window == 6
    registry.set_default("gated", 1)
    assert not try_promote(make_constant_model(0, stats, 6), version_id=20).promoted


@pytest.mark.parametrize(
    ("earlier", "ends"), [(99, (93, 107)), (14, (98, 102)), (0, (0, None))]
)
def test_prediction_intervals_at_exact_ranks_and_without_history(spark, earlier, ends):
    forecasts = spark.range(earlier + 1).selectExpr(
        "1 AS key", "id AS slot", "100L AS prediction", "99 - id AS target"
    )
    assert with_prediction_intervals(forecasts, ["key"], earlier, 0.07).select(
        "low", "high"
    ).collect() == [ends]


def test_unknown_model_or_version_raises_lookup_error(registry, catalog):
    for load in (
        lambda: registry.load("Area_demand"),
        lambda: registry.load(LIVE_MODEL, 5),
        lambda: catalog.load("x"),
    ):
        with pytest.raises(LookupError):
            load()


@pytest.mark.parametrize(
    "query", [backtests.compare_model_versions, scoring.stream_score_requests]
)
def test_join_fallback_for_large_catalog_gives_same_scores(
    spark, awkward, monkeypatch, query
):
    expected = query(spark, awkward.folder)
    monkeypatch.setattr(catalogs, "MAX_FETCHED_VERSIONS", 3)
    assert_same_rows(query(spark, awkward.folder), expected)


def test_large_catalog_loads_weights_lazily(catalog, monkeypatch):
    oldest = catalog.history()[0]
    monkeypatch.setattr(catalogs, "MAX_FETCHED_VERSIONS", 3)
    history = catalog.history()
    assert [version.weights for version in history] == [None] * 6
    np.testing.assert_array_equal(catalog.model(history[0]).weights, oldest.weights)
    assert catalog.default_version().version_id == 3
