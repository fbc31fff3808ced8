"""Compare queries that have no SQL equivalent with brute-force, single-machine reference implementations."""

import math
from collections import defaultdict
from datetime import datetime
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from hourcast.inspection import modelling
from hourcast.models import network
from hourcast.models.catalog import ModelCatalog
from hourcast.plans import (
    anomalies,
    backtests,
    datasets,
    evaluation,
    examples,
    forecasting,
    promotion,
    serving,
    training,
)
from hourcast.streaming import closing, scoring
from tests.support import brute_force as bf
from tests.support import records
from tests.support.brute_force import DAY, END, HOUR, SPLIT, START
from tests.support.comparing import assert_same_rows

WINDOW_KEY = ["community_area_code", "target_date", "target_hour"]


@pytest.fixture(scope="session")
def world(tables):
    return bf.ReferenceDataset(tables)


@pytest.fixture
def run(spark, tables):
    return lambda query, **options: query(spark, tables.folder, **options)


def test_batch_forecast(run, world):
    expected = world.holdout_forecasts(world.live)
    assert expected
    assert_same_rows(run(forecasting.batch_forecast), expected)


def test_pooled_errors_and_denormalisation(run, world):
    forecasts = world.holdout_forecasts(world.live)
    errors = pd.DataFrame([bf.errors(forecasts)])
    assert_same_rows(run(modelling.mse), errors[["n_forecasts", "mse"]])
    assert_same_rows(run(modelling.mse_norm), errors[["n_forecasts", "mse_norm"]])
    columns = ["community_area", "date", "hour", "prediction_norm", "prediction"]
    assert_same_rows(
        run(modelling.denormalize).select(*columns), pd.DataFrame(forecasts)[columns]
    )


def test_gap_filled_forecast(run, world):
    expected = [
        row
        for area, stats in world.stats.items()
        for row in bf.forecast_rows(
            world.live,
            area,
            bf.zero_filled_series(world.counts[area], SPLIT - DAY, END),
            *stats,
        )
    ]
    assert len(expected) == 240 * len(world.stats)
    assert_same_rows(run(forecasting.gap_filled_forecast), expected)


def test_demand_anomalies(run, world):
    def residual(row):
        return row["target_norm"] - row["prediction_norm"]

    expected = []
    for area, stats in world.stats.items():
        rows = bf.forecast_rows(
            world.live,
            area,
            bf.zero_filled_series(world.counts[area], SPLIT - DAY, END),
            *stats,
        )
        for sign, episode in groupby(
            rows, lambda row: int(residual(row) > 0.6) - int(residual(row) < -0.6)
        ):
            if sign and (hours := list(episode)):
                start = {
                    "community_area": area,
                    "start_date": hours[0]["date"],
                    "start_hour": hours[0]["hour"],
                }
                totals = {
                    "kind": "surge" if sign > 0 else "drop",
                    "n_hours": len(hours),
                    "actual_trips": sum(row["target"] for row in hours),
                    "predicted_trips": sum(row["prediction"] for row in hours),
                    "peak_score": max(map(residual, hours), key=abs),
                }
                expected.append(start | totals)
    assert max(row["n_hours"] for row in expected) > 1
    assert_same_rows(run(anomalies.detect_demand_anomalies, threshold=0.6), expected)


def test_recurrent_model_backtest(spark, run, world):
    errors = bf.errors(world.holdout_forecasts(world.live))
    metrics_df = run(
        modelling.backtest,
        forecaster=ModelCatalog.read(spark, world.tables.folder).load(),
    )
    assert dict(metrics_df.collect()) == pytest.approx(
        {"mse": errors["mse"], "mse-norm": errors["mse_norm"]}
    )


def test_next_hour_forecast(run, world):
    counts = world.count(f"loaded_at < '{END}'")
    expected = []
    for area, (mean, std) in bf.fit(counts).items():
        times, trip_counts = zip(*bf.zero_filled_series(counts[area], END - DAY, END))
        prediction_norm = world.live.score(
            times, (np.array(trip_counts) - mean) / std, area
        )
        base_row = {
            "community_area": area,
            "date": END.date(),
            "hour": 0,
            "recent_trips": sum(trip_counts),
        }
        expected.append(
            base_row
            | {
                "prediction_norm": prediction_norm,
                "prediction": round(std * prediction_norm + mean),
            }
        )
    assert_same_rows(run(forecasting.next_hour_forecast), expected)


def day_ahead_forecasts(reference, origin):
    for area, (mean, std) in reference.stats.items():
        times, trip_counts = zip(
            *bf.zero_filled_series(reference.counts[area], origin - DAY, origin + DAY)
        )
        values = [(n - mean) / std for n in trip_counts[:24]]
        for step in range(24):
            values.append(
                reference.live.score(times[step : step + 24], values[-24:], area)
            )
            forecast = {
                "prediction_norm": values[-1],
                "prediction": round(std * values[-1] + mean),
            }
            yield {
                "community_area": area,
                "horizon": step + 1,
                **forecast,
                "target": trip_counts[24 + step],
            }


def test_recursive_day_ahead_forecast(run, world):
    assert_same_rows(
        run(forecasting.recursive_day_ahead_forecast),
        list(day_ahead_forecasts(world, SPLIT)),
    )


def test_horizon_backtest(run, world):
    by_horizon = defaultdict(list)
    for day in range(10):
        for row in day_ahead_forecasts(world, SPLIT + day * DAY):
            mean, std = world.stats[row["community_area"]]
            by_horizon[row["horizon"]].append(
                row | {"target_norm": (row["target"] - mean) / std}
            )
    expected = [
        {"horizon": horizon, **bf.errors(rows)} for horizon, rows in by_horizon.items()
    ]
    assert_same_rows(run(backtests.horizon_backtest), expected)


def test_forecast_intervals(run, world):
    expected = []
    for area, stats in world.stats.items():
        rows = bf.forecast_rows(
            world.live,
            area,
            bf.zero_filled_series(world.counts[area], SPLIT - DAY, END),
            *stats,
        )
        # Conformal quantile: the 109th smallest of 120 calibration errors, since ceil(0.9 * 121) = 109.
        margin = sorted(abs(row["prediction"] - row["target"]) for row in rows[:120])[
            108
        ]
        for row in rows[120:]:
            bounds = {
                "low": max(row["prediction"] - margin, 0),
                "high": max(row["prediction"] + margin, 0),
            }
            expected.append(
                {
                    name: value
                    for name, value in row.items()
                    if not name.endswith("_norm")
                }
                | bounds
            )
    actual = run(forecasting.forecast_intervals).toPandas()
    assert_same_rows(actual, expected)
    assert actual.target.between(actual.low, actual.high).mean() >= 0.85


def test_compare_model_versions(run, world):
    rows = [
        {"version_id": version.id, **bf.errors(world.holdout_forecasts(version))}
        for version in world.versions
    ]
    rows.sort(key=lambda row: (row["mse_norm"], row["version_id"]))
    expected = [
        row | {"place": rank, "is_live": row["version_id"] == world.live.id}
        for rank, row in enumerate(rows, 1)
    ]
    assert_same_rows(run(backtests.compare_model_versions), expected)


def test_promote_better_version(run, world):
    champion, expected = world.live, []
    for version in world.versions:
        if version not in world.live_history:
            errors, baseline = (
                bf.errors(world.holdout_forecasts(model))
                for model in (version, champion)
            )
            base_row = {
                "version_id": version.id,
                "default_version_id": champion.id,
                "n_forecasts": errors["n_forecasts"],
            }
            expected.append(
                base_row
                | {
                    "mse": errors["mse"],
                    "default_mse": baseline["mse"],
                    "promoted": errors["mse"] < baseline["mse"],
                }
            )
            champion = version if expected[-1]["promoted"] else champion
    assert_same_rows(run(promotion.promote_better_version), expected)


def test_window_size_sweep(run, world):
    expected = [
        {"window_size": size, **bf.errors(world.holdout_forecasts(world.live, size))}
        for size in (6, 12, 24)
    ]
    assert_same_rows(run(backtests.window_size_sweep), expected)


def test_rolling_origin_backtest(run, world):
    expected = []
    for origin in (datetime(2019, 4, day) for day in (7, 14, 21)):
        for version in [
            version for version in world.live_history if version.created_at < origin
        ][-1:]:
            for area, stats in bf.fit(world.counts, START, origin).items():
                series = bf.observed_series(
                    world.counts[area], origin, origin + 10 * DAY
                )[:-1]
                if rows := bf.forecast_rows(version, area, series, *stats):
                    fold = {
                        "origin": origin.date(),
                        "community_area": area,
                        "version_id": version.id,
                    }
                    expected.append(fold | bf.errors(rows))
    assert_same_rows(run(backtests.rolling_origin_backtest), expected)


def test_evaluate_holdout(run, world):
    scores = world.grid_forecasts.assign(
        square=lambda df: (df.prediction_norm - df.target_norm) ** 2
    )
    expected = scores.groupby("split", as_index=False).agg(
        n_windows=("square", "size"),
        mse_norm=("square", "mean"),
        mean_prediction=("prediction_norm", "mean"),
        mean_target=("target_norm", "mean"),
    )
    assert_same_rows(run(evaluation.evaluate_holdout), expected)


def test_gru_forward_on_holdout_grid(run, world):
    expected = world.grid_forecasts.query("split == 'eval'")[
        [*WINDOW_KEY, "prediction_norm"]
    ]
    assert_same_rows(run(modelling.gru_forward), expected)


def test_sampled_holdout_scores(run, world):
    holdout = world.grid_forecasts.query("split == 'eval'")
    sample = run(evaluation.sampled_holdout_scores).toPandas()
    assert len(sample.drop_duplicates(WINDOW_KEY)) == min(2560, len(holdout))
    assert_same_rows(sample, sample[WINDOW_KEY].merge(holdout)[sample.columns])
    sample_losses, holdout_losses = (
        (df.prediction_norm - df.target_norm) ** 2 for df in (sample, holdout)
    )
    assert abs(
        sample_losses.mean() - holdout_losses.mean()
    ) <= 5 * holdout_losses.std() / math.sqrt(len(sample))


def test_score_requests(run, world):
    expected = [
        {
            "request_id": request["request_id"],
            "status": "ok" if (is_valid := bf.is_scorable(request)) else "rejected",
            "prediction_norm": (
                world.score_raw(world.live, request) if is_valid else None
            ),
        }
        for request in world.requests
    ]
    assert_same_rows(run(serving.score_requests), expected)


def test_stream_score_requests(run, world):
    expected = []
    for request in world.requests:
        version = [
            None,
            *(v for v in world.live_history if v.created_at <= request["requested_at"]),
        ][-1]
        status = (
            "rejected"
            if not bf.is_scorable(request)
            else "ok" if version else "no_model"
        )
        prediction_norm = world.score_raw(version, request) if status == "ok" else None
        outcome = {
            "version_id": version and version.id,
            "status": status,
            "prediction_norm": prediction_norm,
        }
        expected.append({"request_id": request["request_id"], **outcome})
    assert_same_rows(run(scoring.stream_score_requests), expected)


def test_stream_match_actuals(run, world):
    expected = []
    for request in world.requests:
        area = request["community_area_code"]
        hour = request["requested_at"].replace(minute=0, second=0, microsecond=0)
        if bf.is_scorable(request) and area in world.stats:
            mean, std = world.stats[area]
            forecast = round(std * world.score_raw(world.live, request) + mean)
            actual = world.counts[area].get(hour, 0)
            key = {
                "request_id": request["request_id"],
                "community_area": area,
                "date": hour.date(),
                "hour": hour.hour,
            }
            expected.append(
                key
                | {"prediction": forecast, "actual": actual, "error": forecast - actual}
            )
    assert_same_rows(run(scoring.stream_match_actuals), expected)


def test_stream_next_hour_forecast(run, world):
    on_time_counts = world.count("loaded_at < t + INTERVAL 3 HOUR")
    expected = []
    for area, stats in world.stats.items():
        series = bf.observed_series(on_time_counts.get(area, {}))
        forecasts = bf.forecast_rows(world.live, area, [*series, (END, 0)], *stats)
        for (closed_hour, _), row in zip(series[23:], forecasts):
            key = {
                "community_area": area,
                "date": (closed_hour + HOUR).date(),
                "hour": (closed_hour + HOUR).hour,
            }
            expected.append(
                key | {name: row[name] for name in ("prediction_norm", "prediction")}
            )
    assert_same_rows(run(closing.stream_next_hour_forecast), expected)


def test_read_example_shards(run, world):
    assert_same_rows(run(examples.read_example_shards), world.archived_windows)


def test_verify_example_shards(run, world):
    expected = [
        {
            "file_path": path,
            "status": status,
            "n_records": len(payloads),
            "n_conforming": sum(
                records.raw_window(payload) is not None for payload in payloads
            ),
            "intact_bytes": (
                intact_bytes := sum(len(payload) + 16 for payload in payloads)
            ),
            "lost_bytes": size - intact_bytes,
        }
        for path, (size, payloads, status) in world.files.items()
    ]
    assert_same_rows(run(examples.verify_example_shards), expected)


def test_audit_examples(run, world):
    by_area, expected = defaultdict(list), []
    for window in world.archived_windows:
        by_area[window["community_area_code"]].append(window)
    for area, windows in by_area.items():
        mean, std = world.scale(area)
        nan_counts = [sum(map(math.isnan, window["n_trips"])) for window in windows]
        targets = [
            (window["target"] - mean) / std
            for window in windows
            if math.isfinite(window["target"])
        ]
        expected.append(
            {
                "community_area_code": area,
                "n_examples": len(windows),
                "n_nan_examples": sum(map(bool, nan_counts)),
                "n_nan_values": sum(nan_counts),
                "n_nan_targets": sum(
                    math.isnan(window["target"]) for window in windows
                ),
                "min_target": min(targets, default=None),
                "mean_target": np.mean(targets) if targets else None,
                "max_target": max(targets, default=None),
            }
        )
    assert_same_rows(run(examples.audit_examples), expected)

    nans_by_feature = dict(run(modelling.nan_audit).collect())
    assert nans_by_feature.pop("n_trips") == sum(
        row["n_nan_examples"] for row in expected
    )
    assert list(nans_by_feature.values()) == [0] * 10


def test_sliced_model_analysis(run, world):
    errors_by_slice = defaultdict(list)
    for window in world.archived_windows:
        if np.isfinite([*window["n_trips"], window["target"]]).all():
            mean, std = world.scale(window["community_area_code"])
            error = (
                world.live.score_raw(window, mean, std)
                - (window["target"] - mean) / std
            )
            calendar_slices = [
                (name, window[name][-1]) for name in ("hour", "day_of_week")
            ]
            for key in [
                ("overall", 0),
                ("community_area", window["community_area_code"]),
                *calendar_slices,
            ]:
                errors_by_slice[key].append(error)
    expected = pd.DataFrame(
        [
            (*key, len(e), np.square(e).mean(), np.abs(e).mean(), np.mean(e))
            for key, e in errors_by_slice.items()
        ],
        columns=[
            "slice_name",
            "slice_value",
            "n_examples",
            "mse_norm",
            "mae_norm",
            "bias_norm",
        ],
    )
    assert_same_rows(run(evaluation.sliced_model_analysis), expected)


def linear_examples(reference, area, split):
    x, y = reference.grid_examples(area, split)
    return np.column_stack([np.ones(len(x)), x[:, :, 10], x[:, -1, [0, 5, 1, 6]]]), y


def fit_ridge(x, y):
    """Fit ridge regression as least squares augmented with one row per penalised coefficient."""
    penalties = np.eye(x.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([x, penalties]), np.append(y, np.zeros(len(penalties)))
    )[0]


def test_linear_forecaster(run, world):
    (x, y), (x_holdout, _) = (
        map(
            np.concatenate,
            zip(*(linear_examples(world, area, split) for area in world.counts)),
        )
        for split in bf.SPLIT_RANGES
    )
    expected = world.grid_forecasts.query("split == 'eval'")[
        [*WINDOW_KEY, "target_norm"]
    ]
    assert_same_rows(
        run(training.linear_forecaster),
        expected.assign(prediction_norm=x_holdout @ fit_ridge(x, y)),
        1e-6,
    )


def test_per_area_forecasters(run, world):
    expected = []
    for area in world.counts:
        splits = {
            split: linear_examples(world, area, split) for split in bf.SPLIT_RANGES
        }
        weights = fit_ridge(*splits["train"])
        losses = {
            f"{split}_mse": np.square(x @ weights - y).mean()
            for split, (x, y) in splits.items()
        }
        expected.append(
            {
                "community_area": area,
                "intercept": weights[0],
                "coefficients": list(weights[1:]),
                **losses,
            }
        )
    assert_same_rows(run(training.per_area_forecasters), expected, 1e-6)


def test_fine_tune_live_model(run, world):
    """Compare with a reference Adam loop. The network tests check the gradient against finite differences."""
    data = {
        split: [world.grid_examples(area, split) for area in world.counts]
        for split in bf.SPLIT_RANGES
    }
    weights = np.concatenate(list(world.live.weights.values()))
    first_moment, second_moment, expected = 0, 0, []
    for step in range(4):
        named_weights = network.unpack_weights(weights)
        losses = {
            f"{split}_loss": np.mean(
                [
                    np.square(bf.forward_pass(named_weights, x) - y)
                    for x, y in area_examples
                ]
            )
            for split, area_examples in data.items()
        }
        expected.append({"step": step, **losses})
        batches = [(x.transpose(1, 2, 0), y) for x, y in data["train"]]
        batch_gradients = [
            network.squared_error_gradient(weights, batch, y)[1] / len(y)
            for batch, y in batches
        ]
        gradient = np.mean(batch_gradients, axis=0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.999 ** (step + 1))) + 1e-7
        weights = (
            weights - 0.0005 * first_moment / (1 - 0.9 ** (step + 1)) / denominator
        )
    assert_same_rows(run(training.fine_tune_live_model, steps=3), expected)


def test_training_minibatches(run, world):
    windows = world.grid_forecasts.query("split == 'train'")[[*WINDOW_KEY, "target"]]
    batches = (
        run(datasets.training_minibatches)
        .toArrow()
        .to_pandas()
        .sort_values(["epoch", *WINDOW_KEY])
    )
    n_full_batches, remainder = divmod(len(windows), 128)
    assignments = set()
    for _, epoch in batches.groupby("epoch"):
        assert_same_rows(epoch[windows.columns], windows)
        assert np.bincount(epoch.batch).tolist() == [128] * n_full_batches + [
            remainder
        ] * bool(remainder)
        assert (epoch.batch.diff() == 0).mean() < 0.1
        assignments.add(tuple(epoch.batch))
    assert sorted(set(batches.epoch)) == list(range(1, 11)) and len(assignments) == 10

    summary = batches.groupby(["epoch", "batch"], as_index=False).target.agg(
        n_windows="size", mean_target="mean"
    )
    assert_same_rows(run(modelling.minibatches), summary)
