"""The forecasting rules written out literally, on one machine, with none of the library's code."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache, cached_property

import numpy as np
import pandas as pd

from tests.support import records

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
START = datetime(2019, 4, 1)
SPLIT = datetime(2019, 4, 20)
END = datetime(2019, 4, 30)
GRIDS = {"train": (START, SPLIT), "eval": (SPLIT, END)}
FIELDS = ("hour", "day_of_week", "day_of_month", "week_number", "month")
PERIODS = np.array([24, 7, 31, 55, 12])


def hours_between(first, end):
    return [first + step * HOUR for step in range((end - first) // HOUR)]


@cache
def calendar(time):
    return time.hour, time.weekday(), time.day, time.isocalendar().week, time.month


def network_output(weights, x):
    """The network's formula for inputs of shape (windows, steps, features)."""
    recurrent = weights["gru_recurrent"].reshape(16, 48)
    h = np.zeros((len(x), 16))
    for step in range(x.shape[1]):
        a = x[:, step] @ weights["gru_kernel"].reshape(-1, 48) + weights["gru_bias"]
        z = np.clip(0.2 * (a[:, :16] + h @ recurrent[:, :16]) + 0.5, 0, 1)
        r = np.clip(0.2 * (a[:, 16:32] + h @ recurrent[:, 16:32]) + 0.5, 0, 1)
        c = np.tanh(a[:, 32:] + (r * h) @ recurrent[:, 32:])
        h = z * h + (1 - z) * c
    hidden = np.maximum(
        0, h @ weights["dense_kernel"].reshape(16, 8) + weights["dense_bias"]
    )
    return hidden @ weights["output_kernel"] + weights["output_bias"]


class Version:
    def __init__(self, row, embeddings):
        self.id = row["version_id"]
        self.name = row["model_name"]
        self.created_at = row["created_at"]
        self.weights = {
            name: np.array(value)
            for name, value in row.items()
            if isinstance(value, list)
        }
        self.embeddings = {
            e["community_area"]: e["embedding"]
            for e in embeddings
            if e["version_id"] == self.id
        }

    def inputs(self, fields, normalised, areas):
        angles = 2 * np.pi * np.array(fields, float) / PERIODS
        vectors = [self.embeddings.get(area, [0, 0, 0, 0]) for area in areas]
        return np.column_stack([np.sin(angles), np.cos(angles), normalised, vectors])

    def score(self, times, normalised, area):
        inputs = self.inputs(
            [calendar(time) for time in times], normalised, [area] * len(times)
        )
        return float(network_output(self.weights, inputs[None])[0])

    def score_raw(self, window, mean, std):
        fields = list(zip(*(window[name] for name in FIELDS)))
        inputs = self.inputs(
            fields, (np.array(window["n_trips"]) - mean) / std, window["community_area"]
        )
        return float(network_output(self.weights, inputs[None])[0])


def fit(counts, first=START, end=SPLIT):
    """``(mean, std)`` of each area that has rides in the range."""
    hours = {
        area: [n for time, n in cells.items() if first <= time < end]
        for area, cells in counts.items()
    }
    return {
        area: (statistics.fmean(ns), (statistics.stdev(ns) if len(ns) > 1 else 0) + 1)
        for area, ns in hours.items()
        if ns
    }


def observed(cells, first=SPLIT, end=END):
    return sorted((time, n) for time, n in cells.items() if first <= time < end)


def filled(cells, first, end, padding=timedelta(0)):
    return [
        (time, cells.get(time, 0) if time < end else 0)
        for time in hours_between(first, end + padding)
    ]


def window_inputs(version, area, series, mean, std, window=24):
    """The inputs of the window before each step of ``series`` that has one."""
    normalised = [(n - mean) / std for _, n in series]
    steps = version.inputs(
        [calendar(time) for time, _ in series], normalised, [area] * len(series)
    )
    return np.stack([steps[end - window : end] for end in range(window, len(series))])


def forecast_rows(version, area, series, mean, std, window=24):
    if len(series) <= window:
        return []
    outputs = network_output(
        version.weights, window_inputs(version, area, series, mean, std, window)
    )
    return [
        {
            "community_area": area,
            "date": time.date(),
            "hour": time.hour,
            "target": n,
            "prediction_norm": output,
            "prediction": round(std * output + mean),
            "target_norm": (n - mean) / std,
        }
        for (time, n), output in zip(series[window:], outputs.tolist())
    ]


def errors(rows):
    return {
        "n_forecasts": len(rows),
        "mse": statistics.fmean(
            (row["target"] - row["prediction"]) ** 2 for row in rows
        ),
        "mse_norm": statistics.fmean(
            (row["target_norm"] - row["prediction_norm"]) ** 2 for row in rows
        ),
    }


def is_scorable(request):
    lists = [request[name] for name in (*records.INT_LISTS, "n_trips")]
    return (
        request["community_area_code"] is not None
        and all(
            values is not None and len(values) == 24 and None not in values
            for values in lists
        )
        and bool(np.isfinite(request["n_trips"]).all())
    )


class World:
    """A folder of tables, loaded into plain Python."""

    def __init__(self, tables):
        self.tables = tables
        self.counts = self.count("true")
        self.stats = fit(self.counts)
        embeddings = tables.rows("SELECT * FROM area_embeddings")
        rows = tables.rows(
            "SELECT * FROM model_versions ORDER BY created_at, version_id"
        )
        self.versions = [Version(row, embeddings) for row in rows]
        self.live_history = [
            version for version in self.versions if version.name == "area_demand"
        ]
        self.live = self.live_history[-1]
        self.requests = list(
            {
                row["request_id"]: row
                for row in tables.rows("SELECT * FROM scoring_requests")
            }.values()
        )

    def count(self, condition):
        """Hourly counts by area. Areas whose rides have no time are present but empty."""
        counts = defaultdict(dict)
        for row in self.tables.rows(
            f"""SELECT pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS t, count(*) AS n
            FROM trips WHERE area IS NOT NULL AND {condition} GROUP BY ALL"""
        ):
            counts[row["area"]].update({row["t"]: row["n"]} if row["t"] else {})
        return dict(counts)

    def scale(self, area):
        return self.stats.get(area, (0, 1))

    def score_raw(self, version, window):
        return version.score_raw(window, *self.scale(window["community_area_code"]))

    def holdout_forecasts(self, version, window=24):
        return [
            row
            for area, scale in self.stats.items()
            for row in forecast_rows(
                version,
                area,
                observed(self.counts[area])[24 - window : -1],
                *scale,
                window,
            )
        ]

    def grid_series(self, area, split):
        return filled(self.counts[area], *GRIDS[split], padding=DAY)[:-1]

    @cached_property
    def grid_forecasts(self):
        frame = pd.DataFrame(
            {"split": split, **row}
            for split in GRIDS
            for area in self.counts
            for row in forecast_rows(
                self.live, area, self.grid_series(area, split), *self.scale(area)
            )
        )
        window_key = {
            "community_area": "community_area_code",
            "date": "target_date",
            "hour": "target_hour",
        }
        return frame.rename(columns=window_key)

    def grid_examples(self, area, split):
        """The live version's inputs and the normalised targets of one area's zero-filled windows."""
        series, (mean, std) = self.grid_series(area, split), self.scale(area)
        return window_inputs(self.live, area, series, mean, std), np.array(
            [(n - mean) / std for _, n in series[24:]]
        )

    @cached_property
    def files(self):
        rows = self.tables.rows("SELECT * FROM example_shards")
        return {
            row["file_path"]: (len(row["content"]), *records.read_file(row["content"]))
            for row in rows
        }

    @cached_property
    def archived_windows(self):
        return [
            {"file_path": path, "record_index": index, **window}
            for path, (_, payloads, _) in self.files.items()
            if path.split("/")[-1].startswith("eval_raw-")
            and path.endswith(".tfrecords")
            for index, window in enumerate(map(records.raw_window, payloads))
            if window
        ]
