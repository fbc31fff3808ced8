import json
from dataclasses import replace
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from hourcast.models import training as trainer
from hourcast.models.catalog import LIVE_MODEL
from hourcast.models.registry import ModelRegistry
from hourcast.models.shard import Leg
from hourcast.models.training import TrainingOptions
from hourcast.plans import workflow
from hourcast.plans.datasets import Datasets
from hourcast.plans.training import NoTrainingWindowsError
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, TRAIN
from tests.support import brute_force as bf
from tests.support.comparing import SqlTables, assert_same_rows
from tests.support.counting import with_read_counter
from tests.support.stopping import stopped_at


def test_workflow_end_to_end(spark, data_root, folder):
    reference = bf.ReferenceDataset(SqlTables(f"{data_root}/sf0.01"))
    pickups = read_pickups(spark, reference.tables.folder)
    forecasts_pdf = workflow.run_workflow(
        pickups, DEFAULT_SPEC, f"{folder}/run", f"{folder}/registry"
    ).toPandas()

    model_independent_cols = ["community_area", "date", "hour", "target", "target_norm"]
    assert_same_rows(
        forecasts_pdf[model_independent_cols],
        pd.DataFrame(reference.holdout_forecasts(reference.live))[
            model_independent_cols
        ],
    )
    mean, std = np.array(
        [reference.stats[area] for area in forecasts_pdf.community_area]
    ).T
    np.testing.assert_array_equal(
        forecasts_pdf.prediction, np.rint(std * forecasts_pdf.prediction_norm + mean)
    )
    errors = bf.errors(forecasts_pdf.to_dict("records"))
    assert errors["mse_norm"] <= 0.6 * np.square(forecasts_pdf.target / std).mean()

    (metrics_file,) = Path(folder, "run", "evaluation", "metrics").glob("part-*")
    metrics = {
        metric["name"]: metric["numberValue"]
        for metric in json.loads(metrics_file.read_text())["metrics"]
    }
    assert metrics == pytest.approx(
        {"mse": errors["mse"], "mse-norm": errors["mse_norm"]}
    )
    assert (
        spark.read.parquet(f"{folder}/run/charts/series").count()
        == forecasts_pdf.community_area.nunique()
    )


def test_training_stage_scans_stored_windows_once(pickups, folder):
    counters, original_read = [], Datasets.read

    def read_with_counter(datasets, name, pattern=None):
        df, read_count = with_read_counter(original_read(datasets, name, pattern))
        counters.append((name, read_count))
        return df

    with mock.patch.object(Datasets, "read", read_with_counter):
        paths = f"{folder}/run", f"{folder}/registry"
        workflow.run_workflow(
            pickups, DEFAULT_SPEC, *paths, options=TrainingOptions(epochs=2)
        )
    # The upper bound allows for an initial emptiness check in addition to the full scan.
    assert (
        9 * 455
        <= sum(read_count.value for name, read_count in counters if name == TRAIN)
        <= 2 * 9 * 455
    )


def test_task_trains_all_its_shards_in_one_call(spark, pickups, folder):
    call_count = spark.sparkContext.accumulator(0)

    class LegSpy(Leg):
        def run(self, packed, known):
            call_count.add(1)
            return Leg.run(self, packed, known)

    parallelism_patch = mock.patch.object(
        type(spark.sparkContext), "defaultParallelism", 1
    )
    with parallelism_patch, mock.patch.object(trainer, "Leg", LegSpy):
        paths = f"{folder}/run", f"{folder}/registry"
        workflow.run_workflow(
            pickups, DEFAULT_SPEC, *paths, options=TrainingOptions(epochs=2, shards=6)
        )
    assert call_count.value == 2


def test_restart_skips_completed_stages(spark, pickups, folder):
    def run(model="linear_v1"):
        return workflow.run_workflow(
            pickups, DEFAULT_SPEC, f"{folder}/run", f"{folder}/registry", model
        )

    with stopped_at("finished/publication"):
        run()
    completed_stages = dict.fromkeys(
        ["write_metadata", "build_datasets", "validate_dataset", "train_model"], None
    )
    with mock.patch.multiple(workflow, **completed_stages):
        assert run().count() > 0
    assert ModelRegistry(spark, f"{folder}/registry").default_version(LIVE_MODEL) == 1
    with pytest.raises(ValueError, match="other parameters"):
        run("rnn_v1")


@pytest.mark.parametrize(
    ("condition", "window"),
    [("false", 24), ("true", 500)],
    ids=["empty", "long window"],
)
def test_untrained_model_does_not_replace_default_version(
    pickups, registry, folder, condition, window
):
    with pytest.raises(NoTrainingWindowsError):
        workflow.run_workflow(
            pickups.where(condition),
            replace(DEFAULT_SPEC, window=window),
            folder,
            registry.root,
        )
    assert registry.default_version(LIVE_MODEL) == registry.describe().count() == 1
    assert not Path(folder, "training", "export").exists()


@pytest.mark.parametrize("bad", [{"model_name": "other"}, {"scoring_batch": 0}])
def test_invalid_parameters_raise_before_any_write(pickups, folder, bad):
    with pytest.raises(ValueError):
        workflow.run_workflow(pickups, DEFAULT_SPEC, folder, folder, **bad)
    assert not Path(folder).exists()
