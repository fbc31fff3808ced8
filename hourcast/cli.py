"""Run a stage of the forecasting workflow, the whole workflow, a maintenance job, a stream or any query."""

from __future__ import annotations

import argparse
import importlib
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hourcast.functions.clock import loaded_before
from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.recurrent import SCORING_BATCH_SIZE, RecurrentModel
from hourcast.models.registry import ModelRegistry
from hourcast.models.training import TrainingOptions
from hourcast.models.zoo import MODEL_KINDS
from hourcast.operators.series import build_holdout_series
from hourcast.plans import (
    anomalies,
    datasets,
    evaluation,
    examples,
    forecasting,
    incremental,
    ingest,
    learning_curve,
    metadata,
    promotion,
    series,
    serving,
    shard_training,
    training,
    validation,
    workflow,
)
from hourcast.runtime import SESSION_SETTINGS, materialize
from hourcast.schema import AREA_COL
from hourcast.sources import shards
from hourcast.sources.outputs import read_predictions, write_parquet_table
from hourcast.sources.tables import (
    PICKUP_AREA,
    START_TIME,
    normalize_pickup_columns,
    read_source,
)
from hourcast.spec import DEFAULT_SPEC, EVAL, TRAIN, DatasetSpec
from hourcast.streaming import closing, counts, learning, scoring
from hourcast.streaming.job import read_file_stream

Arguments = argparse.Namespace

_OPTION_TYPES = {
    "as-of": date.fromisoformat,
    "before": date.fromisoformat,
    "run-time": datetime.fromisoformat,
    "version": int,
}


def _settings_from_args(kind: type, args: Arguments):
    """A settings dataclass from the options of the same names."""
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _read_pickups(spark: SparkSession, args: Arguments) -> DataFrame:
    options = dict(args.option) | ({"schema": args.schema} if args.schema else {})
    rides = read_source(spark, args.source, args.format, **options)
    return normalize_pickup_columns(
        rides, args.key_column, args.time_column, args.date_column
    )


def _counts(spark: SparkSession, args: Arguments) -> None:
    """Store the hourly counts of both splits by date."""
    series.write_hourly_counts(_read_pickups(spark, args), args.spec, args.output)


def _metadata(spark: SparkSession, args: Arguments) -> None:
    """Save the vocabulary of areas and their normalisation stats."""
    metadata.write_metadata(_read_pickups(spark, args), args.spec, args.output)


def _datasets(spark: SparkSession, args: Arguments) -> None:
    """Write the training and hold-out windows, and the transform."""
    datasets.build_datasets(
        _read_pickups(spark, args), args.spec, args.metadata, args.output
    )


def _export_shards(spark: SparkSession, args: Arguments) -> None:
    """Write the datasets as TFRecord shards for outside trainers."""
    examples.export_shards(_read_pickups(spark, args), args.spec, args.output)


def _import_shards(spark: SparkSession, args: Arguments) -> None:
    """Decode a folder of raw TFRecord shards, and quarantine what is damaged."""
    examples.import_shards(
        shards.read_shard_files(spark, args.shards, examples.RAW_SHARD_PATTERN),
        args.window,
        args.output,
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Profile stored raw windows and infer their schema."""
    validation.validate_dataset(spark, args.pattern, args.output).show(truncate=False)


def _profile_shards(spark: SparkSession, args: Arguments) -> None:
    """Profile TFRecord shards without a declared schema, and infer one."""
    validation.profile_shards(spark, args.pattern, args.output).show(truncate=False)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on stored datasets, and print the folder of its export."""
    print(
        training.train_model(
            datasets.Datasets(spark, args.datasets),
            args.output,
            args.model,
            args.options,
        )
    )


def _train_and_watch(spark: SparkSession, args: Arguments) -> None:
    """Train the recurrent model, writing both losses to <output>/losses at every checkpoint."""
    stored = datasets.Datasets(spark, args.datasets)
    splits = stored.read(TRAIN), stored.read(EVAL)
    print(
        learning_curve.train_with_evaluation(
            *splits, stored.transform, args.output, args.options
        )
    )


def _train_on_shards(spark: SparkSession, args: Arguments) -> None:
    """Train a model on transformed TFRecord shards, and print the folder of its export."""
    places = args.train_pattern, args.eval_pattern, args.artifacts, args.output
    print(
        shard_training.train_on_shards(
            spark, *places, args.window, args.model, args.options
        )
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Make an export the default version of a model, and print its version id."""
    print(
        ModelRegistry(spark, args.registry).publish(
            Bundle.load(spark, args.export), args.name
        )
    )


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Publish an export only if it beats the default version on the hold-out, and print the decision."""
    series = materialize(
        build_holdout_series(_read_pickups(spark, args), [AREA_COL], args.spec)
    )
    candidate = Bundle.load(spark, args.export)
    registry = ModelRegistry(spark, args.registry)
    print(
        promotion.promote_if_better(
            series, candidate, registry, args.name, min_gain=args.min_gain
        )
    )


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Make a version that was published earlier the default again."""
    ModelRegistry(spark, args.registry).set_default(args.name, args.version)


def _versions(spark: SparkSession, args: Arguments) -> None:
    """Print every published version of a model as a line of JSON."""
    versions = ModelRegistry(spark, args.registry).describe()
    for version in (
        versions.filter(versions.model_name == args.name)
        .orderBy("version_id")
        .toLocalIterator()
    ):
        print(json.dumps(version.asDict()))


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast the hold-out with a model's default version, and print the path of the CSV."""
    pickups = _read_pickups(spark, args)
    registry = ModelRegistry(spark, args.registry)
    print(
        forecasting.write_holdout_forecast(
            pickups,
            args.spec,
            registry,
            args.name,
            args.metadata,
            args.output,
            args.scoring_batch,
        )
    )


def _anomalies(spark: SparkSession, args: Arguments) -> None:
    """Write the surges and drops of the hold-out, as measured against a model's default version."""
    bundle = ModelRegistry(spark, args.registry).load(args.name)
    anomalies.write_anomaly_episodes(
        _read_pickups(spark, args), args.spec, bundle, args.output, args.threshold
    ).show()


def _next_hour(spark: SparkSession, args: Arguments) -> None:
    """Upsert every area's forecast for the hour of the run time."""
    bundle = ModelRegistry(spark, args.registry).load(args.name)
    forecasting.serve_next_hour_forecast(
        _read_pickups(spark, args), bundle, args.run_time, args.output
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a Parquet table of raw windows with a model's default version."""
    serving.write_scores(
        read_source(spark, args.requests),
        ModelRegistry(spark, args.registry),
        args.name,
        args.output,
    )


def _evaluate(spark: SparkSession, args: Arguments) -> None:
    """Write the metrics of prediction CSV files."""
    evaluation.evaluate_predictions(spark, args.predictions, args.output).show(
        truncate=False
    )


def _charts(spark: SparkSession, args: Arguments) -> None:
    """Write each area's actual and forecast series, the data behind its chart."""
    evaluation.write_forecast_series(
        read_predictions(spark, args.predictions), args.output
    )


def _workflow(spark: SparkSession, args: Arguments) -> None:
    """Run all stages from metadata to metrics, or those that an earlier attempt left."""
    pickups = _read_pickups(spark, args)
    workflow.run_workflow(
        pickups,
        args.spec,
        args.output,
        args.registry,
        args.model,
        args.options,
        args.scoring_batch,
        args.name,
    )


def _land_messages(spark: SparkSession, args: Arguments) -> None:
    """Add new JSON ride messages to a typed table of rides, or to its quarantine."""
    ingest.land_messages(read_source(spark, args.messages), args.output)


def _merge_loads(spark: SparkSession, args: Arguments) -> None:
    """Merge the complete daily loads that are new into a stored table of hourly counts."""
    incremental.merge_loads(
        _read_pickups(spark, args).filter(loaded_before(args.before)), args.output
    )


def _upsert_trips(spark: SparkSession, args: Arguments) -> None:
    """Keep one current record per ride, from a Parquet table of deliveries."""
    incremental.upsert_trips(read_source(spark, args.deliveries), args.output)


def _refresh_stats(spark: SparkSession, args: Arguments) -> None:
    """Store one date's stats, over as many days before it as the training range has."""
    days = (args.spec.split - args.spec.start).days
    incremental.write_rolling_stats(
        _read_pickups(spark, args), args.as_of, args.as_of, days, args.output
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in <inbox>/<table>."""
    folder, spec = args.output, args.spec
    registry = ModelRegistry(spark, args.registry) if "registry" in args else None
    make_job = {
        "counts": lambda: counts.HourlyCounts(spark, folder),
        "messages": lambda: counts.MessageCountsJob(spark, folder),
        "stats": lambda: counts.AreaStats(spark, folder, spec),
        "windows": lambda: closing.TrainingWindowsJob(
            spark, folder, spec.hours(), spec.window
        ),
        "errors": lambda: scoring.ErrorMonitor(spark, folder),
        "forecasts": lambda: closing.NextHourForecastJob(
            spark, folder, spec.hours(EVAL), registry.load(args.name)
        ),
        "scores": lambda: scoring.RequestScoringJob(
            spark,
            folder,
            ModelCatalog.read(spark, args.catalog),
            registry.load(args.name).transform,
            args.name,
        ),
        "matches": lambda: scoring.ForecastActualsJoinJob(
            spark, folder, registry.load(args.name)
        ),
        "training": lambda: learning.OnlineTrainingJob(
            spark, folder, spec.hours(EVAL).onwards(), registry, args.name
        ),
    }[args.job]
    job = make_job()
    streams = (
        read_file_stream(spark, f"{args.inbox}/{table}", table) for table in job.tables
    )
    job.start(
        *streams, **({"processingTime": args.every} if args.every else {})
    ).awaitTermination()
    if args.finish:
        job.finish()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Store the result of a query, such as plans.series.sliding_windows, on a folder of tables."""
    module, _, name = args.function.rpartition(".")
    query = getattr(importlib.import_module(f"{__package__}.{module}"), name)
    write_parquet_table(query(spark, args.data), args.output, name).show()


def _ride_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="path of the rides, or a table name"
    )
    parser.add_argument(
        "--format", default="parquet", help="any Spark file format, or 'table'"
    )
    parser.add_argument(
        "--schema",
        help="columns and types of text files, such as 'zone bigint, began timestamp_ntz'",
    )
    parser.add_argument(
        "--option",
        type=_setting,
        action="append",
        default=[],
        help="a reader option, NAME=VALUE",
    )
    parser.add_argument(
        "--key-column", default=PICKUP_AREA, help="a column of integer ids"
    )
    parser.add_argument("--time-column", default=START_TIME)
    parser.add_argument(
        "--date-column",
        help="the date of the time column, if the source is partitioned by it",
    )
    _dataset_options(parser)


def _dataset_options(parser: argparse.ArgumentParser) -> None:
    for name in ("start", "split", "end"):
        parser.add_argument(
            f"--{name}", type=date.fromisoformat, default=getattr(DEFAULT_SPEC, name)
        )
    parser.add_argument("--window", type=int, default=DEFAULT_SPEC.window)
    for name in ("pad_end_day", "drop_last", "stats_include_empty"):
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=getattr(DEFAULT_SPEC, name),
        )


def _training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", choices=sorted(MODEL_KINDS), default=RecurrentModel.name
    )
    _optimiser_options(parser)


def _optimiser_options(parser: argparse.ArgumentParser) -> None:
    for field in fields(TrainingOptions):
        number = float if isinstance(field.default, float) else int
        parser.add_argument(
            f"--{field.name.replace('_', '-')}", type=number, default=field.default
        )


def _registry_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--registry", required=True, help="folder of the model registry"
    )
    parser.add_argument(
        "--name", default=LIVE_MODEL, help="name of the model in the registry"
    )


def _promotion_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-gain", type=float, default=0.0, help="share by which the error must fall"
    )


def _anomaly_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=anomalies.ANOMALY_THRESHOLD,
        help="in normalised units",
    )


def _scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--scoring-batch", type=int, default=SCORING_BATCH_SIZE)


def _stream_options(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(dest="job", required=True)
    with_model = ("forecasts", "scores", "matches", "training")
    for name in ("counts", "messages", "stats", "windows", "errors", *with_model):
        job = jobs.add_parser(name)
        job.add_argument("--inbox", required=True)
        job.add_argument("--output", required=True)
        ending = job.add_mutually_exclusive_group()
        ending.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute'; else catch up and stop",
        )
        ending.add_argument(
            "--finish",
            action="store_true",
            help="no more rows will come: close the open hours too",
        )
        _dataset_options(job)
        if name in with_model:
            _registry_options(job)
        if name == "scores":
            job.add_argument(
                "--catalog",
                required=True,
                help="folder with model_versions and area_embeddings",
            )


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named after its function and described by its docstring."""
    parser = argparse.ArgumentParser(prog="hourcast", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, required: Sequence[str], *groups: Callable) -> None:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for option in required:
            options.add_argument(
                f"--{option}", required=True, type=_OPTION_TYPES.get(option, str)
            )
        for add_options in groups:
            add_options(options)

    command(_counts, ["output"], _ride_options)
    command(_metadata, ["output"], _ride_options)
    command(_datasets, ["metadata", "output"], _ride_options)
    command(_export_shards, ["output"], _ride_options)
    command(_import_shards, ["shards", "output"], _dataset_options)
    command(_validate, ["pattern", "output"])
    command(_profile_shards, ["pattern", "output"])
    command(_train, ["datasets", "output"], _training_options)
    command(_train_and_watch, ["datasets", "output"], _optimiser_options)
    shard_places = ["train-pattern", "eval-pattern", "artifacts", "output"]
    command(_train_on_shards, shard_places, _dataset_options, _training_options)
    command(_publish, ["export"], _registry_options)
    command(_promote, ["export"], _ride_options, _registry_options, _promotion_options)
    command(_roll_back, ["version"], _registry_options)
    command(_versions, [], _registry_options)
    command(
        _forecast,
        ["metadata", "output"],
        _ride_options,
        _registry_options,
        _scoring_options,
    )
    command(_anomalies, ["output"], _ride_options, _registry_options, _anomaly_options)
    command(_next_hour, ["run-time", "output"], _ride_options, _registry_options)
    command(_score, ["requests", "output"], _registry_options)
    command(_evaluate, ["predictions", "output"])
    command(_charts, ["predictions", "output"])
    command(
        _workflow,
        ["output"],
        _ride_options,
        _training_options,
        _registry_options,
        _scoring_options,
    )
    command(_land_messages, ["messages", "output"])
    command(_merge_loads, ["before", "output"], _ride_options)
    command(_upsert_trips, ["deliveries", "output"])
    command(_refresh_stats, ["as-of", "output"], _ride_options)
    command(_stream, [], _stream_options)
    command(_query, ["function", "data", "output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark and run the command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.spec = _settings_from_args(DatasetSpec, args) if "window" in args else None
        args.options = (
            _settings_from_args(TrainingOptions, args) if "epochs" in args else None
        )
    except ValueError as error:
        parser.error(str(error))
    settings = SESSION_SETTINGS | {"spark.ui.enabled": "false"} | dict(args.conf)
    args.run(
        SparkSession.builder.appName("hourcast").config(map=settings).getOrCreate(),
        args,
    )
