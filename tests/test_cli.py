import json
import shutil
from pathlib import Path

import pytest

from hourcast import cli
from hourcast.plans import incremental, incremental_sql, ingest, ingest_sql, series_sql
from hourcast.sources.outputs import read_predictions
from hourcast.spec import DEFAULT_SPEC
from hourcast.streaming import closing, closing_sql, counts, counts_sql
from tests.support.comparing import assert_same_rows


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command with keyword arguments as options and returns its stdout."""

    def run(*args, **options):
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out.strip()

    return run


def test_individual_stages_match_full_workflow(spark, awkward, folder, command):
    source_opts = {
        "source": f"{awkward.folder}/trips.parquet",
        "window": 6,
        "split": "2019-04-18",
    }
    registry = f"{folder}/registry"
    command("metadata", output=folder, **source_opts)
    command("datasets", metadata=folder, output=folder, **source_opts)
    assert "n_trips" in command(
        "validate", pattern=f"{folder}/eval_raw/part-*", output=folder
    )
    export_path = command("train", datasets=folder, output=folder, epochs=1)
    assert command("publish", export=export_path, registry=registry) == "1"
    path = command(
        "forecast", metadata=folder, registry=registry, output=folder, **source_opts
    )
    assert "mse-norm" in command("evaluate", predictions=path, output=folder)
    command("charts", predictions=path, output=folder)
    command(
        "next-hour",
        run_time="2019-04-25T09:00",
        registry=registry,
        output=folder,
        **source_opts,
    )
    command(
        "score",
        requests=f"{awkward.folder}/scoring_requests.parquet",
        registry=registry,
        output=folder,
    )
    command("export-shards", output=f"{folder}/shards", **source_opts)
    command(
        "import-shards",
        shards=f"{folder}/shards",
        window=6,
        output=f"{folder}/imported",
    )
    assert spark.read.parquet(f"{folder}/imported/records").filter(
        "outcome = 'conforming'"
    ).count() == 9 * (13 * 24 - 7)
    assert "no_stats" in command(
        "query",
        function="plans.series.series_coverage",
        data=awkward.folder,
        output=folder,
    )

    command(
        "workflow", output=f"{folder}/run", registry=registry, epochs=1, **source_opts
    )
    assert_same_rows(
        read_predictions(spark, f"{folder}/run/forecast/predictions"),
        read_predictions(spark, path),
        1e-6,
    )


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_counts_command_reads_text_sources_with_explicit_schema(
    spark, awkward, pickups, folder, command, kind
):
    rides = pickups.selectExpr(
        "pickup_community_area AS zone", "trip_start_timestamp AS began"
    )
    rides.write.save(f"{folder}/rides", kind, header=True, sep=";")
    io_opts = {"source": f"{folder}/rides", "format": kind, "output": folder}
    flags = (
        "--key-column=zone",
        "--time-column=began",
        "--option=header=true",
        "--option=sep=;",
    )
    command("counts", *flags, schema="zone bigint, began timestamp_ntz", **io_opts)
    expected = awkward.query(series_sql.HOURLY_COUNTS)
    assert_same_rows(
        spark.read.parquet(f"{folder}/hourly_counts").select(*expected.column_names),
        expected,
    )
    with pytest.raises(TypeError, match="zone must hold integer ids"):
        command("counts", *flags, schema="zone string, began timestamp_ntz", **io_opts)


def test_shard_and_monitoring_commands(spark, awkward, registry, folder, command):
    io_opts = {"source": f"{awkward.folder}/trips.parquet", "output": folder}
    assert "surge" in command(
        "anomalies", registry=registry.root, threshold=0.1, **io_opts
    )
    command("export-shards", window=6, **io_opts)
    assert "hour_sin" in command(
        "profile-shards", pattern=f"{folder}/train/shards/*", output=folder
    )
    patterns = {
        f"{name}_pattern": f"{folder}/{name}/shards/*.tfrecords"
        for name in ("train", "eval")
    }
    export_path = command(
        "train-on-shards",
        artifacts=folder,
        output=folder,
        window=6,
        model="linear_v1",
        **patterns,
    )
    assert json.loads(Path(export_path, "records.json").read_text()) == {
        "train": 9 * 473
    }
    command("metadata", **io_opts)
    command(
        "datasets", metadata=folder, window=6, **io_opts | {"output": f"{folder}/sets"}
    )
    command(
        "train-and-watch",
        datasets=f"{folder}/sets",
        output=f"{folder}/watched",
        max_steps=1,
    )
    assert len(list(Path(folder, "watched", "losses").iterdir())) == 2


def test_registry_commands(awkward, bundle, registry, folder, command):
    model_opts = {"export": bundle.export(folder), "registry": registry.root}
    assert "promoted=False" in command(
        "promote", source=f"{awkward.folder}/trips.parquet", **model_opts
    )
    new_id = int(command("publish", **model_opts))
    command("roll-back", version=1, registry=registry.root)
    versions = map(json.loads, command("versions", registry=registry.root).splitlines())
    assert [(version["version_id"], version["is_default"]) for version in versions] == [
        (1, True),
        (new_id, False),
    ]


def test_cli_rejects_out_of_order_dates(folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "metadata",
                "--source",
                "anywhere",
                "--output",
                folder,
                "--split",
                "2019-05-01",
            ]
        )
    assert "start < split < end" in capsys.readouterr().err


def test_maintenance_commands(spark, awkward, pickups, folder, command):
    command(
        "land-messages",
        messages=f"{awkward.folder}/trip_messages.parquet",
        output=folder,
    )
    assert_same_rows(
        ingest.read_landed_messages(spark, folder),
        awkward.query(ingest_sql.MESSAGE_OUTCOMES),
    )
    for cutoff in ("2019-04-10", "2030-01-01"):
        command(
            "merge-loads",
            source=f"{awkward.folder}/trips.parquet",
            before=cutoff,
            output=folder,
        )
    table = incremental.merge_loads(pickups.limit(0), folder)
    assert_same_rows(table.read(), awkward.query(incremental_sql.COUNTS_BY_LOAD))
    command("upsert-trips", deliveries=f"{awkward.folder}/trips.parquet", output=folder)
    assert (
        spark.read.parquet(f"{folder}/trips/part-*").count()
        == pickups.select("trip_id").distinct().count()
    )
    command(
        "refresh-stats",
        source=f"{awkward.folder}/trips.parquet",
        as_of="2019-04-23",
        output=folder,
    )
    expected = awkward.query(
        f"SELECT * FROM ({incremental_sql.ROLLING_STATS}) WHERE as_of = '2019-04-23'"
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/area_stats").select(*expected.column_names),
        expected,
    )


def test_stream_commands(spark, awkward, registry, tmp_path, command):
    for table in ("trips", "trip_messages", "scoring_requests", "forecast_log"):
        (tmp_path / "inbox" / table).mkdir(parents=True)
    for job in ("counts", "messages", "stats", "windows", "errors"):
        command("stream", job, inbox=tmp_path / "inbox", output=tmp_path / job)
    for job in ("forecasts", "matches", "training"):
        command(
            "stream",
            job,
            inbox=tmp_path / "inbox",
            output=tmp_path / job,
            registry=registry.root,
        )
    model_opts = {"registry": registry.root, "catalog": awkward.folder}
    command(
        "stream",
        "scores",
        inbox=tmp_path / "inbox",
        output=tmp_path / "scores",
        **model_opts,
    )
    assert len(list(tmp_path.glob("*/checkpoint"))) == 9

    shutil.copyfile(
        Path(awkward.folder, "trips.parquet"),
        tmp_path / "inbox" / "trips" / "first.parquet",
    )
    command("stream", "counts", inbox=tmp_path / "inbox", output=tmp_path / "counts")
    counts_df = counts.HourlyCounts(spark, str(tmp_path / "counts")).result()
    assert_same_rows(counts_df, awkward.query(counts_sql.COUNTS_WITH_LATE_RIDES))
    command(
        "stream",
        "windows",
        "--finish",
        inbox=tmp_path / "inbox",
        output=tmp_path / "windows",
    )
    windows_df = closing.TrainingWindowsJob(
        spark, str(tmp_path / "windows"), DEFAULT_SPEC.hours(), 24
    ).result()
    assert_same_rows(windows_df, awkward.query(closing_sql.ON_TIME_WINDOWS))
