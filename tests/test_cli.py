from unittest import mock

import pytest

from tests.support import trip, collect_tuples, write_tables
from tollgauge import catalog, cli, session
from tollgauge.streaming import feed


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark.newSession())


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.queries().keys()


def test_run_applies_config_and_saves_result(spark, tmp_path, output_dir):
    config_path = tmp_path / "audit.json"
    config_path.write_text('{"ghost": {"speed_mph": 5}}')
    data_dir = write_tables(tmp_path, [trip(vendor_id=7)])
    cli.main(
        [
            "run",
            "top_ghost_vendors",
            "--data",
            data_dir,
            "--config",
            str(config_path),
            "--save",
            output_dir,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_dir)) == [(1, 7, 1)]


def test_run_forwards_query_arguments_and_rejects_unknown_ones(
    spark, tmp_path, output_dir
):
    command = ["run", "trip_sample", "--data", write_tables(tmp_path, [trip()] * 400)]
    cli.main([*command, "--set", "fraction=0.5", "--save", output_dir])
    assert spark.read.parquet(output_dir).count() == 200
    with pytest.raises(SystemExit, match="trip_sample takes no pace, share"):
        cli.main([*command, "--set", "share=0.5", "--poll-every", "5 minutes"])


def test_run_rejects_options_unsupported_by_query(tmp_path):
    config_path = tmp_path / "audit.json"
    config_path.write_text("{}")
    with pytest.raises(SystemExit, match="publication_lag takes no config, output_dir"):
        cli.main(
            [
                "run",
                "publication_lag",
                "--data",
                str(tmp_path),
                "--config",
                str(config_path),
                "--output",
                "out",
            ]
        )


def test_run_passes_poll_interval_to_stream_trigger(spark, tmp_path, output_dir):
    command = [
        "run",
        "stream_trip_ingest",
        "--data",
        write_tables(tmp_path),
        "--output",
        output_dir,
    ]
    with mock.patch.object(
        feed, "append_exactly_once", return_value=spark.range(0)
    ) as mock_sink:
        cli.main([*command, "--poll-every", "5 minutes"])
    assert mock_sink.call_args.args[1:] == (
        f"{output_dir}/ingested_trips",
        feed.TriggerConfig(poll_every="5 minutes"),
    )


def test_show_reads_output_of_previous_run(tmp_path, output_dir, capsys):
    cli.main(
        [
            "run",
            "toll_impact_summary",
            "--data",
            write_tables(tmp_path, [trip()] * 3),
            "--output",
            output_dir,
        ]
    )
    capsys.readouterr()
    cli.main(["show", "report", "--output", output_dir])
    assert "|revenue_2025 |7.5" in capsys.readouterr().out


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    isolated_session = spark.newSession()
    for input_bytes, expected_partitions in (
        (10, None),
        (1000, "100"),
        (5000, "500"),
        (1000, "500"),
    ):
        (tmp_path / "trips").write_bytes(bytes(input_bytes))
        session.tune_shuffle_partitions(isolated_session, str(tmp_path))
        assert (
            isolated_session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            == expected_partitions
        )


def test_missing_data_dir_or_unknown_parameter_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="no data folder"):
        cli.main(["run", "daily_trips", "--data", str(tmp_path / "absent")])
    (tmp_path / "audit.json").write_text('{"toll_begin": "2025-01-01"}')
    with pytest.raises(SystemExit, match="Unknown parameters: toll_begin"):
        cli.main(
            [
                "run",
                "daily_trips",
                "--data",
                str(tmp_path),
                "--config",
                str(tmp_path / "audit.json"),
            ]
        )


def test_run_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "nothing", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
