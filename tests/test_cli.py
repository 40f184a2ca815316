import json

import pytest

from againcast import cli
from againcast.schemas import EVENTS, MESSAGES
from againcast.sources.tables import read_table
from tests.building import DAY, START, make_event_json, purchase, write
from tests.comparing import assert_rows_equal


@pytest.fixture
def command(spark, capsys):
    def run_cli(command_line):
        cli.main(command_line.split())
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_job_accepts_parameters_as_options_and_prints_report(spark, command, tmp_path):
    events_path = write(tmp_path / "events", EVENTS, [purchase("ann", "tea", START)])
    path_options = f"--events {events_path} --cache {tmp_path}/cache"
    assert command(f"backfill_cache {path_options} --as-of 2025-03-01T14:00+02:00") == {
        "entries": 1
    }
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/cache").select("last_updated"), [(START,)]
    )


def test_streaming_job_accepts_trigger_options(command, tmp_path):
    for index in range(2):
        message = (
            index,
            START,
            None,
            make_event_json("ann", "tea", "view", 0, START + index * DAY),
        )
        topic_path = write(tmp_path / "topic", MESSAGES, [message])
    path_options = f"--topic {topic_path} --output {tmp_path}/totals --checkpoint {tmp_path}/checkpoint"
    assert command(f"keep_daily_totals {path_options} --batch-limit 1") == {
        "batches": 2
    }


def test_named_query_writes_result(command, awkward_shop, tmp_path):
    command_line = f"query cutoff_sample --data-dir {awkward_shop} --size 5 --output {tmp_path}/sample"
    assert command(command_line) == {"rows": 5}


def test_missing_input_exits_with_one_line_error(command, tmp_path):
    with pytest.raises(SystemExit, match=f"againcast: No table at {tmp_path}/absent"):
        command(f"describe_log --events {tmp_path}/absent")


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for function in [*cli.JOBS, *cli.QUERY_FUNCTIONS]:
        with pytest.raises(SystemExit):
            parser.parse_args(
                [
                    *["query"] * (function in cli.QUERY_FUNCTIONS),
                    function.__name__,
                    "--help",
                ]
            )
        assert function.__doc__.split()[0] in capsys.readouterr().out
