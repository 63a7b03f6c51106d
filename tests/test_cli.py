import pytest

from tests.plans.test_catalog import make_csv_record, write_exports
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event_message,
    append_stream_file,
)
from tillhouse import cli
from tillhouse.sources.tables import read_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert (
            exc_info.value.code == 0
            and job.__doc__.split()[0] in capsys.readouterr().out
        )


def test_batch_job_prints_result_and_reports_missing_input(run, tmp_path, capsys):
    input_args = "--products-csv @products.csv --categories-csv @categories.csv"
    command = f"build-dimension {input_args} --output @gold"
    assert run(command) == 1
    assert "products.csv" in capsys.readouterr().err

    write_exports(tmp_path, make_csv_record("A"))
    assert run(command) == 0
    assert "Lamps" in capsys.readouterr().out


def test_ingestion_output_feeds_batch_and_streaming_jobs(spark, run, tmp_path):
    append_stream_file(
        tmp_path / "topics",
        [
            make_event_message(n, "u", "add_to_cart", "p", timestamp_at(minutes=n))
            for n in (0, 2)
        ],
    )
    run("ingest-events --broker @topics --silver @silver --checkpoint @progress/silver")
    run("cut-sessions --events @silver --gap 60 --save-to @sessions")
    run(
        "track-carts --event-stream @silver --output @carts --checkpoint @progress/carts"
    )
    run("read-carts --output @carts --save-to @open")

    assert read_table(spark, str(tmp_path / "sessions")).count() == 2
    assert_same_rows(
        read_table(spark, str(tmp_path / "open")), [("u", "p", timestamp_at(minutes=2))]
    )
