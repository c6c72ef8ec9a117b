"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from gridhouse import cli
from tests.archives import result, update


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_reset_requires_confirmation_and_export_requires_jdbc_url(run, tmp_path):
    with pytest.raises(ValueError, match="confirm"):
        run("reset", tmp_path, "racing")
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("export", tmp_path)


def test_help_lists_every_command():
    text = cli.build_parser().format_help()
    assert {command.__name__.removeprefix("run_") for command in cli.COMMANDS} <= set(
        text.split()
    )
