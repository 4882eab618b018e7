"""Tests for the CLI, run against the shared test Spark session."""

from __future__ import annotations

import shlex
from datetime import date

import pytest

from fleetscope import cli
from fleetscope.registry import QUERIES
from tests.support import collect_row_counts


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda settings=None: spark)

    def run_command(command_line):
        cli.main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


def test_all_queries_are_listed_with_their_parameters(run):
    output = run("list")
    assert all(name in output for name in QUERIES)
    assert "catalog_search [pattern=%AT_]" in output
