"""Tests for the command-line interface."""

from datetime import date

import pytest

from sillon import cli
from sillon.streaming.prices import open_prices_table


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


def test_help_lists_every_plan_with_its_description():
    help_text = cli.build_parser().format_help()
    assert (
        all(name in help_text for name in cli.discover_plans())
        and "unusual 5%" in help_text
    )


def test_plan_parameters_are_parsed_as_typed_options():
    options = cli.build_parser().parse_args(
        "latest_weather --data-dir in --start 2024-01-31".split()
    )
    assert (options.start, options.end, options.limit) == (date(2024, 1, 31), None, 90)
