"""Test the command-line interface."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from movemart.cli import build_parser, main
from movemart.jobs import all_jobs
from movemart.sinks.folders import get_shared_folder
from movemart.sinks.table import Table
from tests.compare import assert_matches_sql


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_job_parameters_are_parsed_as_typed_options():
    arguments = "order_mart_monthly_backfill --data-dir a --output-dir b --first-month 2024-02-01"
    options = build_parser().parse_args(
        [*arguments.split(), "--rebuild", "--months-per-step", "3"]
    )
    assert (options.first_month, options.last_month) == (date(2024, 2, 1), None)
    assert (options.rebuild, options.months_per_step) == (True, 3)


def test_report_and_publishing_jobs_write_output_tables(spark, messy_data, output_dir):
    for name in ("order_reviews", "order_lines"):
        main([name, "--data-dir", messy_data, "--output-dir", output_dir])
        assert_matches_sql(
            Table(spark, f"{output_dir}/{name}").read(), name, messy_data
        )


def test_job_cleans_up_staging_data(spark, messy_data, output_dir):
    staging_dir = Path(urlparse(get_shared_folder(spark)).path, "movemart")
    paths_before = set(staging_dir.glob("*"))
    main(
        [
            "account_identity_clusters",
            "--data-dir",
            messy_data,
            "--output-dir",
            output_dir,
        ]
    )
    assert set(staging_dir.glob("*")) == paths_before
