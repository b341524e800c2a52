"""Test CLI option forwarding, report output and exit codes for failed checks."""

import pytest

from cabinmart.cli import JOBS, main
from cabinmart.sources.lake import Lake
from tests.compare import collect_by_key
from tests.market import order


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])

    assert exc_info.value.code == 0
    assert "--input" in capsys.readouterr().out


@pytest.mark.parametrize(("error_after_hours", "status"), [("48", 1), ("9000", 0)])
def test_stale_sources_return_nonzero_exit_code(
    spark, clean_dir, error_after_hours, status
):
    options = [
        "--checked-at",
        "2025-08-01T00:00",
        "--error-after-hours",
        error_after_hours,
    ]

    assert main(["source_freshness", "--input", clean_dir, *options], spark) == status


def test_output_option_writes_report(spark, clean_dir, output_dir):
    main(
        [
            "growth_by_price_band",
            "--input",
            clean_dir,
            "--output",
            output_dir,
            "--bounds-eur",
            "50",
            "100",
        ],
        spark,
    )

    report_df = Lake(spark, output_dir).report("growth_by_price_band").read()
    assert collect_by_key(report_df, "price_band", "orders") == {1: 3, 2: 1, 3: 1}


def test_source_freshness_requires_checked_at(capsys):
    with pytest.raises(SystemExit):
        main(["source_freshness", "--input", "anywhere"])

    assert "--checked-at" in capsys.readouterr().err
